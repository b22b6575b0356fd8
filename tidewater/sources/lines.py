"""Line sources: bounded text files, appended text files as a stream, and literal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``line``)."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of files appended to ``folder``, as a replayable stream with arrival time.

    File sources are replayable from the checkpoint, unlike a socket, and read in parallel.
    """
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .text(folder)
        .select(F.col("value").alias("line"), F.current_timestamp().alias("received_at"))
    )


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of literal rows, for lookups or control data joined to large inputs.

    Its size is fixed by the job, so joins may broadcast it safely.
    """
    return F.broadcast(spark.createDataFrame(rows, schema))
