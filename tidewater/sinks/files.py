"""Text-file and labelled Parquet outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.records import reading_line


def reading_lines(readings: DataFrame) -> DataFrame:
    """``id,ts,vc`` lines, an empty field for a null."""
    return readings.select(reading_line().alias("value"))


def write_text(lines: DataFrame, folder: str, max_rows_per_file: int = 1000) -> None:
    """Write UTF-8 lines; no file holds more than ``max_rows_per_file`` lines."""
    lines.write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file).text(folder)


def stream_text(lines: DataFrame, folder: str, checkpoint: str, max_rows_per_file: int = 1000, trigger=None):
    """Stream lines into ``folder``: the file sink lists only files of committed batches,
    so readers never see a partial batch."""
    w = (
        lines.writeStream.format("text")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_rows_per_file)
    )
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def write_labelled(results: dict[str, DataFrame], folder: str) -> None:
    """Write several results into one folder partitioned by ``label`` in one job."""
    union = None
    for label, df in results.items():
        tagged = df.withColumn("label", F.lit(label))
        union = tagged if union is None else union.unionByName(tagged)
    union.write.mode("overwrite").partitionBy("label").parquet(folder)
