"""Generated inputs: labelled sequences and the random sensor table, as tables or streams.

Values are pure functions of the row index (and a seed), so a recomputed partition
produces the same rows and the table and stream forms agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_sequence(spark: SparkSession, n: int, prefix: str = "") -> DataFrame:
    """Rows ``index`` 0..n-1 with ``value = prefix || index``."""
    return spark.range(n).select(
        F.col("id").alias("index"), F.concat(F.lit(prefix), F.col("id").cast("string")).alias("value")
    )


def sequence_stream(spark: SparkSession, prefix: str = "", rate: int = 2) -> DataFrame:
    """The same rows as an endless stream at ``rate`` rows per second (rate source)."""
    rows = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    return rows.select(
        F.col("value").alias("index"), F.concat(F.lit(prefix), F.col("value").cast("string")).alias("value")
    )


def random_sensor_columns(index, seed: int):
    """``id`` in 1..10 and ``vc`` in 1..100 drawn from independent hashes of the index."""
    ident = (F.pmod(F.xxhash64(index, F.lit(seed), F.lit("id")), F.lit(10)) + 1).cast("int")
    level = (F.pmod(F.xxhash64(index, F.lit(seed), F.lit("vc")), F.lit(100)) + 1).cast("int")
    return ident, level


def generate_table(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """The random sensor table: ``ts`` 1..n once each, random ``id`` and ``vc``."""
    rows = spark.range(1, n + 1).withColumnRenamed("id", "ts")
    ident, level = random_sensor_columns(F.col("ts"), seed)
    return rows.select(ident.alias("id"), F.col("ts"), level.alias("vc"))


def sensor_table_stream(spark: SparkSession, seed: int = 42, rate: int = 1) -> DataFrame:
    """The random sensor table as a stream of ``rate`` rows per second; ``ts`` starts at 1."""
    rows = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    ts = F.col("value") + 1
    ident, level = random_sensor_columns(ts, seed)
    return rows.select(ident.alias("id"), ts.alias("ts"), level.alias("vc"))
