"""Projections, filters, expansion, routing, branching and data layout of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.hashing import string_hash

READING_COLUMNS = ["seq", "sensor_id", "ts", "vc"]


def project_ids(readings: DataFrame) -> DataFrame:
    return readings.select("seq", "sensor_id")


def filter_sensor(readings: DataFrame, sensor: str = "sensor_1") -> DataFrame:
    """Readings of exactly ``sensor`` (case and spaces matter; null ids never match)."""
    return readings.where(F.col("sensor_id") == F.lit(sensor)).select(*READING_COLUMNS)


def expand_conditional(readings: DataFrame, sensor: str = "sensor_1") -> DataFrame:
    """One text value (the level) for ``sensor``; two (time, then level) for every other row."""
    is_sensor = F.coalesce(F.col("sensor_id") == F.lit(sensor), F.lit(False))
    values = F.when(is_sensor, F.array(F.col("vc").cast("string"))).otherwise(
        F.array(F.col("ts").cast("string"), F.col("vc").cast("string"))
    )
    out = readings.select("seq", F.posexplode(values).alias("pos", "value"))
    return out.select("seq", F.col("pos").cast("int").alias("pos"), "value")


def parity_branches(readings: DataFrame) -> dict[str, DataFrame]:
    """Two independent outputs by a remainder that keeps the dividend's sign: ``vc % 2 = 1``
    and ``vc % 2 = 0``. Negative odd levels and nulls fall in neither."""
    rem = F.col("vc") % F.lit(2)
    return {
        "odd": readings.where(rem == 1).select("seq", F.lit("odd").alias("branch"), "vc"),
        "even": readings.where(rem == 0).select("seq", F.lit("even").alias("branch"), "vc"),
    }


def split_parity(readings: DataFrame) -> DataFrame:
    b = parity_branches(readings)
    return b["odd"].unionByName(b["even"])


def route(readings: DataFrame, side1: str = "sensor_1", side2: str = "sensor_2") -> DataFrame:
    """Each reading with a ``route``: ``side1``, ``side2`` or ``main``, first match wins."""
    r = (
        F.when(F.col("sensor_id") == F.lit(side1), F.lit("side1"))
        .when(F.col("sensor_id") == F.lit(side2), F.lit("side2"))
        .otherwise(F.lit("main"))
    )
    return readings.select("seq", r.alias("route"), "sensor_id", "ts", "vc")


def write_routes(routed: DataFrame, folder: str) -> None:
    """Write every route in one pass, one folder per route (``route=<name>``)."""
    routed.write.mode("overwrite").partitionBy("route").parquet(folder)


def with_shard(readings: DataFrame, n: int = 2) -> DataFrame:
    """``shard = string hash of sensor_id mod n``, non-negative; null ids get a null shard."""
    return readings.withColumn("shard", F.pmod(string_hash("sensor_id"), F.lit(n)).cast("int"))


def shard_counts(readings: DataFrame, n: int = 2) -> DataFrame:
    """Rows per shard and their share of all counted rows, to report skew."""
    from pyspark.sql import Window

    # count per id first (combined in every task), so the hash runs once per distinct id
    per_id = readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_n"))
    per = with_shard(per_id, n).groupBy("shard").agg(F.sum("_n").alias("rows"))
    # one row per shard: the window over all of them is tiny
    return per.select("shard", "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy(F.lit(0)))).alias("share"))


def cluster_by_key(readings: DataFrame, n: int = 200) -> DataFrame:
    """All rows of a sensor in one of ``n`` partitions (hash of the exact id)."""
    return readings.select(*READING_COLUMNS).repartition(n, "sensor_id")


def rebalance(readings: DataFrame, n: int = 200, mode: str = "round_robin", seed: int = 17) -> DataFrame:
    """Spread rows evenly over ``n`` partitions whatever the key skew.

    ``round_robin`` deals rows out in turn; ``random`` hashes the unique ``seq`` with a seed,
    which looks random but is deterministic, so a retried task sends rows to the same place.
    """
    rows = readings.select(*READING_COLUMNS)
    if mode == "round_robin":
        return rows.repartition(n)
    if mode == "random":
        return rows.repartition(n, F.xxhash64("seq", F.lit(seed)))
    raise ValueError(f"unknown mode {mode!r}")


def write_with_partition_ids(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back with ``partition_id``: the index of the
    task (and so the partition) that wrote each row's file."""
    df.write.mode("overwrite").parquet(folder)
    back = df.sparkSession.read.parquet(folder)
    pid = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int")
    return back.withColumn("partition_id", pid)


def union_all(readings: DataFrame, parsed_messages: DataFrame) -> DataFrame:
    """Readings and parsed messages of one reading type, tagged by origin, no de-duplication."""
    a = readings.select(F.lit("readings").alias("origin"), "sensor_id", "ts", "vc")
    b = parsed_messages.where("ok").select(F.lit("messages").alias("origin"), "sensor_id", "ts", "vc")
    return a.unionByName(b)


def co_map(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """A text input and an integer input of different types merged into one labelled stream."""
    a = lines.select(F.lit("text").alias("side"), F.col("line").alias("value"))
    b = readings.select(F.lit("number").alias("side"), F.col("vc").cast("string").alias("value"))
    return a.unionByName(b)
