"""Smoothed levels on a live message log: a sliding count window for each sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest
from tidewater.operators.ordered import row_numbers, sliding_means
from tidewater.streaming.store import LOG, Table, TableStore, start_ordered

MESSAGE = "partition INT, offset BIGINT"


def smoothing_store(spark: SparkSession, base: str) -> TableStore:
    """Tables ``levels`` and ``quarantine``, and ``recent``: the last rows of every sensor."""
    return TableStore(spark, base, {
        "levels": Table("sensor_id STRING, r BIGINT, ts BIGINT, n INT, vc_avg DOUBLE"),
        "quarantine": Table(f"topic STRING, {MESSAGE}, value BINARY, error STRING"),
        "recent": Table("sensor_id STRING, r BIGINT, ts BIGINT, vc INT", replace=True),
        LOG: Table(f"topic STRING, {MESSAGE}, timestamp TIMESTAMP, value BINARY, sensor_id STRING, ts BIGINT, vc INT, ok BOOLEAN, error STRING, delivered_us BIGINT"),
    })


def start_smoothing(messages: DataFrame, store: TableStore, size: int = 3, slide: int = 2, topic: str = ingest.MAIN_TOPIC, trigger: dict | None = None):
    """At every ``slide``-th accepted message of a sensor, the mean level of its last ``size``.

    Messages count in the order of delivery: timestamp, partition, offset. A sensor's position
    and its last ``size - 1`` rows are carried from batch to batch, so windows span batches.
    Messages that can't be parsed go to ``quarantine`` and take no position.
    """
    parsed = ingest.parsed_main_topic(messages, topic).withColumn("delivered_us", F.unix_micros("timestamp"))
    order = ["delivered_us", "partition", "offset"]

    def step(rows: DataFrame, before, facts: dict):
        recent = before("recent")
        reached = recent.groupBy("sensor_id").agg(F.max("r").alias("reached"))
        new = row_numbers(rows.where("ok").select("sensor_id", "ts", "vc", *order), ["sensor_id"], order)
        new = new.join(reached, "sensor_id", "left").select(
            "sensor_id", (F.col("r") + F.coalesce("reached", F.lit(0))).alias("r"), "ts", "vc"
        ).persist()
        both = recent.unionByName(new)
        levels = sliding_means(both, size, slide).join(reached, "sensor_id", "left").where(F.col("r") > F.coalesce("reached", F.lit(0)))
        last = both.groupBy("sensor_id").agg(F.max("r").alias("last"))
        kept = both.join(last, "sensor_id").where(F.col("r") > F.col("last") - F.lit(max(1, size - 1)))
        return {"levels": levels, "quarantine": ingest.rejects(rows), "recent": kept}, {}

    return start_ordered(parsed, store, order, step, trigger)
