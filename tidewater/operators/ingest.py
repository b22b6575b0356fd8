"""Ingest: de-duplication of re-sent readings, latest-value tables and keyed upserts.

Each reduction is a grouped aggregate of an ordered struct (``max`` or ``min`` of a
struct picks a whole winning row), which Spark pre-aggregates in every task before the
shuffle, so repeated keys cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.messages import committed, decode_text, parse_messages

MAIN_TOPIC = "sensor-readings"
# The level that a sensor sends when its device fails.
DEVICE_ERROR = -1


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Keep the first delivery (smallest ``seq``) of each (sensor_id, ts, vc, source);
    nulls compare equal, as grouping does."""
    # seq is unique, so min(seq) and min_by(arrival_time, seq) name the same row; both
    # are numeric aggregates that Spark combines in a hash map before the shuffle
    g = readings.groupBy("sensor_id", "ts", "vc", "source").agg(
        F.min("seq").alias("seq"), F.min_by("arrival_time", "seq").alias("arrival_time")
    )
    return g.select("seq", "sensor_id", "ts", "vc", "arrival_time", "source")


def checked_readings(readings: DataFrame) -> DataFrame:
    """Readings with a unified ``clean_id`` and, for unusable ones, the ``reason``.

    Outer spaces go and A to Z become lower case; all other characters stay.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rows = readings.withColumn("clean_id", F.translate(F.trim("sensor_id"), upper, lower))
    reason = (
        F.when(F.col("clean_id").isNull() | (F.col("clean_id") == ""), "sensor_id")
        .when(F.col("ts").isNull(), "ts").when(F.col("vc").isNull(), "vc").when(F.col("vc") == DEVICE_ERROR, "device")
    )
    return rows.withColumn("reason", reason)


def usable_readings(checked: DataFrame) -> DataFrame:
    """The :func:`checked_readings` that passed, under their unified id, the first delivery of each."""
    usable = checked.where(F.col("reason").isNull()).withColumn("sensor_id", F.col("clean_id"))
    return dedupe_readings(usable)


def latest_level(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the greatest ts, the greatest seq among equal ts."""
    rows = readings.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("vc").isNotNull())
    g = rows.groupBy("sensor_id").agg(F.max(F.struct("ts", "seq", "vc")).alias("_l"))
    return g.select("sensor_id", F.col("_l.seq").alias("seq"), F.col("_l.ts").alias("ts"), F.col("_l.vc").alias("vc"))


def decoded_messages(messages: DataFrame, topic: str = MAIN_TOPIC, start=None, committed_only: bool = True) -> DataFrame:
    """Messages of one topic from ``start``, aborted transactions skipped, key and value as text."""
    kept = committed(messages, topic, start, committed_only)
    return kept.select("topic", "partition", "offset", "timestamp",
                       decode_text("key").alias("key"), decode_text("value").alias("value"))


def parsed_main_topic(messages: DataFrame, topic: str = MAIN_TOPIC) -> DataFrame:
    """Committed messages of ``topic`` parsed into readings, with ``ok`` and ``error``."""
    kept = committed(messages, topic)
    return parse_messages(kept, keep=("topic", "partition", "offset", "timestamp", "value"))


def latest_by_reading_key(parsed: DataFrame) -> DataFrame:
    """One row per (sensor_id, ts) from accepted messages; the latest delivery by
    (timestamp, partition, offset) wins."""
    ok = parsed.where("ok")
    win = F.max(F.struct("timestamp", "partition", "offset", "vc")).alias("_w")
    g = ok.groupBy("sensor_id", "ts").agg(win)
    return g.select(
        "sensor_id", "ts", F.col("_w.vc").alias("vc"), F.timestamp_millis("ts").alias("event_time"),
        F.col("_w.partition").alias("partition"), F.col("_w.offset").alias("offset"),
        F.col("_w.timestamp").alias("_delivered"),
    )


def ingest_readings(messages: DataFrame, topic: str = MAIN_TOPIC) -> DataFrame:
    """The readings table that the upsert job converges to, keyed by (sensor_id, ts)."""
    return latest_by_reading_key(parsed_main_topic(messages, topic)).drop("_delivered")


def rejects(parsed: DataFrame) -> DataFrame:
    """The quarantine: messages that failed to parse, with the raw value and the reason."""
    return parsed.where(~F.col("ok")).select("topic", "partition", "offset", "value", "error")
