"""Message-broker records: building ``topic, key, value, headers`` and publishing them.

Publishing uses Spark's Kafka sink, which needs the ``spark-sql-kafka`` package on the
classpath. Delivery is at least once, so every record carries a ``record_id`` header; a
reader de-duplicates on it (see :func:`dedupe_on_record_id`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.records import reading_line

LEGAL_TOPIC = r"^[A-Za-z0-9._-]{1,249}\z"


def _record_id_header(record_id: Column) -> Column:
    return F.array(F.struct(F.lit("record_id").alias("key"), F.encode(record_id.cast("string"), "UTF-8").alias("value")))


def line_records(lines: DataFrame, topic: str) -> DataFrame:
    """One record per non-null line to ``topic``: UTF-8 value, no key, ``record_id`` = line_id."""
    return lines.where(F.col("line").isNotNull()).select(
        F.lit(topic).alias("topic"),
        F.encode("line", "UTF-8").alias("value"),
        _record_id_header(F.col("line_id")).alias("headers"),
    )


def routed_reading_records(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records to a topic named after each reading's sensor, and the rejected rows.

    A sensor id is a legal topic when it has 1 to 249 ASCII letters, digits, '.', '_'
    or '-'. Rejected rows carry the reason.
    """
    legal = F.coalesce(F.col("sensor_id").rlike(LEGAL_TOPIC), F.lit(False))
    records = readings.where(legal).select(
        F.col("sensor_id").alias("topic"),
        F.encode(reading_line(), "UTF-8").alias("value"),
        _record_id_header(F.col("seq")).alias("headers"),
    )
    reason = F.when(F.col("sensor_id").isNull(), F.lit("null_topic")).otherwise(F.lit("illegal_topic"))
    rejected = readings.where(~legal).select("seq", "sensor_id", "ts", "vc", reason.alias("reason"))
    return records, rejected


def publish(records: DataFrame, bootstrap_servers: str, **options) -> None:
    """Write records with Spark's Kafka sink; without a ``topic`` option each row's
    ``topic`` column routes it."""
    w = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in options.items():
        w = w.option(k, v)
    w.save()


def read_topics(spark, bootstrap_servers: str, topics: str, committed_only: bool = True) -> DataFrame:
    """Read topics back as a table of decoded records (headers included)."""
    r = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("includeHeaders", "true")
        .option("startingOffsets", "earliest")
    )
    if committed_only:
        r = r.option("kafka.isolation.level", "read_committed")
    return r.load()


def dedupe_on_record_id(records: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a record, keyed by topic and its ``record_id`` header."""
    rid = F.filter("headers", lambda h: h["key"] == F.lit("record_id"))[0]["value"]
    return records.withColumn("_rid", rid).dropDuplicates(["topic", "_rid"]).drop("_rid")


def decoded(records: DataFrame) -> DataFrame:
    """``topic`` and the value as text."""
    return records.select("topic", F.col("value").cast("string").alias("value"))
