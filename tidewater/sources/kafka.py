"""Message-broker input: Spark's Kafka source with the start position and isolation level.

Needs the ``spark-sql-kafka`` package on the classpath. Spark tracks offsets in the
query's checkpoint, so a restarted query resumes where it stopped; a consumer group's
committed offsets are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.messages import decode_text


def kafka_options(topic: str, bootstrap_servers: str, start="latest", committed_only: bool = False) -> dict:
    """Source options: ``start`` is ``latest``, ``earliest`` or epoch milliseconds."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "includeHeaders": "true"}
    if isinstance(start, int):
        opts["startingTimestamp"] = str(start)
    else:
        opts["startingOffsets"] = start
    if committed_only:
        opts["kafka.isolation.level"] = "read_committed"
    return opts


def kafka_source(
    spark: SparkSession, topic: str, bootstrap_servers: str, start="latest", committed_only: bool = False
) -> DataFrame:
    """A stream of records with ``key`` and ``value`` decoded as text (invalid UTF-8 replaced)."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(topic, bootstrap_servers, start, committed_only).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        decode_text("key").alias("key"), decode_text("value").alias("value"),
        F.col("headers"),
    )
