"""Exactly-once table outputs for micro-batch streams.

Each micro-batch is written into its own ``batch_id=<n>`` folder with overwrite, so a batch
that is re-run after a failure replaces its earlier output instead of adding to it.
Together with the stream's checkpoint (source offsets plus commit log) every input row
lands exactly once. Tables merged by key are in :mod:`tidewater.streaming.store`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(batch: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch to ``target/batch_id=<n>``, replacing any earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def idempotent_appender(target: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return run


def append_exactly_once(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Start a query appending ``stream`` to ``target`` exactly once."""
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(idempotent_appender(target))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_appended(spark: SparkSession, target: str, schema: str | None = None) -> DataFrame:
    """The appended table without its ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} BIGINT")
    return reader.parquet(target).drop(BATCH_COLUMN)


def current_table(spark: SparkSession, target: str, keys: list[str], version: Column | None = None) -> DataFrame:
    """The latest row per key over all batch folders.

    ``version`` orders the candidates of a key (default: the batch id); the greatest wins.
    It is a grouped aggregate of a struct, combined partially in every task.
    """
    rows = spark.read.parquet(target)
    value_cols = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    order = version if version is not None else F.col(BATCH_COLUMN)
    best = F.max(F.struct(order.alias("_v"), F.col(BATCH_COLUMN).alias("_b"), *value_cols)).alias("_best")
    g = rows.groupBy(*keys).agg(best)
    return g.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def run_to_end(query, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` query has read all of its input.

    With ``timeout_s`` a query that takes longer is stopped and TimeoutError raised, so a
    partial table is never taken for a whole one.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream was stopped after {timeout_s} s with input left")
    if query.exception() is not None:
        raise query.exception()


def landed(stream: DataFrame, base: str, schema: str) -> DataFrame:
    """Append all of ``stream`` to a table under ``base`` exactly once and return the table.

    Jobs whose result depends on row order compute it from the landed rows, so the order in
    which files arrive has no effect.
    """
    run_to_end(append_exactly_once(stream, f"{base}/landed", f"{base}/landing"))
    return read_appended(stream.sparkSession, f"{base}/landed", schema)
