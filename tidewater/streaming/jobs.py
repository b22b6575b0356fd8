"""Streaming jobs over replayable sources: exactly-once copies, resumable word counts,
message ingest with quarantine and upserts, and a stateful per-sensor alert operator."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.operators import ingest
from tidewater.operators.ordered import row_numbers
from tidewater.operators.words import tokenize
from tidewater.sources.messages import committed, parse_messages
from tidewater.streaming import sinks
from tidewater.streaming.store import Table, TableStore, latest, start


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Streaming word totals (update mode emits each changed word with its total)."""
    return tokenize(lines, ()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_resumable_word_count(lines: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Count words over appended text. Totals live in the checkpointed aggregation state;
    each batch writes the words it changed to its own folder, so a re-run batch replaces
    its output and the current totals are the latest version of every word."""
    return (
        word_count_updates(lines).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sinks.idempotent_appender(target))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def word_totals(spark: SparkSession, target: str) -> DataFrame:
    return sinks.current_table(spark, target, ["word"])


def start_message_ingest(
    messages: DataFrame, target: str, quarantine: str, checkpoint: str, topic: str = ingest.MAIN_TOPIC,
    trigger: dict | None = None,
):
    """Ingest committed messages of ``topic``: bad values go to the quarantine with the raw
    value and reason; parsed readings are merged into one row per (sensor_id, ts)."""
    kept = committed(messages, topic)
    parsed = parse_messages(kept, keep=("topic", "partition", "offset", "timestamp", "value"))

    def quarantine_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(ingest.rejects(batch), quarantine, batch_id)

    store = readings_store(messages.sparkSession, target)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine_batch(batch, batch_id)
        store.commit(batch_id, {"readings": ingest.latest_by_reading_key(batch)})

    return start(parsed, store, merge_batch, trigger, checkpoint)


def readings_store(spark: SparkSession, target: str) -> TableStore:
    """Table ``readings`` with the latest delivery of each (sensor_id, ts)."""
    schema = "sensor_id STRING, ts BIGINT, vc INT, event_time TIMESTAMP, partition INT, offset BIGINT, _delivered TIMESTAMP"
    return TableStore(spark, target, {"readings": Table(schema, latest(["sensor_id", "ts"], ["_delivered", "partition", "offset"]))})


def ingested_readings(spark: SparkSession, target: str) -> DataFrame:
    """The merged readings table, stored with one row for each (sensor_id, ts)."""
    return readings_store(spark, target).settle().read("readings").drop("_delivered")


def start_latest_level(readings: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Merge each sensor's latest reading by event time into a table as readings arrive."""
    store = levels_store(readings.sparkSession, target)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.commit(batch_id, {"levels": ingest.latest_level(batch)})

    return start(readings, store, merge_batch, trigger, checkpoint)


def levels_store(spark: SparkSession, target: str) -> TableStore:
    """Table ``levels``. A later batch never replaces a newer reading: rows compete on (ts, seq)."""
    return TableStore(spark, target, {"levels": Table("sensor_id STRING, seq BIGINT, ts BIGINT, vc INT", latest(["sensor_id"], ["ts", "seq"]))})


def latest_levels(spark: SparkSession, target: str) -> DataFrame:
    """The merged table, stored with one row for each sensor."""
    return levels_store(spark, target).settle().read("levels")


JUMP_OUTPUT = "seq LONG, sensor_id STRING, vc INT, prev INT"
JUMP_STATE = "prev INT"


def jump_alerts_stream(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Jump alerts on a stream: per-sensor state holds the previous level (0 at first).

    A sensor's rows of one micro-batch are sorted by ``seq`` before the fold; order across
    batches is the source's arrival order.
    """
    rows = readings.where(F.col("sensor_id").isNotNull() & F.col("vc").isNotNull()).select("seq", "sensor_id", "vc")

    def fold(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(chunks)).sort_values("seq")
        prev = state.get[0] if state.exists else 0
        out_seq, out_vc, out_prev = [], [], []
        for seq, vc in zip(batch["seq"], batch["vc"]):
            vc = int(vc)
            if abs(vc - prev) > limit:
                out_seq.append(int(seq))
                out_vc.append(vc)
                out_prev.append(prev)
            prev = vc
        state.update((prev,))
        yield pd.DataFrame({"seq": out_seq, "sensor_id": key[0], "vc": out_vc, "prev": out_prev},
                           columns=["seq", "sensor_id", "vc", "prev"])

    return rows.groupBy("sensor_id").applyInPandasWithState(
        fold, JUMP_OUTPUT, JUMP_STATE, "append", GroupStateTimeout.NoTimeout
    )


RUNNING_WORDS_SCHEMA = "line_id BIGINT, pos INT, word STRING, running_count BIGINT"
TOTALS_SCHEMA = "word STRING, count BIGINT"


def running_word_count_batch(batch: DataFrame, batch_id: int, base: str) -> None:
    """One micro-batch of the streaming running word count, all in the JVM.

    Occurrences are numbered per word with the bucketed scan (so a frequent word is split
    over many tasks) and offset by the word's total before this batch, read from the
    totals the previous batch wrote. Outputs and totals go to folders named after the
    batch, so a re-run batch replaces its own output.
    """
    spark = batch.sparkSession
    words = tokenize(batch, ("line_id", "received_at")).withColumn("_at", F.unix_micros("received_at"))
    numbered = row_numbers(words, ["word"], ["_at", "line_id", "pos"], name="_r")
    if batch_id == 0:
        before = spark.createDataFrame([], TOTALS_SCHEMA)
    else:
        before = spark.read.schema(TOTALS_SCHEMA).parquet(f"{base}/totals/{sinks.BATCH_COLUMN}={batch_id - 1}")
    out = numbered.join(before, "word", "left").select(
        "line_id", "pos", "word", (F.col("_r") + F.coalesce("count", F.lit(0))).alias("running_count")
    )
    sinks.write_batch(out, f"{base}/out", batch_id)
    added = words.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    totals = before.join(added, "word", "full").select(
        "word", (F.coalesce("count", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("count")
    )
    sinks.write_batch(totals, f"{base}/totals", batch_id)


def start_running_word_count(lines: DataFrame, base: str, trigger: dict | None = None):
    """Run the running word count over a stream of lines; results land in ``base/out``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            running_word_count_batch(batch, batch_id, base)
        finally:
            batch.unpersist()

    return (
        lines.writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(run)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
