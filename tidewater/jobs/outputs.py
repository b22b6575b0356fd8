"""Jobs that generate inputs or deliver results: generators, user readers and writers,
text files, broker records, JDBC rows, labelled outputs and streamed tables.

Jobs that write put their output in a new folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest, tables, topn
from tidewater.plans.session import fresh_dir
from tidewater.sinks import files, jdbc, kafka, writer
from tidewater.sources import custom, generators
from tidewater.sources.messages import parse_messages
from tidewater.sources.tables import READINGS_SCHEMA, read_table, stream_table
from tidewater.streaming import jobs as streams
from tidewater.streaming import sinks


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def _reading_count(spark: SparkSession, folder: str) -> int:
    return _readings(spark, folder).count()


def generate_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled row per index below the readings row count."""
    return generators.generate_sequence(spark, _reading_count(spark, folder), prefix="row-")


def generate_table(spark: SparkSession, folder: str) -> DataFrame:
    """The random sensor table: sequential ts with random id and level, one row per reading."""
    return generators.generate_table(spark, _reading_count(spark, folder), seed=42)


def custom_source(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled records from the user-written partitioned reader, one per reading."""
    n = _reading_count(spark, folder)
    return custom.labelled_range(spark, n, prefix="rec-")


def sql_source_to_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Generated rows inserted by SQL into a declared sink table, read back."""
    source = generators.generate_table(spark, _reading_count(spark, folder), seed=42)
    return tables.insert_source_into_sink(spark, source, fresh_dir(spark, "sql_sink"))


def write_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Readings written as id,ts,vc text lines into rolling files, read back."""
    out = fresh_dir(spark, "text_files")
    files.write_text(files.reading_lines(_readings(spark, folder)), out, max_rows_per_file=1000)
    return spark.read.text(out).select(F.col("value").alias("line"))


def kafka_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The records the broker job publishes (decoded), one per non-null line."""
    records = kafka.line_records(read_table(spark, folder, "text_lines"), topic="text-lines")
    return kafka.decoded(records)


def kafka_sink_routed(spark: SparkSession, folder: str) -> DataFrame:
    """The records published to per-sensor topics; rejected rows go to their own table."""
    records, rejected = kafka.routed_reading_records(_readings(spark, folder))
    rejected.write.mode("overwrite").parquet(fresh_dir(spark, "topic_rejects"))
    return kafka.decoded(records)


def write_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the JDBC job inserts, bound as the insert binds them."""
    return jdbc.jdbc_rows(_readings(spark, folder))


def custom_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Readings written through the user row writer and read back."""
    out = fresh_dir(spark, "row_store")
    writer.register(spark)
    rows = _readings(spark, folder).select(F.col("sensor_id").alias("id"), "ts", "vc")
    rows.write.format("row_store").option("path", out).mode("append").save()
    return writer.read_store(spark, out)


def write_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """All readings and high readings written under their labels, read back."""
    readings = _readings(spark, folder).select("seq", "sensor_id", "ts", "vc")
    out = fresh_dir(spark, "labelled")
    files.write_labelled({"main": readings, "high": readings.where(F.col("vc") > 100)}, out)
    return spark.read.parquet(out).select("label", "seq", "sensor_id", "ts", "vc")


def write_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """Readings streamed into a table with idempotent per-batch writes, read back."""
    base = fresh_dir(spark, "exactly_once")
    q = sinks.append_exactly_once(stream_table(spark, folder, "readings"), f"{base}/table", f"{base}/checkpoint")
    sinks.run_to_end(q)
    return sinks.read_appended(spark, f"{base}/table", READINGS_SCHEMA)


def resumable_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals kept by a checkpointed stream over the text lines, read back."""
    base = fresh_dir(spark, "word_totals")
    q = streams.start_resumable_word_count(stream_table(spark, folder, "text_lines"), f"{base}/totals", f"{base}/checkpoint")
    sinks.run_to_end(q)
    return streams.word_totals(spark, f"{base}/totals")


def kafka_ingest_committed(spark: SparkSession, folder: str) -> DataFrame:
    """Committed messages of the main topic, decoded, read from the message log as a stream."""
    base = fresh_dir(spark, "committed_messages")
    decoded = ingest.decoded_messages(stream_table(spark, folder, "sensor_messages"))
    q = sinks.append_exactly_once(decoded, f"{base}/table", f"{base}/checkpoint")
    sinks.run_to_end(q)
    return sinks.read_appended(
        spark, f"{base}/table",
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING",
    )


def ingest_readings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Committed messages parsed, bad ones quarantined, upserted by (sensor, ts) as a stream."""
    base = fresh_dir(spark, "ingest")
    q = streams.start_message_ingest(
        stream_table(spark, folder, "sensor_messages"), f"{base}/readings", f"{base}/quarantine", f"{base}/checkpoint"
    )
    sinks.run_to_end(q)
    return streams.ingested_readings(spark, f"{base}/readings").select(
        "sensor_id", "ts", "vc", "event_time", "partition", "offset"
    )


def latest_level_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's latest reading by event time, upserted by a stream, read back."""
    base = fresh_dir(spark, "latest_level")
    q = streams.start_latest_level(stream_table(spark, folder, "readings"), f"{base}/table", f"{base}/checkpoint")
    sinks.run_to_end(q)
    return streams.latest_levels(spark, f"{base}/table").select("sensor_id", "seq", "ts", "vc")


def top_levels_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages streamed in, bad ones quarantined, accepted readings kept; the ranking is
    computed over everything accepted so far and written as a table."""
    base = fresh_dir(spark, "top_levels")
    parsed = parse_messages(
        ingest.committed(stream_table(spark, folder, "sensor_messages"), ingest.MAIN_TOPIC),
        keep=("topic", "partition", "offset", "timestamp", "value"),
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            sinks.write_batch(ingest.rejects(df), f"{base}/quarantine", batch_id)
            sinks.write_batch(df.where("ok").select("sensor_id", "ts", "vc"), f"{base}/accepted", batch_id)
        finally:
            df.unpersist()

    q = parsed.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(batch).trigger(
        availableNow=True
    ).start()
    sinks.run_to_end(q)
    accepted = sinks.read_appended(spark, f"{base}/accepted", "sensor_id STRING, ts BIGINT, vc INT")
    topn.window_top_n(accepted).write.mode("overwrite").parquet(f"{base}/ranking")
    return spark.read.parquet(f"{base}/ranking")
