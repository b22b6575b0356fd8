"""Jobs over readings: projections, routing, layout, formatting, ingest and SQL use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import formatting, ingest, routing, tables, topn, udfs
from tidewater.operators.alerts import sensor_alerts
from tidewater.plans.session import fresh_dir, written
from tidewater.sources.messages import parse_messages
from tidewater.sources.tables import READINGS_SCHEMA, read_table, stream_table, table_path
from tidewater.streaming.sinks import landed
from tidewater.streaming.store import Table, TableStore


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def project_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's sensor id."""
    return routing.project_ids(_readings(spark, folder))


def filter_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of exactly sensor_1."""
    return routing.filter_sensor(_readings(spark, folder))


def expand_conditional(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of sensor_1 as their level; all others as time then level, as text."""
    return routing.expand_conditional(_readings(spark, folder))


def split_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Both branches written to their own folders, read back together."""
    out = fresh_dir(spark, "split_parity")
    for name, branch in routing.parity_branches(_readings(spark, folder)).items():
        branch.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.schema("seq BIGINT, branch STRING, vc INT").parquet(f"{out}/odd", f"{out}/even")


def route_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All routes written in one pass, one folder per route, read back."""
    out = fresh_dir(spark, "routes")
    routing.write_routes(routing.route(_readings(spark, folder)), out)
    return spark.read.parquet(out).select("seq", "route", "sensor_id", "ts", "vc")


def cluster_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Readings written with all rows of a sensor in one of 200 partitions, read back with the partition."""
    out = fresh_dir(spark, "clustered")
    return routing.write_with_partition_ids(routing.cluster_by_key(_readings(spark, folder)), out)


def rebalance(spark: SparkSession, folder: str) -> DataFrame:
    """Readings spread evenly over 200 partitions whatever the skew, read back with the partition."""
    out = fresh_dir(spark, "rebalanced")
    return routing.write_with_partition_ids(routing.rebalance(_readings(spark, folder), mode="round_robin"), out)


def shard_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Readings written partitioned by shard and read back with the shard of each row."""
    out = fresh_dir(spark, "sharded")
    routing.with_shard(_readings(spark, folder)).select("seq", "sensor_id", "shard").write.mode(
        "overwrite"
    ).partitionBy("shard").parquet(out)
    return spark.read.schema("seq BIGINT, sensor_id STRING, shard INT").parquet(out).select("seq", "sensor_id", "shard")


def shard_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per string-hash shard of the sensor id and their share, to report skew."""
    return routing.shard_counts(_readings(spark, folder))


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and parsed broker messages merged and tagged by origin."""
    return routing.union_all(_readings(spark, folder), parse_messages(read_table(spark, folder, "sensor_messages")))


def co_map(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines and levels as text merged into one labelled table."""
    return routing.co_map(read_table(spark, folder, "text_lines"), _readings(spark, folder))


def format_records(spark: SparkSession, folder: str) -> DataFrame:
    """Display strings of readings."""
    return formatting.format_records(_readings(spark, folder))


def format_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event and arrival times as UTC text at millisecond and second precision."""
    return formatting.format_time(_readings(spark, folder))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of each re-sent reading; nothing else removed."""
    return ingest.dedupe_readings(_readings(spark, folder))


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings and rejects (raw value and reason) written as two tables; the
    result is both read back as one parse outcome per message."""
    parsed = parse_messages(
        read_table(spark, folder, "sensor_messages"), keep=("topic", "partition", "offset", "value")
    )
    keys = ["topic", "partition", "offset"]
    accepted = written(parsed.where("ok").select(*keys, "sensor_id", "ts", "vc"), "accepted_readings")
    rejected = written(ingest.rejects(parsed), "rejected_messages")
    ok = accepted.select(*keys, "sensor_id", "ts", "vc", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"))
    bad = rejected.select(
        *keys, F.lit(None).cast("string").alias("sensor_id"), F.lit(None).cast("bigint").alias("ts"),
        F.lit(None).cast("int").alias("vc"), F.lit(False).alias("ok"), "error",
    )
    return ok.unionByName(bad)


def window_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """The two most frequent levels across all sensors per sliding event-time window."""
    return topn.window_top_n(_readings(spark, folder))


def window_top_n_report(spark: SparkSession, folder: str) -> DataFrame:
    """The sliding-window level ranking as one text report per window."""
    return topn.window_top_n_report(_readings(spark, folder))


def table_agg_top2(spark: SparkSession, folder: str) -> DataFrame:
    """The two largest positive scores with their ranks."""
    return topn.table_agg_top2(read_table(spark, folder, "scores"))


def weighted_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, the weighted average score by SQL with 64-bit sums."""
    return udfs.weighted_avg(read_table(spark, folder, "scores"))


def udf_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The string hash, registered as a SQL function and called from SQL."""
    _readings(spark, folder).createOrReplaceTempView("readings_view")
    name = udfs.register_string_hash(spark, "string_hash")
    return spark.sql(f"SELECT seq, sensor_id, {name}(sensor_id) AS hash FROM readings_view")


def sql_create_table(spark: SparkSession, folder: str) -> DataFrame:
    """The declared id, ts, vc table over the readings files, selected by SQL."""
    return tables.declare_readings_table(spark, table_path(folder, "readings"), "sensor_table")


def sql_view_query(spark: SparkSession, folder: str) -> DataFrame:
    """The renamed readings view filtered to one sensor by a SQL query."""
    view = tables.readings_view(_readings(spark, folder), "sensor_view")
    return tables.view_query(spark, view, "sensor_1")


def map_with_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings mapped by a function with per-task setup and teardown that sees its task index."""
    return udfs.map_with_setup(
        _readings(spark, folder).select("seq", "sensor_id"),
        udfs.prefix_mapper("sensor:"),
        "seq LONG, value STRING, task INT",
    )


def keyed_process(spark: SparkSession, folder: str) -> DataFrame:
    """The example user fold (jump alerts plus silence timers) per sensor in seq order."""
    rows = _readings(spark, folder).where(F.col("sensor_id").isNotNull()).select("seq", "sensor_id", "ts", "vc")
    return udfs.keyed_process(
        rows, ["sensor_id"], ["seq"], udfs.jump_and_silence_fold(), "sensor_id STRING, seq LONG, kind STRING, value LONG"
    )


def sensor_alert_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Jump, threshold and silence alerts over the stream of readings, in a table partitioned by kind.

    Run again with the same ``base``, it reads only new files, and the table written from all
    landed readings takes the place of the one before, so no alert is repeated.
    """
    base = base or fresh_dir(spark, "alerts")
    readings = landed(stream_table(spark, folder, "readings"), base, READINGS_SCHEMA)
    table = Table("kind STRING, seq BIGINT, sensor_id STRING, vc INT", replace=True, partition_by=("kind",))
    store = TableStore(spark, f"{base}/tables", {"alerts": table})
    store.commit(store.manifest["batch"] + 1, {"alerts": sensor_alerts(readings, read_table(spark, folder, "thresholds"))})
    return store.read("alerts")
