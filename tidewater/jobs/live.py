"""Whole jobs that clean, parse and watch raw inputs, most of them on live streams.

A streaming job takes the folder ``base`` for its tables and checkpoint, a new one unless given.
Run again with the same ``base``, it goes on where it stopped and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest, series
from tidewater.operators.episodes import alert_episodes
from tidewater.plans.session import fresh_dir, written
from tidewater.sources.records import FIELDS, parse_feed_lines
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming import history, smoothing, staff, sustained, watch
from tidewater.streaming.sinks import run_to_end


def late_data_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Per-sensor 10 s window sums that accepted late readings correct; later ones are kept apart."""
    store = watch.late_data_store(spark, base or fresh_dir(spark, "late_data"))
    run_to_end(watch.start_late_data(stream_table(spark, folder, "readings"), store))
    return store.settle().read("windows")


def gateway_outage_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """When each gateway fell silent for over 10 s, what it had sent before, and when it came back."""
    store = watch.outage_store(spark, base or fresh_dir(spark, "outages"))
    run_to_end(watch.start_outages(stream_table(spark, folder, "readings"), store))
    return store.settle().read("outages")


def smooth_levels_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """At every second reading of a sensor in the message log, the mean level of its last three."""
    store = smoothing.smoothing_store(spark, base or fresh_dir(spark, "smooth_levels"))
    run_to_end(smoothing.start_smoothing(stream_table(spark, folder, "sensor_messages"), store))
    return store.read("levels")


def staff_directory_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Each employee's latest record with its department's latest name, from raw lines."""
    store = staff.directory_store(spark, base or fresh_dir(spark, "staff_directory"))
    run_to_end(staff.start_directory(stream_table(spark, folder, "record_lines"), store))
    return store.settle().read("directory").drop("batch")


def interval_join_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Employee events paired with department events within 5 ms while both arrive."""
    store = staff.pair_store(spark, base or fresh_dir(spark, "interval_pairs"))
    run_to_end(staff.start_interval_join(stream_table(spark, folder, "emp_events"), stream_table(spark, folder, "dept_events"), store))
    return store.read("pairs")


def alert_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each run of a sensor's readings above the threshold in force, written as a table."""
    return written(alert_episodes(read_table(spark, folder, "readings"), read_table(spark, folder, "thresholds")), "episodes")


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Employee and department lines parsed into records, and rejects with line and reason, as two tables read back."""
    parsed = parse_feed_lines(read_table(spark, folder, "record_lines"), keep=("line_id", "feed", "line"))
    records = written(parsed.where("ok").drop("line", "ok", "error"), "records")
    rejects = written(parsed.where(~F.col("ok")).select("line_id", "feed", "line", "error"), "rejected_lines")
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in FIELDS.items()]
    accepted = records.select("*", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"))
    return accepted.unionByName(rejects.select("line_id", "feed", *nothing, F.lit(False).alias("ok"), "error"))


def clean_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Usable readings with unified sensor ids, each once; rejected rows go to their own table."""
    checked = ingest.checked_readings(read_table(spark, folder, "readings"))
    written(checked.where(F.col("reason").isNotNull()).drop("clean_id"), "rejected_readings")
    return written(ingest.usable_readings(checked), "clean_readings")


def level_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's level every five minutes, with gaps of less than an hour filled."""
    return series.level_series(ingest.usable_readings(ingest.checked_readings(read_table(spark, folder, "readings"))))


def confirmed_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts with the number of other sensors of the gateway that jumped within a minute: floods have many."""
    usable = ingest.usable_readings(ingest.checked_readings(read_table(spark, folder, "readings")))
    # finding the alerts reads the readings several times, so the cleaning is done once
    return series.confirmed_alerts(written(usable, "readings_for_alerts"))


def delivery_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each gateway and day: readings kept, re-sent and unusable, and how long delivery took."""
    return series.delivery_report(ingest.checked_readings(read_table(spark, folder, "readings")))


def staff_history_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Each employee's periods of unchanged name and department, from raw lines in any order."""
    store = history.history_store(spark, base or fresh_dir(spark, "staff_history"))
    run_to_end(history.start_history(stream_table(spark, folder, "record_lines"), store))
    return store.settle().read("history").drop("batch")


def staff_shifts_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Employee events grouped into shifts that breaks of over four hours separate."""
    store = history.shift_store(spark, base or fresh_dir(spark, "staff_shifts"))
    run_to_end(history.start_shifts(stream_table(spark, folder, "emp_events"), store))
    return history.shift_totals(store.settle().read("shifts"))


def sustained_level_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """One alarm for each time that a sensor stayed above its own threshold for ten minutes."""
    store = sustained.sustained_store(spark, base or fresh_dir(spark, "sustained_levels"))
    run_to_end(sustained.start_sustained(stream_table(spark, folder, "readings"), store, read_table(spark, folder, "thresholds")))
    return store.read("alarms")
