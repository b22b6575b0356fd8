"""Jobs over readings in arrival order: alerts, timers, count windows and running top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import ordered
from tidewater.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose level moved by more than 10 from the sensor's previous level (0 at first)."""
    return ordered.jump_alerts(_readings(spark, folder))


def jump_alerts_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """Jump alerts against a low-level baseline that expires 10 s after it was written."""
    return ordered.jump_alerts_ttl(_readings(spark, folder))


def arrival_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Silence alerts: deadlines 10 s after a reading that no next reading cancelled."""
    return ordered.arrival_timers(_readings(spark, folder))


def event_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor event-time deadlines that the final watermark has passed."""
    return ordered.event_timers(_readings(spark, folder))


def count_window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Every 2nd reading of a sensor emits its last 3 readings."""
    return ordered.count_window_sliding(_readings(spark, folder))


def count_window_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Disjoint groups of 5 consecutive readings per sensor, complete groups only."""
    return ordered.count_window_tumbling(_readings(spark, folder))


def count_window_all(spark: SparkSession, folder: str) -> DataFrame:
    """Disjoint groups of 5 consecutive readings over the whole log, with no key."""
    return ordered.count_window_all(_readings(spark, folder))


def triggered_window(spark: SparkSession, folder: str) -> DataFrame:
    """For each reading above 100, the mean and maximum of the sensor's last 5 readings."""
    return ordered.triggered_window(_readings(spark, folder))


def running_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, its 3 highest levels so far after every reading."""
    return ordered.running_top_k(_readings(spark, folder))
