"""Jobs over readings: time windows, sessions and late-data handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import lateness, sessions, windows
from tidewater.plans.session import written
from tidewater.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor count and level sum in 10 s tumbling event-time windows."""
    return windows.tumbling_window(_readings(spark, folder))


def sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor count and level sum in 10 s event-time windows sliding by 5 s."""
    return windows.sliding_window(_readings(spark, folder))


def arrival_tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor count and level sum in 10 s tumbling windows of arrival time."""
    return windows.arrival_tumbling_window(_readings(spark, folder))


def arrival_sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor count and level sum in 10 s arrival-time windows sliding by 2 s."""
    return windows.arrival_sliding_window(_readings(spark, folder))


def offset_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor count and level sum in 10 s arrival-time windows shifted by 5 s."""
    return windows.offset_window(_readings(spark, folder))


def window_all(spark: SparkSession, folder: str) -> DataFrame:
    """Count, level sum and distinct sensors of all readings per 10 s event-time window."""
    return windows.window_all(_readings(spark, folder))


def window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor window, its first-arrived reading with the level replaced by the window sum."""
    return windows.window_reduce(_readings(spark, folder))


def window_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor window, its bounds, row count and all its rows in arrival order."""
    return windows.window_contents(_readings(spark, folder))


def window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor window, count, sum, range, mean and a text report with UTC bounds."""
    return windows.window_summary(_readings(spark, folder))


def session_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor event-time sessions separated by more than 10 s of silence."""
    return sessions.session_window(_readings(spark, folder))


def arrival_session_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor arrival-time sessions separated by more than 10 s of silence."""
    return sessions.arrival_session_window(_readings(spark, folder))


def dynamic_session_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor arrival-time sessions where each reading covers its level in seconds."""
    return sessions.dynamic_session_window(_readings(spark, folder))


def lateness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled log, written as a table."""
    return written(lateness.lateness_audit(_readings(spark, folder)), "lateness_audit")


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The late rows, written to their own table."""
    return written(lateness.late_rows(_readings(spark, folder)), "late_rows")


def window_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor 10 s window counts of the readings an in-order watermark keeps."""
    return lateness.window_in_order(_readings(spark, folder))


def window_out_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor 10 s window counts under a watermark that waits 3 ms."""
    return lateness.window_out_of_order(_readings(spark, folder))


def window_allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor window sums emitted on time and re-emitted for each accepted late reading."""
    return lateness.window_allowed_lateness(_readings(spark, folder))


def source_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway progress and idleness, and the watermark of the slowest active gateway."""
    return lateness.source_progress(_readings(spark, folder))


def window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor window, the level sum rendered as a labelled string."""
    return windows.window_aggregate(_readings(spark, folder))
