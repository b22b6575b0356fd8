"""Jobs over readings: running aggregates, totals, histograms and daily profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import running
from tidewater.sources.tables import read_table


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the running level sum at every reading, with the time of its first reading."""
    return running.running_sum(read_table(spark, folder, "readings"))


def running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the running maximum level at every reading, with the time of its first reading."""
    return running.running_max(read_table(spark, folder, "readings"))


def running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the whole reading with the highest level so far; the earliest wins ties."""
    return running.running_max_by(read_table(spark, folder, "readings"))


def running_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the running row count and mean level at every reading."""
    return running.running_avg(read_table(spark, folder, "readings"))


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the number of occurrences of each level."""
    return running.value_histogram(read_table(spark, folder, "readings"))


def sensor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-sensor count, sum, min, max, mean and first event time."""
    return running.sensor_totals(read_table(spark, folder, "readings"))


def sensor_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: count, range, mean, sample deviation, first and last time."""
    return running.sensor_daily_profile(read_table(spark, folder, "readings"))


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """The reduce form of the running sum: level sum so far with the first reading's time."""
    return running.running_reduce(read_table(spark, folder, "readings"))


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Key and level total so far for every reading."""
    return running.running_total(read_table(spark, folder, "readings"))


def value_histogram_running(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, the occurrences so far of its (sensor, level)."""
    return running.value_histogram_running(read_table(spark, folder, "readings"))
