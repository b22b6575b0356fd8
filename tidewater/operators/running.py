"""Per-key running aggregates in arrival order, and final per-key totals.

A running operator emits one row per input row: the aggregate of the key's rows up to and
including it in ``seq`` order. They share one plan (see :mod:`tidewater.plans.scan`): slices
of ``(key, bucket)`` are scanned in parallel and earlier slices contribute a carried
partial aggregate, so a hot key is spread over many tasks. Unused outputs are pruned by
Catalyst, so each query pays only for the aggregates it selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans import scan


def complete_readings(readings: DataFrame) -> DataFrame:
    """Readings with a sensor id, an event time and a level."""
    return readings.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("vc").isNotNull())


def running_stats(
    readings: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Running count, sum, max, arg-max and first time per key, for every reading.

    Columns: ``seq, sensor_id, ts, vc, n, vc_sum, vc_max, max_seq, max_ts, max_vc, first_ts``.
    The arg-max row is the one with the greatest ``vc``, the smallest ``seq`` on ties.
    ``first_ts`` is the ``ts`` of the key's first row.
    """
    rows = scan.add_bucket(readings.select(order, key, "ts", "vc"), F.col(order), rows_per_bucket)
    keys = [key]
    w = scan.slice_window(keys, [order])
    # max over (vc, -seq) picks the greatest vc and then the smallest seq
    best = F.struct(F.col("vc").alias("v"), (-F.col(order)).alias("neg_seq"), F.col("ts").alias("t"))
    inner = scan.spread(rows, keys).select(
        order, key, "ts", "vc", scan.BUCKET,
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum(F.col("vc").cast("bigint")).over(w).alias("_sum"),
        F.max("vc").over(w).alias("_max"),
        F.max(best).over(w).alias("_best"),
    )
    summary = rows.groupBy(key, scan.BUCKET).agg(
        F.count(F.lit(1)).alias("b_n"),
        F.sum(F.col("vc").cast("bigint")).alias("b_sum"),
        F.max("vc").alias("b_max"),
        F.max(best).alias("b_best"),
        F.min_by("ts", order).alias("b_first_ts"),
    )
    before = scan.earlier_buckets(keys)
    carry = summary.select(
        key, scan.BUCKET,
        F.sum("b_n").over(before).alias("c_n"),
        F.sum("b_sum").over(before).alias("c_sum"),
        F.max("b_max").over(before).alias("c_max"),
        F.max("b_best").over(before).alias("c_best"),
        F.first("b_first_ts").over(scan.all_buckets(keys)).alias("first_ts"),
    )
    j = scan.join_carry(inner, carry, keys)
    top = F.greatest("_best", "c_best")
    return j.select(
        order, key, "ts", "vc",
        (F.col("_n") + F.coalesce("c_n", F.lit(0))).alias("n"),
        (F.col("_sum") + F.coalesce("c_sum", F.lit(0))).alias("vc_sum"),
        F.greatest("_max", "c_max").alias("vc_max"),
        (-top["neg_seq"]).alias("max_seq"),
        top["t"].alias("max_ts"),
        top["v"].alias("max_vc"),
        "first_ts",
    )


def running_sum(readings: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Running sum of ``vc`` per sensor; ``ts`` is that of the sensor's first reading."""
    r = running_stats(complete_readings(readings), rows_per_bucket=rows_per_bucket)
    return r.select("seq", "sensor_id", F.col("first_ts").alias("ts"), "vc_sum")


def running_max(readings: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Running maximum of ``vc`` per sensor; ``ts`` is that of the sensor's first reading."""
    r = running_stats(complete_readings(readings), rows_per_bucket=rows_per_bucket)
    return r.select("seq", "sensor_id", F.col("first_ts").alias("ts"), "vc_max")


def running_max_by(readings: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """The whole reading with the highest level so far; the earliest wins ties."""
    r = running_stats(complete_readings(readings), rows_per_bucket=rows_per_bucket)
    return r.select("seq", "sensor_id", "max_seq", "max_ts", "max_vc")


def running_avg(readings: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Running mean of ``vc`` per sensor with the running row count."""
    r = running_stats(complete_readings(readings), rows_per_bucket=rows_per_bucket)
    return r.select("seq", "sensor_id", "n", (F.col("vc_sum") / F.col("n")).cast("double").alias("vc_avg"))


def running_reduce(readings: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """The reduce form: the first reading of a sensor passes through, later ones carry the
    running sum of ``vc`` and keep the first reading's ``ts``."""
    r = running_stats(complete_readings(readings), rows_per_bucket=rows_per_bucket)
    return r.select("seq", "sensor_id", F.col("first_ts").alias("ts"), F.col("vc_sum").alias("vc"))


def running_total(readings: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Key and total so far, the reducing-state form of :func:`running_sum`."""
    r = running_stats(complete_readings(readings), rows_per_bucket=rows_per_bucket)
    return r.select("seq", "sensor_id", "vc_sum")


def sensor_totals(readings: DataFrame) -> DataFrame:
    """Final per-sensor count, sum, min, max, mean and first event time.

    A grouped aggregate: each task pre-aggregates its rows, so a hot sensor costs one small
    partial row per task before the shuffle.
    """
    return complete_readings(readings).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
        F.min("vc").alias("vc_min"),
        F.max("vc").alias("vc_max"),
        F.avg("vc").cast("double").alias("vc_avg"),
        F.min_by("ts", "seq").alias("first_ts"),
    )


def value_histogram(readings: DataFrame) -> DataFrame:
    """How often each level occurred per sensor."""
    return (
        complete_readings(readings)
        .groupBy("sensor_id", "vc")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def value_histogram_running(readings: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Per reading, the changed histogram entry: the count so far of its (sensor, level)."""
    rows = complete_readings(readings).withColumn("_sv", F.struct("sensor_id", "vc"))
    stats = running_stats(rows.select("seq", F.col("_sv").alias("sensor_key"), "ts", "vc"), key="sensor_key",
                          rows_per_bucket=rows_per_bucket)
    return stats.select("seq", F.col("sensor_key.sensor_id").alias("sensor_id"), "vc", F.col("n").alias("occurrences"))


def sensor_daily_profile(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: count, min, max, mean, sample deviation, first and last time."""
    from tidewater.functions.timefmt import utc_day

    return (
        complete_readings(readings)
        .groupBy("sensor_id", utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("vc").alias("vc_min"),
            F.max("vc").alias("vc_max"),
            F.avg("vc").cast("double").alias("vc_avg"),
            F.stddev_samp("vc").cast("double").alias("vc_stddev"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
