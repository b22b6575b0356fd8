"""Episodes: unbroken runs of readings above the threshold in force, one row for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.asof import DEFAULT_THRESHOLD, with_threshold
from tidewater.plans import scan


RUN = "_run"


def number_runs(rows: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``_run``, the number of the sensor's readings before each that are not ``high``.

    The readings of a high run share that number, and so does the low reading that ends it. The
    numbers are counted in slices, whose column stays, so one sensor's runs are joined across tasks.
    """
    rows = scan.add_bucket(rows, F.col("seq"), rows_per_bucket)
    low = F.when(F.col("high"), 0).otherwise(1)
    inner = scan.spread(rows, ["sensor_id"]).withColumn("_in", F.sum(low).over(scan.slice_window_before(["sensor_id"], ["seq"])))
    summary = rows.groupBy("sensor_id", scan.BUCKET).agg(F.sum(low).alias("_low"))
    carry = summary.select("sensor_id", scan.BUCKET, F.sum("_low").over(scan.earlier_buckets(["sensor_id"])).alias("_earlier"))
    run = F.coalesce("_in", F.lit(0)) + F.coalesce("_earlier", F.lit(0))
    return scan.join_carry(inner, carry, ["sensor_id"]).withColumn(RUN, run).drop("_in", "_earlier")


def alert_episodes(readings: DataFrame, thresholds: DataFrame, default: int = DEFAULT_THRESHOLD, rows_per_bucket: int | None = None) -> DataFrame:
    """Each sensor's longest runs of readings above the latest global threshold.

    Runs are numbered across slices; one grouped sum then makes each episode.
    Columns ``sensor_id, first_seq, started_at, ended_at, n, vc_max``.
    """
    rated = with_threshold(readings.where(F.col("vc").isNotNull()), thresholds, False, default, rows_per_bucket)
    rows = rated.where(F.col("sensor_id").isNotNull()).select(
        "seq", "sensor_id", "vc", "arrival_time", (F.col("vc") > F.col("threshold")).alias("high")
    )
    numbered = number_runs(rows, rows_per_bucket)
    in_run = lambda column: F.when(F.col("high"), F.col(column))
    # arrival times never fall as seq grows, so the least one belongs to the first reading
    episodes = numbered.groupBy("sensor_id", RUN).agg(
        F.min(in_run("seq")).alias("first_seq"), F.min(in_run("arrival_time")).alias("started_at"),
        F.max(F.when(~F.col("high"), F.col("arrival_time"))).alias("ended_at"),
        F.count(in_run("seq")).alias("n"), F.max(in_run("vc")).alias("vc_max"),
    )
    return episodes.where(F.col("n") > 0).drop(RUN)
