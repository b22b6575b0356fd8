"""Event-time progress and late data, replayed over a log in arrival order.

The watermark a row meets is the greatest event time of all earlier rows minus the delay
minus 1 ms (none for the first row). Its tumbling window fires when ``end - 1 <= wm`` and
closes once ``end - 1 + lateness <= wm``, so a row is *on time* while its window has not
fired, *late but accepted* between firing and closing, and *too late* after. The running
maximum is a global scan in ``seq`` order, split into bounded buckets (see
:mod:`tidewater.plans.scan`) so it never runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timefmt import floor_to
from tidewater.operators.windows import to_timestamp
from tidewater.plans import scan

GLOBAL_ROWS_PER_BUCKET = 500_000


def with_watermark_met(
    readings: DataFrame, delay_ms: int, rows_per_bucket: int | None = GLOBAL_ROWS_PER_BUCKET, earlier_ts: int | None = None
) -> DataFrame:
    """Rows with a non-null ``ts`` plus ``watermark``: max earlier ts - delay - 1 ms.

    ``earlier_ts`` is the greatest ts of rows that came before all of ``readings``.
    """
    rows = scan.add_bucket(readings.where(F.col("ts").isNotNull()), F.col("seq"), rows_per_bucket)
    inner = scan.spread(rows, []).withColumn("_prior", F.max("ts").over(scan.slice_window_before([], ["seq"])))
    summary = rows.groupBy(scan.BUCKET).agg(F.max("ts").alias("_bmax"))
    carry = summary.select(scan.BUCKET, F.max("_bmax").over(scan.earlier_buckets([])).alias("_cmax"))
    j = scan.join_carry(inner, carry, [])
    prior = F.greatest("_prior", "_cmax", F.lit(earlier_ts).cast("bigint"))
    return j.withColumn("watermark", prior - F.lit(delay_ms + 1)).drop("_prior", "_cmax", scan.BUCKET)


def lateness_status(
    readings: DataFrame,
    size_ms: int = 10_000,
    delay_ms: int = 3_000,
    lateness_ms: int = 5_000,
    rows_per_bucket: int | None = GLOBAL_ROWS_PER_BUCKET,
    earlier_ts: int | None = None,
) -> DataFrame:
    """Every reading with a ts, labelled with its watermark, window end and status."""
    rows = with_watermark_met(readings, delay_ms, rows_per_bucket, earlier_ts)
    end = floor_to(F.col("ts"), size_ms) + F.lit(size_ms)
    wm = F.col("watermark")
    status = (
        F.when(wm.isNull() | (F.col("window_end") - 1 > wm), F.lit("on_time"))
        .when(wm < F.col("window_end") - 1 + F.lit(lateness_ms), F.lit("late_accepted"))
        .otherwise(F.lit("too_late"))
    )
    return rows.withColumn("window_end", end).withColumn("status", status)


def lateness_audit(readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 3_000, lateness_ms: int = 5_000) -> DataFrame:
    """The labelled log: ``seq, sensor_id, ts, watermark, window_end, status``."""
    return lateness_status(readings, size_ms, delay_ms, lateness_ms).select(
        "seq", "sensor_id", "ts", "watermark", "window_end", "status"
    )


def late_rows(readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 3_000, lateness_ms: int = 5_000) -> DataFrame:
    """The readings whose window had closed when they arrived (the second output)."""
    return (
        lateness_status(readings, size_ms, delay_ms, lateness_ms)
        .where(F.col("status") == "too_late")
        .select("seq", "sensor_id", "ts", "vc", "watermark")
    )


def watermarked_window(readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 0) -> DataFrame:
    """Per sensor tumbling counts of the rows the watermark let through (no lateness)."""
    rows = lateness_status(readings, size_ms, delay_ms, 0).where(
        (F.col("status") == "on_time") & F.col("sensor_id").isNotNull() & F.col("vc").isNotNull()
    )
    start = F.col("window_end") - F.lit(size_ms)
    agg = rows.groupBy("sensor_id", start.alias("_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    )
    return agg.select(
        "sensor_id", to_timestamp(F.col("_start"), "ms").alias("window_start"),
        to_timestamp(F.col("_start") + F.lit(size_ms), "ms").alias("window_end"), "n", "vc_sum",
    )


def window_in_order(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Tumbling counts under an in-order watermark: rows behind the latest time are dropped."""
    return watermarked_window(readings, size_ms, 0)


def window_out_of_order(readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 3) -> DataFrame:
    """Tumbling counts whose watermark waits ``delay_ms`` for out-of-order rows."""
    return watermarked_window(readings, size_ms, delay_ms)


def window_allowed_lateness(
    readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 3_000, lateness_ms: int = 5_000
) -> DataFrame:
    """Per sensor window sums: firing 0 from on-time rows, then one cumulative re-emission
    per accepted late row in arrival order. Too-late rows never count."""
    rows = lateness_status(readings, size_ms, delay_ms, lateness_ms).where(
        F.col("sensor_id").isNotNull() & F.col("vc").isNotNull() & (F.col("status") != "too_late")
    ).withColumn("_start", F.col("window_end") - F.lit(size_ms))
    keys = ["sensor_id", "_start"]
    base = rows.where(F.col("status") == "on_time").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n0"), F.sum(F.col("vc").cast("bigint")).alias("_s0")
    )
    w = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = rows.where(F.col("status") == "late_accepted").select(
        *keys,
        F.row_number().over(Window.partitionBy(*keys).orderBy("seq")).alias("firing"),
        F.count(F.lit(1)).over(w).alias("_ln"),
        F.sum(F.col("vc").cast("bigint")).over(w).alias("_ls"),
    )
    revisions = late.join(base, keys, "left").select(
        *keys, F.col("firing").cast("int"),
        (F.coalesce("_n0", F.lit(0)) + F.col("_ln")).alias("n"),
        (F.coalesce("_s0", F.lit(0)) + F.col("_ls")).alias("vc_sum"),
    )
    first = base.select(*keys, F.lit(0).alias("firing"), F.col("_n0").alias("n"), F.col("_s0").alias("vc_sum"))
    out = first.unionByName(revisions)
    return out.select("sensor_id", to_timestamp(F.col("_start"), "ms").alias("window_start"), "firing", "n", "vc_sum")


def source_progress(readings: DataFrame, idle_timeout_ms: int = 10_000, delay_ms: int = 0) -> DataFrame:
    """Per gateway event-time progress and idleness, and the overall watermark set by the
    slowest active gateway. The per-source table is tiny, so its final window is cheap."""
    per = readings.where(F.col("ts").isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("max_ts"), F.max("arrival_time").alias("last_arrival")
    )
    everything = Window.partitionBy(F.lit(0))
    latest = F.max(F.unix_micros("last_arrival")).over(everything)
    idle = (latest - F.unix_micros("last_arrival")) > F.lit(idle_timeout_ms * 1000)
    per = per.withColumn("idle", idle)
    slowest = F.min(F.when(~F.col("idle"), F.col("max_ts"))).over(everything)
    return per.select(
        "source", "n", "max_ts", "last_arrival", "idle",
        (F.max("max_ts").over(everything) - F.col("max_ts")).alias("lag_ms"),
        (slowest - F.lit(delay_ms + 1)).alias("watermark"),
    )
