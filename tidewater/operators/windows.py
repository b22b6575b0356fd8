"""Time windows over event time (epoch ms) or arrival time (microseconds).

Windows are assigned by integer arithmetic on the time value, so negative times and
millisecond sizes are exact: a tumbling window starts at ``offset + k * size`` at or below
the time, and a sliding window row belongs to every window ``[s, s + size)`` with ``s`` a
multiple of ``slide``. Aggregates are grouped on ``(key, window start)``, so Spark
pre-aggregates each task's rows before the shuffle and a hot key spreads over its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timefmt import MS_PATTERN, floor_to, utc_text_from_micros
from tidewater.plans import scan

START = "_wstart"
SPAN = "_span"
# Length of a span of window starts, in window sizes: the longer, the fewer readings are in two spans.
SIZES_PER_SPAN = 20


def window_starts(t: Column, size: int, slide: int | None = None, offset: int = 0) -> Column:
    """Array of the starts of every window holding time ``t``."""
    if slide is None or slide == size:
        return F.array(floor_to(t, size, offset))
    last = floor_to(t, slide, offset)
    count = -(-size // slide)
    starts = F.sequence(last - F.lit((count - 1) * slide), last, F.lit(slide).cast("bigint"))
    return F.filter(starts, lambda s: s + F.lit(size) > t)


def with_window(df: DataFrame, t: Column, size: int, slide: int | None = None, offset: int = 0) -> DataFrame:
    """One row per (row, window holding it) with the window start in column ``_wstart``.

    Sliding windows explode a literal array of slide counts and filter with a plain
    predicate, which keeps the whole step inside generated code.
    """
    if slide is None or slide == size:
        return df.withColumn(START, floor_to(t, size, offset))
    count = -(-size // slide)
    steps = F.array(*[F.lit(k) for k in range(count)])
    out = df.withColumn("_k", F.explode(steps)).withColumn(
        START, floor_to(t, slide, offset) - F.col("_k") * F.lit(slide)
    )
    if size % slide:
        out = out.where(F.col(START) + F.lit(size) > t)
    return out.drop("_k")


def to_timestamp(v: Column, unit: str) -> Column:
    return F.timestamp_millis(v) if unit == "ms" else F.timestamp_micros(v)


def bounds(size: int, unit: str) -> list[Column]:
    return [
        to_timestamp(F.col(START), unit).alias("window_start"),
        to_timestamp(F.col(START) + F.lit(size), unit).alias("window_end"),
    ]


def _complete(readings: DataFrame, need_ts: bool = True) -> DataFrame:
    cond = F.col("sensor_id").isNotNull() & F.col("vc").isNotNull()
    if need_ts:
        cond = cond & F.col("ts").isNotNull()
    return readings.where(cond)


def _count_sum(df: DataFrame, keys: list[str], size: int, unit: str) -> DataFrame:
    agg = df.groupBy(*keys, START).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    )
    return agg.select(*keys, *bounds(size, unit), "n", "vc_sum")


def tumbling_window(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per sensor count and sum of levels in tumbling event-time windows."""
    rows = with_window(_complete(readings), F.col("ts"), size_ms)
    return _count_sum(rows, ["sensor_id"], size_ms, "ms")


def sliding_window(readings: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """Per sensor count and sum of levels in sliding event-time windows."""
    rows = with_window(_complete(readings), F.col("ts"), size_ms, slide_ms)
    return _count_sum(rows, ["sensor_id"], size_ms, "ms")


def arrival_tumbling_window(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per sensor count and sum in tumbling windows of arrival (processing) time."""
    size = size_ms * 1000
    rows = with_window(_complete(readings, need_ts=False), F.unix_micros("arrival_time"), size)
    return _count_sum(rows, ["sensor_id"], size, "us")


def arrival_sliding_window(readings: DataFrame, size_ms: int = 10_000, slide_ms: int = 2_000) -> DataFrame:
    """Per sensor count and sum in sliding windows of arrival time.

    A reading counts in several windows. Where sensors send seldom, few readings share a window, and
    combining them before the shuffle would fill each task with more windows than it has readings.
    Such readings are dealt out first, by sensor and by the span in which their windows start, to as
    many tasks as their windows ask for. Only there are they copied to the windows.
    """
    size, slide = size_ms * 1000, slide_ms * 1000
    per_reading = -(-size // slide)
    rows, t = _complete(readings, need_ts=False), F.unix_micros("arrival_time")
    seen = rows.agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("sensor_id").alias("sensors"), F.coalesce(F.max(t) - F.min(t), F.lit(0)).alias("time")
    ).first()
    copies, possible = seen["n"] * per_reading, seen["sensors"] * (seen["time"] // slide + per_reading)
    if copies <= scan.ROWS_PER_TASK or possible <= seen["n"]:
        return _count_sum(with_window(rows, t, size, slide), ["sensor_id"], size, "us")
    width = SIZES_PER_SPAN * per_reading * slide
    last = floor_to(t, slide)
    # a reading near the edge of a span is in two, each with the windows that start there
    spans = F.array_distinct(F.array(floor_to(last - F.lit((per_reading - 1) * slide), width), floor_to(last, width)))
    rows = rows.select("sensor_id", "vc", "arrival_time", F.explode(spans).alias(SPAN)).withMetadata(SPAN, {"rows": copies})
    windows = with_window(scan.spread(rows, ["sensor_id"], SPAN), t, size, slide)
    windows = windows.where(floor_to(F.col(START), width).eqNullSafe(F.col(SPAN)))
    return _count_sum(windows, ["sensor_id", SPAN], size, "us").drop(SPAN)


def offset_window(readings: DataFrame, size_ms: int = 10_000, offset_ms: int = 5_000) -> DataFrame:
    """Per sensor tumbling arrival-time windows shifted by ``offset_ms``."""
    size = size_ms * 1000
    rows = with_window(_complete(readings, need_ts=False), F.unix_micros("arrival_time"), size, offset=offset_ms * 1000)
    return _count_sum(rows, ["sensor_id"], size, "us")


def window_all(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Count and sum of all sensors together per tumbling event-time window, with the
    number of distinct sensor ids seen."""
    rows = with_window(readings.where(F.col("ts").isNotNull() & F.col("vc").isNotNull()), F.col("ts"), size_ms)
    agg = rows.groupBy(START).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
        F.count_distinct("sensor_id").alias("sensors"),
    )
    return agg.select(*bounds(size_ms, "ms"), "n", "vc_sum", "sensors")


def window_reduce(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """The first-arrived reading of each sensor window with its level replaced by the sum."""
    rows = with_window(_complete(readings), F.col("ts"), size_ms)
    agg = rows.groupBy("sensor_id", START).agg(
        F.min("seq").alias("first_seq"),
        F.min_by("ts", "seq").alias("ts"),
        F.sum(F.col("vc").cast("bigint")).alias("vc"),
    )
    return agg.select("sensor_id", *bounds(size_ms, "ms"), "first_seq", "ts", "vc")


def window_contents(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Bounds, row count and all rows ``(seq, ts, vc)`` of each sensor window, by seq."""
    rows = with_window(_complete(readings), F.col("ts"), size_ms)
    agg = rows.groupBy("sensor_id", START).agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.struct("seq", "ts", "vc"))).alias("rows"),
    )
    return agg.select("sensor_id", *bounds(size_ms, "ms"), "n", "rows")


def window_summary(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Incremental summary of each sensor window with a text report of key, bounds and sum."""
    rows = with_window(_complete(readings), F.col("ts"), size_ms)
    agg = rows.groupBy("sensor_id", START).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
        F.min("vc").alias("vc_min"),
        F.max("vc").alias("vc_max"),
        F.avg("vc").cast("double").alias("vc_avg"),
    )
    report = F.concat(
        F.lit("sensor "), F.col("sensor_id"), F.lit(" window ["),
        utc_text_from_micros(F.col(START) * 1000, MS_PATTERN), F.lit(", "),
        utc_text_from_micros((F.col(START) + F.lit(size_ms)) * 1000, MS_PATTERN), F.lit(") sum "),
        F.col("vc_sum").cast("string"),
    )
    return agg.select(
        "sensor_id", *bounds(size_ms, "ms"), "n", "vc_sum", "vc_min", "vc_max", "vc_avg", report.alias("report")
    )


def window_aggregate(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """The sum of each sensor window rendered as a labelled string (incremental aggregate)."""
    rows = with_window(_complete(readings), F.col("ts"), size_ms)
    agg = rows.groupBy("sensor_id", START).agg(F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))
    label = F.concat(F.lit("sum of levels: "), F.col("vc_sum").cast("string"))
    return agg.select("sensor_id", *bounds(size_ms, "ms"), label.alias("result"))
