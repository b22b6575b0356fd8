"""Ordered per-key analytics: jumps, baselines with expiry, silence timers, count windows,
triggered windows and running top-k.

All run on the bucketed scan of :mod:`tidewater.plans.scan`, so a key's rows are split into
bounded slices; only small per-slice summaries cross slice borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.plans import scan


def _keyed(readings: DataFrame, need_vc: bool = True) -> DataFrame:
    cond = F.col("sensor_id").isNotNull()
    if need_vc:
        cond = cond & F.col("vc").isNotNull()
    return readings.where(cond)


def row_numbers(
    df: DataFrame,
    keys: list[str],
    order: str | list = "seq",
    rows_per_bucket: int | None = None,
    name: str = "r",
    bucket_on: Column | None = None,
) -> DataFrame:
    """Add the 1-based position ``name`` of each row within its key in ``order``.

    ``bucket_on`` must be a long, non-decreasing in ``order``; it defaults to the first
    order column.
    """
    order = [order] if isinstance(order, str) else list(order)
    first = F.col(order[0]) if isinstance(order[0], str) else order[0]
    b = scan.add_bucket(df, bucket_on if bucket_on is not None else first, rows_per_bucket)
    inner = scan.spread(b, keys).withColumn("_rn", F.row_number().over(scan.slice_order(keys, order)))
    summary = b.groupBy(*keys, scan.BUCKET).agg(F.count(F.lit(1)).alias("_cnt"))
    carry = summary.select(*keys, scan.BUCKET, F.sum("_cnt").over(scan.earlier_buckets(keys)).alias("_before"))
    j = scan.join_carry(inner, carry, keys)
    return j.withColumn(name, (F.col("_rn") + F.coalesce("_before", F.lit(0))).cast("bigint")).drop(
        "_rn", "_before", scan.BUCKET
    )


def jump_alerts(
    readings: DataFrame, limit: int = 10, rows_per_bucket: int | None = None, initial: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Readings whose level differs from the sensor's previous level by more than ``limit``.

    The first reading of a sensor compares with its level in ``initial`` (columns
    ``sensor_id, last_vc``, e.g. state kept by a stream), else with 0.
    Columns ``seq, sensor_id, vc, prev`` and those named in ``keep``.
    """
    rows = scan.add_bucket(_keyed(readings).select("seq", "sensor_id", "vc", *keep), F.col("seq"), rows_per_bucket)
    keys = ["sensor_id"]
    inner = scan.spread(rows, keys).withColumn("_lag", F.lag("vc").over(scan.slice_order(keys, ["seq"])))
    summary = rows.groupBy("sensor_id", scan.BUCKET).agg(F.max_by("vc", "seq").alias("_last"))
    carry = summary.select(
        "sensor_id", scan.BUCKET, F.lag("_last").over(scan.bucket_order(keys)).alias("_carry")
    )
    if initial is not None:
        # only a key's first slice has no earlier slice; there the initial level applies
        carry = carry.join(initial.select("sensor_id", "last_vc"), "sensor_id", "left").select(
            "sensor_id", scan.BUCKET, F.coalesce("_carry", "last_vc").alias("_carry")
        )
    j = scan.join_carry(inner, carry, keys)
    prev = F.coalesce("_lag", "_carry", F.lit(0))
    return j.where(F.abs(F.col("vc").cast("bigint") - prev) > F.lit(limit)).select(
        "seq", "sensor_id", "vc", prev.cast("int").alias("prev"), *keep
    )


def jump_alerts_ttl(
    readings: DataFrame,
    limit: int = 10,
    low: int = 30,
    ttl_ms: int = 10_000,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Jump alerts against a baseline set only by levels below ``low`` that expires.

    The baseline is the sensor's latest earlier reading with ``vc < low``; it counts as 0
    when there is none or when it was written ``ttl_ms`` or more of arrival time ago.
    """
    rows = scan.add_bucket(
        _keyed(readings).select("seq", "sensor_id", "vc", F.unix_micros("arrival_time").alias("_at")),
        F.col("seq"),
        rows_per_bucket,
    )
    keys = ["sensor_id"]
    # max over (seq, ...) is the latest qualifying row
    cand = F.when(F.col("vc") < F.lit(low), F.struct(F.col("seq").alias("s"), F.col("_at").alias("at"), F.col("vc").alias("v")))
    inner = scan.spread(rows, keys).withColumn("_in", F.max(cand).over(scan.slice_window_before(keys, ["seq"])))
    # seq is unique, so the latest candidate's fields come from numeric max_by aggregates,
    # which hash-aggregate; the struct is rebuilt on the small summary
    low_row = F.col("vc") < F.lit(low)
    summary = rows.groupBy("sensor_id", scan.BUCKET).agg(
        F.max(F.when(low_row, F.col("seq"))).alias("_s"),
        F.max_by(F.when(low_row, F.col("_at")), F.when(low_row, F.col("seq"))).alias("_a"),
        F.max_by(F.when(low_row, F.col("vc")), F.when(low_row, F.col("seq"))).alias("_v"),
    ).select(
        "sensor_id", scan.BUCKET,
        F.when(F.col("_s").isNotNull(), F.struct(F.col("_s").alias("s"), F.col("_a").alias("at"), F.col("_v").alias("v"))).alias("_b"),
    )
    carry = summary.select("sensor_id", scan.BUCKET, F.max("_b").over(scan.earlier_buckets(keys)).alias("_c"))
    j = scan.join_carry(inner, carry, keys)
    base = F.greatest("_in", "_c")
    baseline = F.when(base.isNull() | (F.col("_at") - base["at"] >= F.lit(ttl_ms * 1000)), F.lit(0)).otherwise(base["v"])
    return (
        j.withColumn("baseline", baseline.cast("int"))
        .where(F.abs(F.col("vc").cast("bigint") - F.col("baseline")) > F.lit(limit))
        .select("seq", "sensor_id", "vc", "baseline")
    )


def arrival_timers(
    readings: DataFrame, timeout_ms: int = 10_000, rows_per_bucket: int | None = None, horizon_us: int | None = None
) -> DataFrame:
    """Silence alerts: each reading sets a deadline ``arrival_time + timeout`` that the
    sensor's next reading cancels. A deadline fires when the next reading arrives strictly
    after it or, for the last reading, when it lies strictly before the horizon: the latest
    arrival of the whole table unless ``horizon_us`` (epoch microseconds) is given.
    Columns ``sensor_id, seq, deadline``.
    """
    horizon = horizon_us if horizon_us is not None else readings.agg(F.max(F.unix_micros("arrival_time"))).first()[0]
    rows = scan.add_bucket(
        _keyed(readings, need_vc=False).select("seq", "sensor_id", F.unix_micros("arrival_time").alias("_at")),
        F.col("seq"),
        rows_per_bucket,
    )
    keys = ["sensor_id"]
    inner = scan.spread(rows, keys).withColumn("_next", F.lead("_at").over(scan.slice_order(keys, ["seq"])))
    summary = rows.groupBy("sensor_id", scan.BUCKET).agg(F.min_by("_at", "seq").alias("_first"))
    carry = summary.select("sensor_id", scan.BUCKET, F.lead("_first").over(scan.bucket_order(keys)).alias("_cnext"))
    j = scan.join_carry(inner, carry, keys)
    deadline = F.col("_at") + F.lit(timeout_ms * 1000)
    nxt = F.coalesce("_next", "_cnext")
    fired = F.when(nxt.isNotNull(), nxt > deadline).otherwise(deadline < F.lit(horizon))
    return j.where(fired).select("sensor_id", "seq", F.timestamp_micros(deadline).alias("deadline"))


def event_timers(readings: DataFrame, timeout_ms: int = 10_000, delay_ms: int = 3_000) -> DataFrame:
    """Distinct per-sensor event-time deadlines ``ts + timeout`` that the final watermark
    (greatest ts minus delay minus 1 ms) has passed."""
    final_wm = readings.agg(F.max("ts")).first()[0]
    rows = readings.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    if final_wm is None:
        return rows.select("sensor_id", F.col("ts").alias("deadline")).limit(0)
    limit = final_wm - delay_ms - 1
    return (
        rows.select("sensor_id", (F.col("ts") + F.lit(timeout_ms)).alias("deadline"))
        .where(F.col("deadline") <= F.lit(limit))
        .distinct()
    )


def count_window_sliding(
    readings: DataFrame, size: int = 3, slide: int = 2, rows_per_bucket: int | None = None
) -> DataFrame:
    """At every ``slide``-th reading of a sensor, its last ``min(size, r)`` readings.

    Each row is copied to the (at most ``ceil(size/slide)``) emissions that contain it and
    the emissions are grouped, so every group holds at most ``size`` rows.
    """
    rows = row_numbers(_keyed(readings).select("seq", "sensor_id", "vc"), ["sensor_id"], rows_per_bucket=rows_per_bucket)
    first_end = F.ceil(F.col("r") / F.lit(slide)) * F.lit(slide)
    last_end = F.floor((F.col("r") + F.lit(size - 1)) / F.lit(slide)) * F.lit(slide)
    ends = F.when(first_end <= last_end, F.sequence(first_end.cast("bigint"), last_end.cast("bigint"), F.lit(slide).cast("bigint")))
    exploded = rows.select("seq", "sensor_id", "vc", "r", F.explode(ends).alias("_end"))
    grouped = exploded.groupBy("sensor_id", "_end").agg(
        F.max("r").alias("_maxr"),
        F.max_by("seq", "r").alias("end_seq"),
        F.count(F.lit(1)).cast("int").alias("n"),
        F.array_sort(F.collect_list(F.struct("r", "vc"))).alias("_rows"),
        F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
    )
    return grouped.where(F.col("_maxr") == F.col("_end")).select(
        "sensor_id", "end_seq", "n", F.transform("_rows", lambda x: x["vc"]).alias("vcs"), "vc_sum"
    )


def sliding_means(rows: DataFrame, size: int = 3, slide: int = 2) -> DataFrame:
    """At every ``slide``-th position ``r`` of a sensor, the mean level of its last ``size`` rows.

    ``rows`` has ``sensor_id, r, ts, vc``; positions may start anywhere, so that a stream can
    continue. An end is left out if its own row is missing. Columns ``sensor_id, r, ts, n, vc_avg``.
    """
    # every row goes to the few ends whose windows hold it, so no group exceeds ``size`` rows
    first, most = F.ceil(F.col("r") / F.lit(slide)) * slide, F.col("r") + F.lit(size - 1)
    ends = F.when(first <= most, F.sequence(first.cast("bigint"), most.cast("bigint"), F.lit(slide).cast("bigint")))
    spread = rows.select("sensor_id", "r", "ts", "vc", F.explode(ends).alias("_end"))
    own = F.col("r") == F.col("_end")
    windows = spread.groupBy("sensor_id", "_end").agg(
        F.max("r").alias("r"), F.max(F.when(own, F.col("ts"))).alias("ts"), F.count(F.lit(1)).cast("int").alias("n"), F.avg("vc").alias("vc_avg")
    )
    return windows.where(own).select("sensor_id", "r", "ts", "n", "vc_avg")


def count_window_tumbling(readings: DataFrame, n: int = 5, rows_per_bucket: int | None = None) -> DataFrame:
    """Disjoint groups of ``n`` consecutive readings per sensor; incomplete tails are dropped."""
    rows = row_numbers(_keyed(readings).select("seq", "sensor_id", "vc"), ["sensor_id"], rows_per_bucket=rows_per_bucket)
    g = F.floor((F.col("r") - 1) / F.lit(n)).cast("bigint")
    return (
        rows.groupBy("sensor_id", g.alias("group_no"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
            F.max("vc").alias("vc_max"),
        )
        .where(F.col("_n") == F.lit(n))
        .drop("_n")
    )


def count_window_all(readings: DataFrame, n: int = 5, rows_per_bucket: int | None = 500_000) -> DataFrame:
    """Disjoint groups of ``n`` consecutive readings over the whole stream, with no key."""
    rows = row_numbers(readings.where(F.col("vc").isNotNull()).select("seq", "sensor_id", "vc"), [],
                       rows_per_bucket=rows_per_bucket)
    g = F.floor((F.col("r") - 1) / F.lit(n)).cast("bigint")
    return (
        rows.groupBy(g.alias("group_no"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
        .where(F.col("_n") == F.lit(n))
        .drop("_n")
    )


def triggered_window(
    readings: DataFrame,
    n: int = 5,
    condition: Column | None = None,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """For each reading meeting ``condition`` (default ``vc > 100``), aggregate the
    sensor's last ``n`` readings ending with it.

    Rows are cut into blocks of ``n`` positions; a trigger needs only its own block and the
    one before, so triggers join the rows on ``(sensor, block)`` and no key is ever whole.
    """
    cond = condition if condition is not None else F.col("vc") > F.lit(100)
    rows = row_numbers(
        _keyed(readings).select("seq", "sensor_id", "ts", "vc", cond.alias("_hit")), ["sensor_id"],
        rows_per_bucket=rows_per_bucket,
    )
    block = F.floor((F.col("r") - 1) / F.lit(n)).cast("bigint")
    triggers = rows.where("_hit").select(
        F.col("seq").alias("t_seq"), "sensor_id", F.col("r").alias("t_r"),
        F.explode(F.array(block, block - 1)).alias("_blk"),
    )
    members = rows.select("sensor_id", block.alias("_blk"), "r", "vc")
    pairs = triggers.join(members, ["sensor_id", "_blk"]).where(
        (F.col("r") <= F.col("t_r")) & (F.col("r") > F.col("t_r") - F.lit(n))
    )
    return pairs.groupBy("t_seq", "sensor_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.avg("vc").cast("double").alias("vc_avg"),
        F.max("vc").alias("vc_max"),
    ).withColumnRenamed("t_seq", "seq")


def _stacked_top(df: DataFrame, keys: list[str], order: list, value: str, k: int, prefix: str, frame_keys=None) -> DataFrame:
    """Add running ``k`` largest values as columns ``prefix1..prefixk`` (null while absent).

    The j-th largest after row i is the running max over rows r <= i of
    ``least(v_r, (j-1)-th largest before r)``: inserting a value into a sorted top list.
    Each layer is one window over the same partitioning and order, so no extra shuffle.
    """
    from pyspark.sql import Window

    part = frame_keys if frame_keys is not None else keys
    run = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = Window.partitionBy(*part).orderBy(*order)
    out = df.withColumn(f"{prefix}1", F.max(value).over(run))
    for j in range(2, k + 1):
        prev = F.lag(f"{prefix}{j - 1}").over(plain)
        out = out.withColumn(f"_{prefix}lag", prev)
        cand = F.when(F.col(f"_{prefix}lag").isNotNull(), F.least(F.col(value), F.col(f"_{prefix}lag")))
        out = out.withColumn(f"{prefix}{j}", F.max(cand).over(run)).drop(f"_{prefix}lag")
    return out


def _top_array(prefix: str, k: int) -> Column:
    return F.filter(F.array(*[F.col(f"{prefix}{j}") for j in range(1, k + 1)]), lambda x: x.isNotNull())


def running_top_k(readings: DataFrame, k: int = 3, rows_per_bucket: int | None = None) -> DataFrame:
    """Per sensor, its ``k`` highest levels so far after every reading, descending, duplicates kept."""
    keys = ["sensor_id"]
    rows = scan.add_bucket(_keyed(readings).select("seq", "sensor_id", "vc"), F.col("seq"), rows_per_bucket)
    inner = _stacked_top(scan.spread(rows, keys), keys, ["seq"], "vc", k, "m", frame_keys=[*keys, scan.BUCKET])
    # per-slice top k: a rank filter, which Spark pre-limits before its shuffle
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy(*keys, scan.BUCKET).orderBy(F.desc("vc"), "seq"))
    slice_top = rows.withColumn("_rk", rank).where(F.col("_rk") <= F.lit(k)).select(*keys, scan.BUCKET, "_rk", "vc")
    # running top k over the slice tops in bucket order gives each slice's cumulative top
    cum = _stacked_top(slice_top, keys, [scan.BUCKET, "_rk"], "vc", k, "c")
    per_bucket = cum.groupBy(*keys, scan.BUCKET).agg(F.max_by(_top_array("c", k), "_rk").alias("_cum"))
    carry = per_bucket.select(*keys, scan.BUCKET, F.lag("_cum").over(scan.bucket_order(keys)).alias("_carry"))
    j = scan.join_carry(inner, carry, keys)
    merged = F.slice(
        F.sort_array(F.concat(_top_array("m", k), F.coalesce("_carry", F.array().cast("array<int>"))), asc=False), 1, k
    )
    return j.select("seq", "sensor_id", merged.alias("top"))
