"""Reports over cleaned readings: even level series, confirmed alerts and delivery times.

The first two take usable readings, the last all readings with the outcome of their checks,
both as :mod:`tidewater.operators.ingest` makes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ingest import usable_readings
from tidewater.operators.ordered import jump_alerts
from tidewater.operators.sessions import session_cells
from tidewater.plans import scan
from tidewater.plans.session import written

MICROS_PER_DAY = 86_400_000_000


def level_series(readings: DataFrame, step_ms: int = 300_000, max_age_ms: int = 3_600_000) -> DataFrame:
    """Each sensor's last known level at every multiple of ``step_ms``, while younger than ``max_age_ms``.

    Only the last reading before each point matters, so readings are first reduced to one for
    each sensor and point. Each then fills the points up to the next one or its greatest age.
    Columns ``sensor_id, grid_ts, vc, ts``.
    """
    point = F.col("ts") + F.pmod(-F.col("ts"), F.lit(step_ms))
    last = readings.groupBy("sensor_id", point.alias("point")).agg(F.max(F.struct("ts", "seq", "vc")).alias("last"))
    following = F.lead("point").over(Window.partitionBy("sensor_id").orderBy("point"))
    oldest = F.col("last.ts") + F.lit(max_age_ms - 1)
    until = F.least(oldest - F.pmod(oldest, F.lit(step_ms)), following - F.lit(step_ms))
    filled = last.withColumn("until", until).where(F.col("until") >= F.col("point"))
    grid = F.explode(F.sequence("point", "until", F.lit(step_ms).cast("bigint")))
    return filled.select("sensor_id", grid.alias("grid_ts"), "last.vc", "last.ts")


def confirmed_alerts(readings: DataFrame, within_ms: int = 60_000, rows_per_bucket: int | None = None) -> DataFrame:
    """Jump alerts with the number of other sensors of the gateway that jumped at about the same time.

    The spans around a sensor's alerts are merged, so at any instant a sensor is covered once or
    not at all. The sensors that confirm an alert are then those covered at its time, without its
    own: a running count of spans that began and ended, with no join of alerts with alerts.
    Columns ``seq, sensor_id, source, ts, vc, confirmed_by``.
    """
    # the alerts enter both the spans and the count, and each is read several times
    alerts = written(jump_alerts(readings, rows_per_bucket=rows_per_bucket, keep=("source", "ts")).drop("prev"), "jump_alerts")
    ts, within = F.col("ts"), F.lit(within_ms)
    cells = session_cells(alerts, ["source", "sensor_id"], ts - within, ts + within, max(1, 2 * within_ms))
    spans = cells.select("source", F.col("_session").alias("begin"), F.col("_session_end").alias("end"), "sensor_id").distinct()
    # at equal times spans begin before alerts are counted, and end after
    edges = spans.select("source", F.inline(F.array(
        F.struct(F.col("begin").alias("ts"), F.lit(0).alias("kind"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("ts"), F.lit(2).alias("kind"), F.lit(-1).alias("change")),
    )))
    both = alerts.withColumn("kind", F.lit(1)).withColumn("change", F.lit(0)).unionByName(edges, allowMissingColumns=True)
    both = scan.add_bucket(both, ts, rows_per_bucket)
    inner = scan.spread(both, ["source"]).withColumn("open", F.sum("change").over(scan.slice_window(["source"], ["ts", "kind"])))
    summary = both.groupBy("source", scan.BUCKET).agg(F.sum("change").alias("change"))
    carry = summary.select("source", scan.BUCKET, F.sum("change").over(scan.earlier_buckets(["source"])).alias("earlier"))
    counted = scan.join_carry(inner.where(F.col("kind") == 1), carry, ["source"])
    others = F.col("open") + F.coalesce("earlier", F.lit(0)) - 1
    return counted.select("seq", "sensor_id", "source", "ts", "vc", others.alias("confirmed_by"))


def delivery_report(checked: DataFrame) -> DataFrame:
    """For each gateway and UTC day of arrival: readings kept, re-sent and rejected, and delivery delays.

    ``checked`` is what :func:`tidewater.operators.ingest.checked_readings` returns. The delays are
    exact: the smallest that half, and 95 %, of the kept readings do not exceed. Equal delays are
    counted first, and their running count is made second by second, so a busy gateway is shared
    by many tasks.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrival_time") / F.lit(MICROS_PER_DAY)).cast("int")).alias("day")
    keys = ["source", "day"]
    totals = checked.groupBy("source", day).agg(F.count(F.lit(1)).alias("n"), F.count("reason").alias("rejected"))
    delay = (F.unix_millis("arrival_time") - F.col("ts")).alias("delay")
    delays = usable_readings(checked).groupBy("source", day, delay).agg(F.count(F.lit(1)).alias("rows"))
    delays = delays.withColumn(scan.BUCKET, F.floor(F.col("delay") / 1000))
    inner = delays.withColumn("upto", F.sum("rows").over(scan.slice_window(keys, ["delay"])))
    summary = delays.groupBy(*keys, scan.BUCKET).agg(F.sum("rows").alias("rows"))
    carry = summary.select(
        *keys, scan.BUCKET, F.sum("rows").over(scan.earlier_buckets(keys)).alias("earlier"),
        F.sum("rows").over(scan.all_buckets(keys)).alias("kept"),
    )
    ranked = scan.join_carry(inner, carry, keys)
    upto = F.col("upto") + F.coalesce("earlier", F.lit(0))
    reaches = lambda percent: F.min(F.when(upto * 100 >= F.col("kept") * percent, F.col("delay")))
    kept = ranked.groupBy(*keys).agg(F.max("kept").alias("kept"), reaches(50).alias("delay_p50"), reaches(95).alias("delay_p95"))
    report = totals.join(kept, keys, "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
    resent = F.col("n") - F.col("kept") - F.col("rejected")
    return report.select(*keys, "n", "kept", resent.alias("resent"), "rejected", "delay_p50", "delay_p95")
