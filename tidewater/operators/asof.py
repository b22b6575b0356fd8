"""As-of lookups: for each event, the latest control row at or before its time.

The control inputs (thresholds, department announcements) grow with the data, so they are
not broadcast. Events and controls are unioned and scanned in time order within bounded
time buckets; the applying control is the running maximum of an ordered struct whose
leading fields are the control's time and tie-breakers. Earlier buckets contribute their
maximum as a carry, so neither a hot key nor a long control history sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.plans import scan

DEFAULT_THRESHOLD = 100000


def latest_at_or_before(
    events: DataFrame,
    event_time: Column,
    controls: DataFrame,
    control_time: Column,
    control_value: Column,
    keys: list[str],
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Events plus ``_asof``: the greatest ``control_value`` among controls of the same keys
    with ``control_time <= event_time``. Controls sort before events at equal times."""
    ev = events.withColumn("_t", event_time).withColumn("_kind", F.lit(1))
    ct = controls.select(*keys, control_time.alias("_t"), F.lit(0).alias("_kind"), control_value.alias("_cand"))
    u = ev.unionByName(ct, allowMissingColumns=True)
    b = scan.add_bucket(u, F.col("_t"), rows_per_bucket)
    inner = scan.spread(b, keys).withColumn("_in", F.max("_cand").over(scan.slice_window(keys, ["_t", "_kind"])))
    # every slice needs a summary row, also those holding only events: the slice list is a
    # cheap hash aggregate, and only control rows enter the struct aggregate
    slices = b.select(*keys, scan.BUCKET).distinct()
    control_max = b.where(F.col("_kind") == 0).groupBy(*keys, scan.BUCKET).agg(F.max("_cand").alias("_bmax"))
    summary = slices.join(control_max, [*keys, scan.BUCKET], "left")
    carry = summary.select(*keys, scan.BUCKET, F.max("_bmax").over(scan.earlier_buckets(keys)).alias("_cmax"))
    j = scan.join_carry(inner.where(F.col("_kind") == 1), carry, keys)
    return j.withColumn("_asof", F.greatest("_in", "_cmax")).drop("_in", "_cmax", "_cand", "_t", "_kind", scan.BUCKET)


def _threshold_value() -> Column:
    return F.struct(
        F.unix_micros("set_at").alias("at"), F.col("change_id").alias("change_id"), F.col("threshold").alias("threshold")
    )


def with_threshold(
    readings: DataFrame, thresholds: DataFrame, keyed: bool = False, default: int = DEFAULT_THRESHOLD, rows_per_bucket: int | None = None
) -> DataFrame:
    """``seq, sensor_id, vc, arrival_time`` and the ``threshold`` in force on arrival: the global
    one, or with ``keyed`` that of the reading's own sensor."""
    own = F.col("sensor_id").isNotNull() if keyed else F.col("sensor_id").isNull()
    controls = thresholds.where(F.col("threshold").isNotNull() & own)
    rated = latest_at_or_before(
        readings.select("seq", "sensor_id", "vc", "arrival_time"), F.unix_micros("arrival_time"),
        controls, F.unix_micros("set_at"), _threshold_value(), ["sensor_id"] if keyed else [], rows_per_bucket,
    )
    return rated.withColumn("threshold", F.coalesce("_asof.threshold", F.lit(default))).drop("_asof")


def threshold_alerts(
    readings: DataFrame, thresholds: DataFrame, keyed: bool = False, default: int = DEFAULT_THRESHOLD,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Readings strictly above the latest threshold received at or before their arrival.

    Global thresholds (null sensor) apply to all sensors; with ``keyed`` only thresholds of
    the reading's own sensor apply. Ties in ``set_at`` go to the greatest ``change_id``;
    until a threshold exists, ``default`` applies with a null ``change_id``.
    """
    keys = ["sensor_id"] if keyed else []
    ev = readings.where(F.col("vc").isNotNull())
    ctl = thresholds.where(F.col("threshold").isNotNull())
    if keyed:
        ev = ev.where(F.col("sensor_id").isNotNull())
        ctl = ctl.where(F.col("sensor_id").isNotNull())
    else:
        ctl = ctl.where(F.col("sensor_id").isNull())
    j = latest_at_or_before(
        ev.select("seq", "sensor_id", "vc", "arrival_time"), F.unix_micros("arrival_time"),
        ctl, F.unix_micros("set_at"), _threshold_value(), keys, rows_per_bucket,
    )
    threshold = F.coalesce(F.col("_asof.threshold"), F.lit(default))
    return j.where(F.col("vc") > threshold).select(
        "seq", "sensor_id", "vc", threshold.cast("int").alias("threshold"), F.col("_asof.change_id").alias("change_id")
    )


def dept_name_as_of(emp: DataFrame, dept: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Each employee event with its department's name as last announced at or before it.

    Among announcements at the same time the smallest name wins, so those are reduced to
    one per (department, time) first.
    """
    announced = (
        dept.where(F.col("deptno").isNotNull() & F.col("dname").isNotNull())
        .groupBy("deptno", "ts")
        .agg(F.min("dname").alias("dname"))
    )
    value = F.struct(F.col("ts").alias("t"), F.col("dname").alias("dname"))
    j = latest_at_or_before(
        emp.select("empno", "ename", "deptno", "ts"), F.col("ts"), announced, F.col("ts"), value, ["deptno"],
        rows_per_bucket,
    )
    return j.select("empno", "ename", "deptno", "ts", F.col("_asof.dname").alias("dname"), F.col("_asof.t").alias("dept_ts"))
