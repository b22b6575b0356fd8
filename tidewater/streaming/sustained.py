"""Alarms for levels that stay high, raised when they fall due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.asof import with_threshold
from tidewater.operators.episodes import RUN, number_runs
from tidewater.plans.scan import BUCKET, spread
from tidewater.streaming.store import LOG, Table, TableStore, start_ordered


def sustained_store(spark: SparkSession, base: str) -> TableStore:
    """Table ``alarms``, and ``runs``: the unbroken high readings that each sensor is in now."""
    return TableStore(spark, base, {
        "alarms": Table("sensor_id STRING, seq BIGINT, due_at TIMESTAMP, n BIGINT, vc_max INT"),
        "runs": Table("sensor_id STRING, seq BIGINT, began_us BIGINT, n BIGINT, vc_max INT, told BOOLEAN", replace=True),
        LOG: Table("seq BIGINT, sensor_id STRING, vc INT, arrival_time TIMESTAMP"),
    })


def start_sustained(readings: DataFrame, store: TableStore, thresholds: DataFrame, hold_ms: int = 600_000, trigger: dict | None = None):
    """Raise one alarm when a sensor has stayed above its own threshold for ``hold_ms``.

    The first high reading after a low one, or a sensor's first, starts a timer, which a low reading
    cancels. The clock is the latest arrival of any sensor, so an alarm falls due without another
    reading of its sensor. A run of high readings is carried from batch to batch until it ends, and
    remembers whether its alarm was raised. ``n`` and ``vc_max`` cover the readings up to ``due_at``.
    """
    hold = F.lit(hold_ms * 1000)

    def step(rows: DataFrame, before, facts: dict):
        at = F.unix_micros("arrival_time")
        clock = max(facts.get("clock_us", -(2**63)), rows.agg(F.max(at)).first()[0])
        valid = rows.where(F.col("sensor_id").isNotNull() & F.col("vc").isNotNull())
        rated = with_threshold(valid, thresholds, keyed=True)
        rated = store.hold(rated.select("seq", "sensor_id", "vc", at.alias("at"), (F.col("vc") > F.col("threshold")).alias("high")))
        numbered = store.hold(number_runs(rated))
        high = F.col("high")
        slices = numbered.groupBy("sensor_id", RUN, BUCKET).agg(
            F.min(F.when(high, F.col("seq"))).alias("seq"), F.min(F.when(high, F.col("at"))).alias("began_us"),
            F.max(F.when(~high, F.col("at"))).alias("ended_us"),
        )
        # the run that a sensor was in goes on as its first run of this batch
        carried = before("runs").withColumn(RUN, F.lit(0).cast("bigint"))
        runs = slices.unionByName(carried, allowMissingColumns=True).groupBy("sensor_id", RUN).agg(
            F.min("seq").alias("seq"), F.min("began_us").alias("began_us"), F.max("ended_us").alias("ended_us"),
            F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.max("vc_max").alias("vc_max"), F.coalesce(F.max("told"), F.lit(False)).alias("told"),
        ).where(F.col("seq").isNotNull())
        # readings meet their run slice by slice, so a long run is shared by many tasks
        begins = slices.select("sensor_id", RUN, BUCKET).join(runs.select("sensor_id", RUN, "began_us"), ["sensor_id", RUN])
        held = spread(numbered.where(high), ["sensor_id", RUN]).join(begins, ["sensor_id", RUN, BUCKET]).where(F.col("at") <= F.col("began_us") + hold)
        held = held.groupBy("sensor_id", RUN).agg(F.count("seq").alias("new_n"), F.max("vc").alias("new_max"))
        due = F.col("began_us") + hold
        lasted = (due < F.lit(clock)) & (F.col("ended_us").isNull() | (F.col("ended_us") > due))
        state = store.hold(runs.join(held, ["sensor_id", RUN], "left").select(
            "sensor_id", "seq", "began_us", "ended_us", (F.col("n") + F.coalesce("new_n", F.lit(0))).alias("n"),
            F.greatest("vc_max", "new_max").alias("vc_max"), "told", lasted.alias("lasted"),
        ))
        alarms = state.where(F.col("lasted") & ~F.col("told")).withColumn("due_at", F.timestamp_micros(due))
        going_on = state.where(F.col("ended_us").isNull()).withColumn("told", F.col("told") | F.col("lasted"))
        return {"alarms": alarms, "runs": going_on}, {"clock_us": clock}

    return start_ordered(readings, store, ["seq"], step, trigger)
