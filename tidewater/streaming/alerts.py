"""The alerting job as a stream: jump, threshold and silence alerts in one table.

Each micro-batch reads the per-sensor state left by the previous batch (the last level,
and the silence deadline still pending with the reading that set it) and the arrival
clock, computes its alerts, and writes alerts, state and clock into folders named after
the batch. A batch that runs again after a failure reads the same earlier state and
replaces its own output, so a restart from the checkpoint repeats no alert.

Silence deadlines fire when the sensor's next reading arrives strictly after them, or as
soon as the arrival clock (latest arrival so far) passes them; with arrivals in order this
equals the batch definition over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators.asof import threshold_alerts
from tidewater.streaming.sinks import BATCH_COLUMN

STATE_SCHEMA = "sensor_id STRING, last_vc INT, pending_seq BIGINT, pending_us BIGINT"
ALERT_COLUMNS = ["kind", "seq", "sensor_id", "vc"]


def _previous(spark, root: str, batch_id: int, schema: str) -> DataFrame:
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{BATCH_COLUMN}={batch_id - 1}")


def alert_batch(batch: DataFrame, batch_id: int, thresholds: DataFrame, base: str,
                limit: int = 10, timeout_ms: int = 10_000) -> None:
    spark = batch.sparkSession
    state = _previous(spark, f"{base}/state", batch_id, STATE_SCHEMA)
    clock_prev = _previous(spark, f"{base}/clock", batch_id, "clock_us BIGINT").first()
    batch_clock = batch.agg(F.max(F.unix_micros("arrival_time"))).first()[0]
    clocks = [c for c in (clock_prev[0] if clock_prev else None, batch_clock) if c is not None]
    clock = max(clocks) if clocks else None
    timeout = timeout_ms * 1000
    clock_lit = F.lit(clock).cast("bigint")

    # jump alerts: a sensor's first level in this batch compares with its stored level;
    # the bucketed scan keeps a hot sensor's rows spread over many tasks
    jumps = ordered.jump_alerts(batch, limit, initial=state).select(
        F.lit("jump").alias("kind"), "seq", "sensor_id", "vc"
    )

    over = threshold_alerts(batch, thresholds).select(F.lit("threshold").alias("kind"), "seq", "sensor_id", "vc")

    # silence: deadlines set in this batch fire against the next reading or the clock;
    # the deadline still pending from earlier batches fires against the first new reading
    fired_now = (
        ordered.arrival_timers(batch, timeout_ms, horizon_us=clock if clock is not None else -(2**62))
        .select(F.lit("silence").alias("kind"), "seq", "sensor_id", F.lit(None).cast("int").alias("vc"))
    )
    rows = batch.where(F.col("sensor_id").isNotNull()).select("seq", "sensor_id", F.unix_micros("arrival_time").alias("at_us"))
    first_arrival = rows.groupBy("sensor_id").agg(F.min_by("at_us", "seq").alias("first_us"))
    pending = state.where(F.col("pending_us").isNotNull()).join(first_arrival, "sensor_id", "left")
    fired_pending = pending.where(
        F.when(F.col("first_us").isNotNull(), F.col("first_us") > F.col("pending_us"))
        .otherwise(F.col("pending_us") < clock_lit)
    ).select(F.lit("silence").alias("kind"), F.col("pending_seq").alias("seq"), "sensor_id",
             F.lit(None).cast("int").alias("vc"))

    alerts = jumps.unionByName(over).unionByName(fired_now).unionByName(fired_pending)
    alerts.write.mode("overwrite").partitionBy("kind").parquet(f"{base}/alerts/{BATCH_COLUMN}={batch_id}")

    # new state: last level, and the last reading's deadline while the clock has not passed it
    levels = batch.where(F.col("sensor_id").isNotNull() & F.col("vc").isNotNull())
    last_level = levels.groupBy("sensor_id").agg(F.max_by("vc", "seq").alias("b_vc"))
    last_row = rows.groupBy("sensor_id").agg(F.max("seq").alias("b_seq"), F.max_by("at_us", "seq").alias("b_at"))
    merged = (
        state.join(last_level, "sensor_id", "full").join(last_row, "sensor_id", "full")
        .select(
            "sensor_id",
            F.coalesce("b_vc", "last_vc").alias("last_vc"),
            F.when(F.col("b_seq").isNotNull(), F.col("b_seq")).otherwise(F.col("pending_seq")).alias("_ps"),
            F.when(F.col("b_seq").isNotNull(), F.col("b_at") + F.lit(timeout)).otherwise(F.col("pending_us")).alias("_pu"),
        )
    )
    live = F.col("_pu").isNotNull() & ~(F.col("_pu") < clock_lit)
    new_state = merged.select(
        "sensor_id", "last_vc",
        F.when(live, F.col("_ps")).alias("pending_seq"),
        F.when(live, F.col("_pu")).alias("pending_us"),
    )
    new_state.write.mode("overwrite").parquet(f"{base}/state/{BATCH_COLUMN}={batch_id}")
    spark.createDataFrame([(clock,)], "clock_us BIGINT").write.mode("overwrite").parquet(
        f"{base}/clock/{BATCH_COLUMN}={batch_id}"
    )


def start_alert_job(readings: DataFrame, thresholds: DataFrame, base: str, trigger: dict | None = None):
    """Run the alert job over a readings stream; alerts land in ``base/alerts``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            alert_batch(batch, batch_id, thresholds, base)
        finally:
            batch.unpersist()

    return (
        readings.writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(run)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_alerts(spark, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/alerts").select(*ALERT_COLUMNS)
