"""The merged alert table: jump, threshold and silence alerts over a readings log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators.asof import threshold_alerts


def sensor_alerts(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``kind, seq, sensor_id, vc`` for jump alerts (limit 10, previous level starting at
    0), global threshold alerts (as of arrival, default 100000) and silence alerts (10 s
    after a reading with no next reading); one row per alert kind raised by a reading."""
    jump = ordered.jump_alerts(readings).select(F.lit("jump").alias("kind"), "seq", "sensor_id", "vc")
    over = threshold_alerts(readings, thresholds).select(F.lit("threshold").alias("kind"), "seq", "sensor_id", "vc")
    silence = ordered.arrival_timers(readings).select(
        F.lit("silence").alias("kind"), "seq", "sensor_id", F.lit(None).cast("int").alias("vc")
    )
    return jump.unionByName(over).unionByName(silence)
