"""Live watch over readings: window sums that late readings correct, and outages of gateways.

Both jobs take readings in ``seq`` order, whatever files and batches they arrive in, and keep
their tables and state in a :class:`tidewater.streaming.store.TableStore`. Every batch does work
in proportion to its own rows and to the few values carried over for each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.lateness import lateness_status
from tidewater.operators.sessions import SESSION, session_cells
from tidewater.streaming.store import LOG, Table, TableStore, start_ordered


def _window_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sensor_id", "window_start").agg(*[F.sum(c).alias(c) for c in ("n", "vc_sum", "late_n")])


def late_data_store(spark: SparkSession, base: str) -> TableStore:
    """Tables ``windows`` (one row for each sensor and window) and ``late`` (rows that came too late)."""
    return TableStore(spark, base, {
        "windows": Table("sensor_id STRING, window_start TIMESTAMP, n BIGINT, vc_sum BIGINT, late_n BIGINT", _window_sums),
        "late": Table("seq BIGINT, sensor_id STRING, ts BIGINT, vc INT, watermark BIGINT"),
        LOG: Table("seq BIGINT, sensor_id STRING, ts BIGINT, vc INT"),
    })


def start_late_data(
    readings: DataFrame, store: TableStore, size_ms: int = 10_000, delay_ms: int = 3_000, lateness_ms: int = 5_000, trigger: dict | None = None
):
    """Keep per-sensor window sums, corrected by late readings until their window closes.

    The watermark a reading meets follows the greatest event time before it, which is carried
    from batch to batch. A late but accepted reading adds to the stored sum of its window. One
    that comes after its window has closed goes to ``late``.
    """

    def step(rows: DataFrame, before, facts: dict):
        known = facts.get("greatest_ts")
        labelled = lateness_status(rows.select("seq", "sensor_id", "ts", "vc"), size_ms, delay_ms, lateness_ms, earlier_ts=known)
        counted = labelled.where((F.col("status") != "too_late") & F.col("sensor_id").isNotNull() & F.col("vc").isNotNull())
        sums = counted.select(
            "sensor_id", F.timestamp_millis(F.col("window_end") - F.lit(size_ms)).alias("window_start"), F.lit(1).cast("bigint").alias("n"),
            F.col("vc").cast("bigint").alias("vc_sum"), (F.col("status") == "late_accepted").cast("bigint").alias("late_n"),
        )
        greatest = [t for t in (known, rows.agg(F.max("ts")).first()[0]) if t is not None]
        return {"windows": sums, "late": labelled.where(F.col("status") == "too_late")}, {"greatest_ts": max(greatest, default=None)}

    return start_ordered(readings, store, ["seq"], step, trigger)


OUTAGE = "source STRING, last_seq BIGINT, last_seen TIMESTAMP, back_at TIMESTAMP, n BIGINT"


def _outages_once(rows: DataFrame) -> DataFrame:
    """One row for each outage: a later report fills in when the gateway came back."""
    merged = rows.groupBy("source", "last_seq", "last_seen", "n").agg(F.max("back_at").alias("back_at"))
    return merged.select("source", "last_seq", "last_seen", "back_at", "n")


def outage_store(spark: SparkSession, base: str) -> TableStore:
    """Table ``outages``, and ``runs``: each gateway's readings since its last outage."""
    return TableStore(spark, base, {
        "outages": Table(OUTAGE, _outages_once),
        "runs": Table("source STRING, first_us BIGINT, until_us BIGINT, last_seq BIGINT, n BIGINT", replace=True),
        LOG: Table("seq BIGINT, source STRING, arrival_time TIMESTAMP"),
    })


def start_outages(readings: DataFrame, store: TableStore, idle_ms: int = 10_000, trigger: dict | None = None):
    """Log when gateways fall silent for more than ``idle_ms``, while the silence lasts.

    The clock is the latest arrival of any gateway. Each gateway's run of readings is stored with
    the instant until which it counts as active. Once the clock has passed that instant, the
    outage is reported without a new reading of that gateway; its next one completes the row.
    """
    idle = idle_ms * 1000

    def step(rows: DataFrame, before, facts: dict):
        at = F.unix_micros("arrival_time")
        new = rows.select("source", at.alias("first_us"), (at + F.lit(idle)).alias("until_us"), F.col("seq").alias("last_seq"), F.lit(1).cast("bigint").alias("n"))
        clock = max(facts.get("clock_us", -(2**63)), rows.agg(F.max(at)).first()[0])
        # readings of one time cell are one run, so a busy gateway is summed up in many tasks
        cells = session_cells(
            new.unionByName(before("runs")), ["source"], F.col("first_us"), F.col("until_us"), idle,
            [F.max("last_seq").alias("last_seq"), F.sum("n").alias("n")],
        )
        runs = cells.groupBy("source", F.col(SESSION).alias("first_us")).agg(
            F.max("_cmax").alias("until_us"), F.max("last_seq").alias("last_seq"), F.sum("n").alias("n")
        )
        back = F.lead("first_us").over(Window.partitionBy("source").orderBy("first_us"))
        runs = runs.withColumn("back_us", back).persist()
        silent = F.col("back_us").isNotNull() | (F.col("until_us") < F.lit(clock))
        outages = runs.where(silent).select(
            "source", "last_seq", F.timestamp_micros(F.col("until_us") - F.lit(idle)).alias("last_seen"),
            F.timestamp_micros("back_us").alias("back_at"), "n",
        )
        return {"outages": outages, "runs": runs.where(F.col("back_us").isNull())}, {"clock_us": clock}

    return start_ordered(readings, store, ["seq"], step, trigger)
