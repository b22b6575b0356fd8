"""Built-in streaming forms of time windows, sessions, interval joins and top-N.

These use Spark's own stateful operators with watermarks: state is dropped once the
watermark passes a window, so memory stays bounded on endless input. Rows behind the
watermark are dropped by Spark; :mod:`tidewater.operators.lateness` reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(readings: DataFrame, delay: str = "0 seconds") -> DataFrame:
    rows = readings.where(F.col("ts").isNotNull()).withColumn("event_time", F.timestamp_millis("ts"))
    return rows.withWatermark("event_time", delay)


def window_counts_stream(readings: DataFrame, size: str = "10 seconds", slide: str | None = None,
                         delay: str = "0 seconds") -> DataFrame:
    """Per sensor window counts and sums; append mode emits each window once it closes."""
    rows = with_event_time(readings, delay).where(F.col("sensor_id").isNotNull() & F.col("vc").isNotNull())
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    agg = rows.groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    )
    return agg.select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "vc_sum")


def session_counts_stream(readings: DataFrame, gap: str = "10 seconds", delay: str = "0 seconds") -> DataFrame:
    """Per sensor event-time sessions with Spark's session window (append mode)."""
    rows = with_event_time(readings, delay).where(F.col("sensor_id").isNotNull() & F.col("vc").isNotNull())
    agg = rows.groupBy("sensor_id", F.session_window("event_time", gap).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    )
    return agg.select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "vc_sum")


def interval_join_stream(emp: DataFrame, dept: DataFrame, lower_ms: int = -5, upper_ms: int = 5,
                         delay: str = "1 second") -> DataFrame:
    """Stream-stream inner join with a time bound; watermarks on both sides let Spark
    drop join state that no later row can match."""
    e = emp.select("empno", "ename", F.col("deptno").alias("e_dept"), F.col("ts").alias("emp_ts")).withColumn(
        "e_time", F.timestamp_millis("emp_ts")).withWatermark("e_time", delay)
    d = dept.select(F.col("deptno").alias("d_dept"), "dname", F.col("ts").alias("dept_ts")).withColumn(
        "d_time", F.timestamp_millis("dept_ts")).withWatermark("d_time", delay)
    cond = (
        (F.col("e_dept") == F.col("d_dept"))
        & (F.col("d_time") >= F.col("e_time") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
        & (F.col("d_time") <= F.col("e_time") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS"))
    )
    return e.join(d, cond).select(
        "empno", "ename", F.col("e_dept").alias("deptno"), "emp_ts", "dname", "dept_ts"
    )


def window_top_n_stream(readings: DataFrame, size: str = "10 seconds", slide: str = "5 seconds", n: int = 2,
                        delay: str = "0 seconds") -> DataFrame:
    """Two-level top-N on a stream: counts per (window, level), then per window the first
    ``n`` of the sorted (count desc, level asc) list, exploded with ranks."""
    rows = with_event_time(readings, delay).where(F.col("vc").isNotNull())
    counts = rows.groupBy(F.window("event_time", size, slide).alias("w"), "vc").agg(F.count(F.lit(1)).alias("count"))
    ranked = counts.groupBy("w").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"), "vc", "count"))), 1, n).alias("top")
    )
    out = ranked.select("w", F.posexplode("top").alias("pos", "t"))
    return out.select(
        (F.unix_millis(F.col("w.end"))).alias("window_end"), (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.vc").alias("vc"), F.col("t.count").alias("count"),
    )
