"""Slices of ordered scans."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import windows
from tidewater.plans import scan


@pytest.mark.parametrize("most_ranges", [1_000, 8])
def test_outliers_leave_slices_even(spark, monkeypatch, most_ranges):
    monkeypatch.setattr(scan, "MOST_RANGES", most_ranges)
    spread = spark.range(4_000).select((F.col("id") + 1_600_000_000_000).alias("ts"))
    rows = spread.unionByName(spark.createDataFrame([(0,), (9_000_000_000_000,)], "ts BIGINT"))
    sliced = scan.add_bucket(rows, F.col("ts"), rows_per_bucket=100)
    slices = sliced.groupBy(scan.BUCKET).agg(F.count("ts").alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    slices = slices.orderBy(scan.BUCKET).collect()
    assert sum(s.n for s in slices) == 4_002
    assert all(a.hi < b.lo for a, b in zip(slices, slices[1:]))
    # only the outermost ranges can be uneven
    assert max(s.n for s in slices) <= (150 if most_ranges == 1_000 else 4_002 // 8 + 50)
    assert sorted(s.n for s in slices)[len(slices) // 2] <= 150


def test_one_value_is_one_slice(spark):
    rows = spark.range(300).select(F.lit(5).cast("bigint").alias("ts"))
    assert scan.add_bucket(rows, F.col("ts"), rows_per_bucket=10).select(scan.BUCKET).distinct().count() == 1


def test_tasks_grow_with_the_rows_that_slices_hold(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    rows = spark.range(4_000).select((F.col("id") % 50).alias("k"), F.col("id").alias("at"))
    dealt = scan.spread(scan.add_bucket(rows, F.col("at"), rows_per_bucket=500), ["k"])
    assert dealt.rdd.getNumPartitions() == 40
    assert max(dealt.groupBy(F.spark_partition_id()).count().toPandas()["count"]) <= 400
    after = scan.with_neighbour(rows, ["k"], "at", F.col("at"), "before", rows_per_bucket=500)
    assert after.where("before IS DISTINCT FROM IF(at < 50, NULL, at - 50)").isEmpty() and after.count() == 4_000


@pytest.mark.parametrize("slide_ms", [2_000, 3_000])
def test_seldom_readings_are_dealt_out_before_they_are_copied_to_windows(spark, monkeypatch, slide_ms):
    """Made-up levels, among them readings without a sensor, a level or an arrival, some before 1970, and some that come twice."""
    rows = spark.range(400).selectExpr(
        "id AS seq", "IF(id % 3 = 0, 'hot', IF(id % 50 = 1, NULL, concat('s', id % 7))) AS sensor_id", "0L AS ts", "IF(id % 40 = 2, NULL, CAST(id AS INT)) AS vc",
        "IF(id % 60 = 3, NULL, timestamp_millis((id - 50) * 1700)) AS arrival_time", "'gw' AS source",
    )
    rows = rows.unionByName(rows.where("seq % 10 = 0"))
    whole = windows.arrival_sliding_window(rows, slide_ms=slide_ms).collect()
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    dealt = windows.arrival_sliding_window(rows, slide_ms=slide_ms)
    assert sorted(map(str, dealt.collect())) == sorted(map(str, whole))
    assert dealt.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert windows.arrival_sliding_window(rows.where("seq < 0")).count() == 0
