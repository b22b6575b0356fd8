"""Live jobs give the same tables for any cut into files and batches, and after a restart."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from tests.test_streaming import run, stage_files, stream_of
from tidewater.jobs import reference_sql
from tidewater.jobs.live import sustained_level_job
from tidewater.jobs.readings import sensor_alert_job
from tidewater.operators.asof import with_threshold
from tidewater.operators.series import confirmed_alerts
from tidewater.sinks import writer
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import history, smoothing, staff, store, sustained, watch

JOBS = {
    "late_data_job": (["readings"], watch.late_data_store, watch.start_late_data, "windows"),
    "gateway_outage_job": (["readings"], watch.outage_store, watch.start_outages, "outages"),
    "smooth_levels_job": (["sensor_messages"], smoothing.smoothing_store, smoothing.start_smoothing, "levels"),
    "staff_directory_job": (["record_lines"], staff.directory_store, staff.start_directory, "directory"),
    "interval_join_stream": (["emp_events", "dept_events"], staff.pair_store, staff.start_interval_join, "pairs"),
    "staff_history_job": (["record_lines"], history.history_store, history.start_history, "history"),
    "staff_shifts_job": (["emp_events"], history.shift_store, history.start_shifts, "shifts"),
}
# What turns a stored table into the job's result, where that is more than its rows.
VIEWS = {"staff_shifts_job": history.shift_totals}
ORDER = {"readings": "seq", "sensor_messages": "timestamp", "record_lines": "received_at", "emp_events": "empno", "dept_events": "deptno"}


def reading(seq, source, second):
    """A made-up reading that arrives at ``second``."""
    at = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=second)
    return (seq, "sensor_1", 0, 1, at, source)


def test_an_outage_is_reported_during_the_silence(spark):
    base = tempfile.mkdtemp(prefix="outage-")
    job = watch.outage_store(spark, f"{base}/job")
    seen = []
    for batch in ([reading(1, "a", 0), reading(2, "b", 1)], [reading(3, "b", 10)], [reading(4, "b", 11)], [reading(5, "a", 30), reading(6, "b", 31)]):
        spark.createDataFrame(batch, SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(f"{base}/in")
        run(watch.start_outages(stream_of(spark, f"{base}/in", "readings"), job))
        seen.append({(r.source, r.last_seq, r.back_at and r.back_at.second, r.n) for r in job.read("outages").collect()})
    assert seen == [set(), set(), {("a", 1, None, 1)}, {("a", 1, 30, 1), ("b", 4, 31, 3)}]


def test_a_batch_that_runs_again_changes_nothing(spark):
    base = tempfile.mkdtemp(prefix="store-")
    tables = {"latest": store.Table("k INT, v INT", store.latest(["k"], ["v"]))}
    job = store.TableStore(spark, base, tables)
    for batch in range(store.MOST_PARTS + 2):
        job.commit(batch, {"latest": spark.createDataFrame([(batch % 3, batch), (7, -batch)], "k INT, v INT")})
    before = job.manifest
    again = store.TableStore(spark, base, tables)
    assert again.manifest == before and again.covers(batch) and not again.covers(batch + 1)
    assert len(before["tables"]["latest"]) < store.MOST_PARTS
    want = {(0, 9), (1, 7), (2, 8), (7, 0)}
    assert {tuple(r) for r in again.read("latest").collect()} == want == {tuple(r) for r in again.settle().read("latest").collect()}


def test_alert_job_resumes_without_repeats(spark, tiny):
    base = tempfile.mkdtemp(prefix="alerts-")
    for half in ([0, 2], [2, 4]):
        stage_files(f"{tiny}/readings.parquet", f"{base}/in/readings.parquet", 4, "seq", *half)
        stage_files(f"{tiny}/thresholds.parquet", f"{base}/in/thresholds.parquet", 1, "set_at")
        alerts = sensor_alert_job(spark, f"{base}/in", f"{base}/job")
    assert_same_rows(alerts, duck(tiny), reference_sql("sensor_alert_job"))


@pytest.mark.parametrize("halves", [([0, 2], [2, 4]), ([2, 4], [0, 2])])
def test_sustained_levels_resume_in_any_order(spark, tiny, halves):
    base = tempfile.mkdtemp(prefix="sustained-")
    stage_files(f"{tiny}/thresholds.parquet", f"{base}/in/thresholds.parquet", 1, "set_at")
    for half in halves:
        stage_files(f"{tiny}/readings.parquet", f"{base}/in/readings.parquet", 4, "seq", *half)
        alarms = sustained_level_job(spark, f"{base}/in", f"{base}/job")
    assert_same_rows(alarms, duck(tiny), reference_sql("sustained_level_job"))


def test_an_alarm_falls_due_while_its_sensor_is_silent(spark):
    """Made-up levels: ``a`` stays high, ``b`` falls at the very instant its alarm is due."""
    base = tempfile.mkdtemp(prefix="due-")
    job = sustained.sustained_store(spark, f"{base}/job")
    start = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    limits = spark.createDataFrame([(i, s, 5, start) for i, s in enumerate("ab")], SCHEMAS["thresholds"])
    seen = []
    for batch in ([(1, "a", 0, 9), (2, "b", 1, 8)], [(3, "a", 5, 7), (4, "c", 10, 1)], [(5, "b", 11, 2), (6, "c", 12, 1)], [(7, "a", 30, 6)]):
        rows = [(seq, sensor, 0, vc, start + datetime.timedelta(seconds=second), "gw") for seq, sensor, second, vc in batch]
        spark.createDataFrame(rows, SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(f"{base}/in")
        run(sustained.start_sustained(stream_of(spark, f"{base}/in", "readings"), job, limits, hold_ms=10_000))
        seen.append([(r.sensor_id, r.seq, r.n, r.vc_max) for r in job.read("alarms").collect()])
    assert seen == [[], [], [("a", 1, 2, 9)], [("a", 1, 2, 9)]]


def test_a_batch_looks_thresholds_up_once(spark):
    """Made-up levels, among them readings without a sensor, a level or an arrival, and one that comes twice."""
    base = tempfile.mkdtemp(prefix="once-")
    start = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    second = lambda n: start + datetime.timedelta(seconds=n)
    rows = [(1, "a", 0, 9, start, "gw"), (2, "a", 0, 8, second(5), "gw"), (2, "a", 0, 8, second(5), "gw"), (3, None, 0, 9, second(6), "gw"),
            (4, "b", 0, None, second(7), "gw"), (5, "c", 0, 9, None, "gw"), (6, "a", 0, 1, second(20), "gw")]
    readings = spark.createDataFrame(rows, SCHEMAS["readings"])
    readings.coalesce(1).write.parquet(f"{base}/in")
    reads = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda level: reads.add(1) or level, "int")
    limits = spark.createDataFrame([(1, "a", 5, start)], SCHEMAS["thresholds"]).withColumn("threshold", counted("threshold"))
    with_threshold(readings.where("sensor_id IS NOT NULL AND vc IS NOT NULL"), limits, keyed=True).collect()
    once = reads.value
    job = sustained.sustained_store(spark, f"{base}/job")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    run(sustained.start_sustained(stream_of(spark, f"{base}/in", "readings"), job, limits, hold_ms=10_000))
    assert [(r.sensor_id, r.seq, r.n, r.vc_max) for r in job.read("alarms").collect()] == [("a", 1, 3, 9)]
    assert reads.value - once <= once
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_alerts_are_found_once_and_then_counted(spark):
    """Made-up levels, among them readings without a sensor, a level or a gateway, and one that comes twice."""
    base = tempfile.mkdtemp(prefix="confirmed-")
    levels = [(1, "a", 0, 20, "gw"), (2, "b", 30_000, 20, "gw"), (2, "b", 30_000, 20, "gw"), (3, "b", 60_000, 40, "gw"), (4, "c", 0, 20, None),
              (5, "d", 500_000, 20, "gw"), (6, "a", 1_000, 25, "gw"), (7, None, 0, 90, "gw"), (8, "e", 0, None, "gw")]
    rows = [(seq, sensor, ts, vc, None, source) for seq, sensor, ts, vc, source in levels]
    spark.createDataFrame(rows, SCHEMAS["readings"]).write.parquet(f"{base}/readings")
    alerts = confirmed_alerts(spark.read.parquet(f"{base}/readings"))
    assert {r.seq: r.confirmed_by for r in alerts.collect()} == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0}
    assert not [file for file in alerts.inputFiles() if f"{base}/readings" in file]
    assert confirmed_alerts(spark.createDataFrame([], SCHEMAS["readings"])).count() == 0


def test_the_row_writer_takes_a_uri(spark):
    folder = tempfile.mkdtemp(prefix="rows-")
    rows = [("a", 1, 2), (None, None, None), ("b", 3, 4)]
    frame = spark.createDataFrame(rows, "id STRING, ts BIGINT, vc INT").repartition(2)
    frame.write.format(writer.register(spark)).option("path", f"file:{folder}/store").mode("append").save()
    assert sorted((tuple(r) for r in writer.read_store(spark, f"file:{folder}/store").collect()), key=repr) == sorted(rows, key=repr)
