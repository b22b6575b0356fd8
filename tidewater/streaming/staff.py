"""Staff data kept live: a directory joined from two feeds, and pairs of close events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import interval_join
from tidewater.sources.records import parse_feed_lines
from tidewater.sources.tables import DEPT_SCHEMA, EMP_SCHEMA
from tidewater.streaming.store import Table, TableStore, latest, start

VERSION = ["ts", "received_at", "line_id"]
VERSION_COLUMNS = "ts BIGINT, received_at TIMESTAMP, line_id BIGINT"


def directory_store(spark: SparkSession, base: str) -> TableStore:
    """Table ``directory`` and what it is joined from: ``employees``, ``departments``; ``quarantine``."""
    return TableStore(spark, base, {
        "directory": Table("empno BIGINT, ename STRING, deptno BIGINT, dname STRING, ts BIGINT, batch BIGINT", latest(["empno"], ["batch"])),
        "employees": Table(f"empno BIGINT, ename STRING, deptno BIGINT, {VERSION_COLUMNS}", latest(["empno"], VERSION)),
        "departments": Table(f"deptno BIGINT, dname STRING, {VERSION_COLUMNS}", latest(["deptno"], VERSION)),
        "quarantine": Table("line_id BIGINT, feed STRING, line STRING, error STRING"),
    })


def start_directory(lines: DataFrame, store: TableStore, trigger: dict | None = None):
    """Keep each employee's latest record with the latest name of its department.

    A batch changes the rows of the employees in it and of all employees of a department in it,
    so a renamed department shows everywhere at once. Records compete by event time, arrival and
    line, so the order and the batches in which they come make no difference.
    """
    parsed = parse_feed_lines(lines, keep=("line_id", "feed", "line", "received_at"))

    def step(batch: DataFrame, batch_id: int) -> None:
        employees = batch.where("ok AND feed = 'emp'").select("empno", "ename", "deptno", *VERSION)
        departments = batch.where("ok AND feed = 'dept'").select("deptno", "dname", *VERSION)
        all_employees = store.tables["employees"].merge(store.read("employees").unionByName(employees)).persist()
        all_departments = store.tables["departments"].merge(store.read("departments").unionByName(departments)).persist()
        moved = all_employees.join(departments.select("deptno").distinct(), "deptno", "left_semi").select("empno")
        touched = employees.select("empno").union(moved).distinct()
        changed = all_employees.join(touched, "empno", "left_semi").join(all_departments.select("deptno", "dname"), "deptno", "left")
        store.commit(batch_id, {
            "directory": changed.withColumn("batch", F.lit(batch_id).cast("bigint")), "employees": employees, "departments": departments,
            "quarantine": batch.where(~F.col("ok")),
        })
        all_employees.unpersist()
        all_departments.unpersist()

    return start(parsed, store, step, trigger)


def pair_store(spark: SparkSession, base: str) -> TableStore:
    """Table ``pairs``, and the events of both sides so far."""
    pairs = "empno BIGINT, ename STRING, deptno BIGINT, emp_ts BIGINT, dname STRING, dept_ts BIGINT"
    return TableStore(spark, base, {"pairs": Table(pairs), "emp": Table(EMP_SCHEMA), "dept": Table(DEPT_SCHEMA)})


def start_interval_join(
    emp: DataFrame, dept: DataFrame, store: TableStore, lower_ms: int = -5, upper_ms: int = 5, delay: str = "1 hour", trigger: dict | None = None
):
    """Pair employee events with department events close in time while both arrive as streams.

    Each batch pairs its rows with each other and with the stored rows of the other side. Stored
    rows outside the time span that the batch can reach are skipped in the scan. Both inputs have
    watermarks, which the query reports as its progress; as nothing is forgotten behind them, no
    row is lost, however late or unordered it comes, and the last events are paired too.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn("at", F.timestamp_millis("ts")).withWatermark("at", delay).withColumn("side", F.lit(name))

    def near(rows: DataFrame, others: DataFrame, before_ms: int, after_ms: int) -> DataFrame:
        ends = others.agg(F.min("ts"), F.max("ts")).first()
        return rows.where(F.col("ts").between(ends[0] - before_ms, ends[1] + after_ms)) if ends[0] is not None else rows.limit(0)

    def step(batch: DataFrame, batch_id: int) -> None:
        new_emp = batch.where("side = 'emp'").select("empno", "ename", "deptno", "ts")
        new_dept = batch.where("side = 'dept'").select("deptno", "dname", "ts")
        old_dept = near(store.read("dept"), new_emp, -lower_ms, upper_ms)
        old_emp = near(store.read("emp"), new_dept, upper_ms, -lower_ms)
        pairs = interval_join(new_emp, new_dept.unionByName(old_dept), lower_ms, upper_ms)
        pairs = pairs.unionByName(interval_join(old_emp, new_dept, lower_ms, upper_ms))
        store.commit(batch_id, {"pairs": pairs, "emp": new_emp, "dept": new_dept})

    both = side(emp, "emp").unionByName(side(dept, "dept"), allowMissingColumns=True)
    return start(both, store, step, trigger)
