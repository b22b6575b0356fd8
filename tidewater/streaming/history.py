"""Staff records over time, kept live: periods of unchanged data, and shifts of work.

Lines and events may come late, twice and in any order. The stored tables are always those that
all rows so far give, because every row finds its place by its own time, not by its arrival.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.asof import latest_at_or_before
from tidewater.operators.sessions import CELL, SESSION, session_cells
from tidewater.plans.scan import with_neighbour
from tidewater.sources.records import parse_feed_lines
from tidewater.streaming.store import Table, TableStore, latest, latest_groups, start

ARRIVAL = ["received_at", "line_id"]
ARRIVAL_COLUMNS = "received_at TIMESTAMP, line_id BIGINT"


def staff_periods(records: DataFrame, departments: DataFrame) -> DataFrame:
    """Each employee's periods of unchanged name and department.

    ``records`` holds one row for each ``empno`` and ``ts``, ``departments`` one for each ``deptno``
    and ``ts``. A period ends where the next begins. Its ``dname`` is the one in force at its start.
    """
    state = F.struct("ename", "deptno")
    changes = with_neighbour(records, ["empno"], "ts", state, "before").where(~state.eqNullSafe(F.col("before")))
    periods = with_neighbour(changes, ["empno"], "ts", F.col("ts"), "valid_to", after=True)
    periods = periods.select("empno", F.col("ts").alias("valid_from"), "valid_to", "ename", "deptno")
    named = latest_at_or_before(periods, F.col("valid_from"), departments, F.col("ts"), F.struct("ts", "dname"), ["deptno"])
    return named.select("empno", "valid_from", "valid_to", "ename", "deptno", "_asof.dname")


def history_store(spark: SparkSession, base: str) -> TableStore:
    """Table ``history`` and the records it is made from: ``employees``, ``departments``; ``quarantine``."""
    periods = "empno BIGINT, valid_from BIGINT, valid_to BIGINT, ename STRING, deptno BIGINT, dname STRING, batch BIGINT"
    return TableStore(spark, base, {
        "history": Table(periods, latest_groups(["empno"], "batch")),
        "employees": Table(f"empno BIGINT, ts BIGINT, ename STRING, deptno BIGINT, {ARRIVAL_COLUMNS}", latest(["empno", "ts"], ARRIVAL)),
        "departments": Table(f"deptno BIGINT, ts BIGINT, dname STRING, {ARRIVAL_COLUMNS}", latest(["deptno", "ts"], ARRIVAL)),
        "quarantine": Table("line_id BIGINT, feed STRING, line STRING, error STRING"),
    })


def start_history(lines: DataFrame, store: TableStore, trigger: dict | None = None):
    """Keep the periods of all employees while raw lines arrive.

    A batch makes the periods anew for the employees in it and for those who were ever in a
    department in it, and replaces all their stored periods.
    """
    parsed = parse_feed_lines(lines, keep=("line_id", "feed", "line", "received_at"))

    def step(batch: DataFrame, batch_id: int) -> None:
        employees = batch.where("ok AND feed = 'emp'").select("empno", "ts", "ename", "deptno", *ARRIVAL)
        departments = batch.where("ok AND feed = 'dept'").select("deptno", "ts", "dname", *ARRIVAL)
        all_employees = store.tables["employees"].merge(store.read("employees").unionByName(employees)).persist()
        all_departments = store.tables["departments"].merge(store.read("departments").unionByName(departments))
        members = all_employees.join(departments.select("deptno").distinct(), "deptno", "left_semi").select("empno")
        touched = employees.select("empno").union(members).distinct()
        periods = staff_periods(
            all_employees.join(touched, "empno", "left_semi").select("empno", "ts", "ename", "deptno"), all_departments.select("deptno", "ts", "dname")
        )
        store.commit(batch_id, {
            "history": periods.withColumn("batch", F.lit(batch_id).cast("bigint")), "employees": employees, "departments": departments,
            "quarantine": batch.where(~F.col("ok")),
        })
        all_employees.unpersist()

    return start(parsed, store, step, trigger)


def join_shifts(gap_ms: int) -> Callable[[DataFrame], DataFrame]:
    """A merge that joins an employee's shifts where at most ``gap_ms`` lies between them.

    It takes and returns one row for each shift and department. Joining is associative, so shifts
    may be joined within a batch first and with the stored ones later.
    """

    def merge(rows: DataFrame) -> DataFrame:
        # shifts that begin within one gap belong together, so they are summed up before the windows
        cell = F.floor(F.col("shift_start") / F.lit(gap_ms)).cast("bigint")
        parts = rows.groupBy("empno", cell.alias(CELL), "deptno").agg(
            F.min("shift_start").alias("shift_start"), F.max("shift_end").alias("shift_end"), F.sum("n").alias("n")
        )
        cells = session_cells(parts, ["empno"], F.col("shift_start"), F.col("shift_end") + F.lit(gap_ms), gap_ms)
        joined = parts.join(cells.select("empno", CELL, SESSION, "_session_end"), ["empno", CELL])
        shift = [F.col(SESSION).alias("shift_start"), (F.col("_session_end") - F.lit(gap_ms)).alias("shift_end")]
        return joined.groupBy("empno", *shift, "deptno").agg(F.sum("n").alias("n"))

    return merge


def shift_store(spark: SparkSession, base: str, gap_ms: int = 4 * 3_600_000) -> TableStore:
    """Table ``shifts``: one row for each shift and department, see :func:`shift_totals`."""
    shifts = "empno BIGINT, shift_start BIGINT, shift_end BIGINT, deptno BIGINT, n BIGINT"
    return TableStore(spark, base, {"shifts": Table(shifts, join_shifts(gap_ms))})


def start_shifts(events: DataFrame, store: TableStore, trigger: dict | None = None):
    """Group each employee's events into shifts while they arrive in any order.

    A late event that links two stored shifts makes them one, however old they are.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        ts = F.col("ts")
        store.commit(batch_id, {
            "shifts": batch.select("empno", ts.alias("shift_start"), ts.alias("shift_end"), "deptno", F.lit(1).cast("bigint").alias("n"))
        })

    return start(events, store, step, trigger)


def shift_totals(shifts: DataFrame) -> DataFrame:
    """One row for each shift: its events, its departments and the one with most events (smallest on a tie)."""
    known = F.col("deptno").isNotNull()
    main = F.max(F.when(known, F.struct("n", (-F.col("deptno")).alias("order"), "deptno")))
    return shifts.groupBy("empno", "shift_start", "shift_end").agg(
        F.sum("n").alias("n"), F.count("deptno").alias("depts"), main.alias("main")
    ).select("empno", "shift_start", "shift_end", "n", "depts", F.col("main.deptno").alias("main_deptno"))
