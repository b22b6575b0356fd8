-- Employee and department events of one department in the same 10 s tumbling window.
WITH e AS (SELECT *, CAST(floor(ts / 10000.0) AS BIGINT) * 10000 AS w FROM emp_events),
d AS (SELECT *, CAST(floor(ts / 10000.0) AS BIGINT) * 10000 AS w FROM dept_events)
SELECT make_timestamp(e.w * 1000) AS window_start, e.empno, e.ename, e.deptno, e.ts AS emp_ts, d.dname, d.ts AS dept_ts
FROM e JOIN d ON e.deptno = d.deptno AND e.w = d.w
