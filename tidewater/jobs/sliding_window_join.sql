-- Employee and department events of one department, once per shared 10 s window sliding by 5 s.
WITH e AS (SELECT *, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 - i * 5000 AS w FROM emp_events, range(2) t(i)),
d AS (SELECT *, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 - i * 5000 AS w FROM dept_events, range(2) t(i))
SELECT make_timestamp(e.w * 1000) AS window_start, e.empno, e.ename, e.deptno, e.ts AS emp_ts, d.dname, d.ts AS dept_ts
FROM e JOIN d ON e.deptno = d.deptno AND e.w = d.w
