-- Each employee event with its department's latest name at or before it (smallest name on ties).
WITH d AS (SELECT deptno, ts, min(dname) AS dname FROM dept_events
           WHERE deptno IS NOT NULL AND dname IS NOT NULL GROUP BY deptno, ts)
SELECT e.empno, e.ename, e.deptno, e.ts, d.dname, d.ts AS dept_ts
FROM emp_events e ASOF LEFT JOIN d ON e.deptno = d.deptno AND e.ts >= d.ts
