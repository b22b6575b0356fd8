-- Each employee's events in shifts that breaks of over four hours separate.
WITH g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY empno ORDER BY ts) <= 14400000 THEN 0 ELSE 1 END AS opens FROM emp_events),
s AS (SELECT *, sum(opens) OVER (PARTITION BY empno ORDER BY ts ROWS UNBOUNDED PRECEDING) AS shift FROM g),
m AS (SELECT empno, shift, deptno FROM s WHERE deptno IS NOT NULL GROUP BY empno, shift, deptno
      QUALIFY row_number() OVER (PARTITION BY empno, shift ORDER BY count(*) DESC, deptno) = 1)
SELECT empno, min(ts) AS shift_start, max(ts) AS shift_end, count(*) AS n, count(DISTINCT s.deptno) AS depts, any_value(m.deptno) AS main_deptno
FROM s LEFT JOIN m USING (empno, shift) GROUP BY empno, shift
