-- Department events within 5 ms either side of each employee event of the same department.
SELECT e.empno, e.ename, e.deptno, e.ts AS emp_ts, d.dname, d.ts AS dept_ts
FROM emp_events e JOIN dept_events d ON e.deptno = d.deptno AND d.ts BETWEEN e.ts - 5 AND e.ts + 5
