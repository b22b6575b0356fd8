-- Each employee's latest record with the latest name of its department.
WITH f AS (SELECT *, string_split(line, ',') AS fs FROM record_lines),
v AS (SELECT *, CASE WHEN regexp_full_match(fs[1], '[+-]?[0-9]+') THEN try_cast(fs[1] AS BIGINT) END AS i1, CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN try_cast(fs[2] AS BIGINT) END AS i2, CASE WHEN regexp_full_match(fs[3], '[+-]?[0-9]+') THEN try_cast(fs[3] AS BIGINT) END AS i3, CASE WHEN regexp_full_match(fs[4], '[+-]?[0-9]+') THEN try_cast(fs[4] AS BIGINT) END AS i4 FROM f),
p AS (
  SELECT *,
    CASE WHEN line IS NULL THEN 'null'
         WHEN feed NOT IN ('emp', 'dept') THEN 'feed'
         WHEN len(fs) < CASE feed WHEN 'emp' THEN 4 ELSE 3 END THEN 'fields'
         WHEN feed = 'emp' AND i1 IS NULL THEN 'empno'
         WHEN feed = 'emp' AND i3 IS NULL THEN 'deptno'
         WHEN feed = 'emp' AND i4 IS NULL THEN 'ts'
         WHEN feed = 'dept' AND i1 IS NULL THEN 'deptno'
         WHEN feed = 'dept' AND i3 IS NULL THEN 'ts'
    END AS error
  FROM v),
e AS (SELECT i1 AS empno, fs[2] AS ename, i3 AS deptno, i4 AS ts FROM p WHERE error IS NULL AND feed = 'emp'
      QUALIFY row_number() OVER (PARTITION BY i1 ORDER BY i4 DESC, received_at DESC, line_id DESC) = 1),
d AS (SELECT i1 AS deptno, fs[2] AS dname FROM p WHERE error IS NULL AND feed = 'dept'
      QUALIFY row_number() OVER (PARTITION BY i1 ORDER BY i3 DESC, received_at DESC, line_id DESC) = 1)
SELECT empno, ename, deptno, dname, ts FROM e LEFT JOIN d USING (deptno)
