-- Every line parsed by its feed's schema, or rejected with the first failed check.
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
  FROM v)
SELECT line_id, feed, CASE WHEN error IS NULL AND feed = 'emp' THEN i1 END AS empno, CASE WHEN error IS NULL AND feed = 'emp' THEN fs[2] END AS ename,
       CASE WHEN error IS NULL THEN CASE feed WHEN 'emp' THEN i3 ELSE i1 END END AS deptno,
       CASE WHEN error IS NULL AND feed = 'dept' THEN fs[2] END AS dname,
       CASE WHEN error IS NULL THEN CASE feed WHEN 'emp' THEN i4 ELSE i3 END END AS ts, error IS NULL AS ok, error
FROM p
