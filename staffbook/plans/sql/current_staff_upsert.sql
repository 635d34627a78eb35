-- The latest line per employee id in arrival order.
WITH e AS (SELECT file_name, file_time, line_no, f[1] AS empno, f[2] AS ename, nullif(f[4], '') AS mgr,
                  CAST(f[6] AS BIGINT) AS sal, f[8] AS deptno
           FROM (SELECT file_name, file_time, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines))
SELECT empno, ename, mgr, sal, deptno, file_name, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY empno ORDER BY file_time DESC, file_name DESC, line_no DESC) AS rn FROM e
) WHERE rn = 1
