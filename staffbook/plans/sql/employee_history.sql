-- Every version of each employee's record with the period it was valid.
WITH e AS (SELECT file_name, file_time, line_no, f[1] AS empno, f[2] AS ename, f[3] AS job, nullif(f[4], '') AS mgr,
                  CAST(f[6] AS BIGINT) AS sal, f[8] AS deptno
           FROM (SELECT file_name, file_time, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines)),
     c AS (SELECT *, row_number() OVER w AS n, lag(ename) OVER w AS ename0, lag(job) OVER w AS job0, lag(mgr) OVER w AS mgr0,
                  lag(sal) OVER w AS sal0, lag(deptno) OVER w AS deptno0
           FROM e WINDOW w AS (PARTITION BY empno ORDER BY file_time, file_name, line_no)),
     s AS (SELECT * FROM c
           WHERE n = 1 OR ename <> ename0 OR job <> job0 OR mgr IS DISTINCT FROM mgr0 OR sal <> sal0 OR deptno <> deptno0)
SELECT empno, CAST(row_number() OVER w AS INTEGER) AS version, ename, job, mgr, sal, deptno,
       file_time AS valid_from, lead(file_time) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY empno ORDER BY file_time, file_name, line_no)
