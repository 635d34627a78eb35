-- The three best-paid export lines.
WITH split AS (
    SELECT file_name, line_no, file_time, string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM emp_lines
), emp AS (
    SELECT file_name, line_no, file_time, f[1] AS empno, f[2] AS ename, f[4] AS mgr, f[5] AS hire_text,
           CAST(f[6] AS BIGINT) AS sal, f[8] AS deptno
    FROM split
)
SELECT CAST(row_number() OVER (ORDER BY sal DESC, ename) AS INT) AS rank, ename, sal
FROM emp ORDER BY sal DESC, ename LIMIT 3
