-- The department totals as tab-separated report lines.
WITH split AS (
    SELECT file_name, line_no, file_time, string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM emp_lines
), emp AS (
    SELECT file_name, line_no, file_time, f[1] AS empno, f[2] AS ename, f[4] AS mgr, f[5] AS hire_text,
           CAST(f[6] AS BIGINT) AS sal, f[8] AS deptno
    FROM split
), lookup AS (
    SELECT deptno, dname FROM (
        SELECT s[1] AS deptno, s[2] AS dname,
               row_number() OVER (PARTITION BY s[1] ORDER BY line_no DESC) AS rn
        FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS s
              FROM dept_lines WHERE line <> '')
    ) WHERE rn = 1
)
SELECT dname || chr(9) || CAST(CAST(sum(sal) AS BIGINT) AS VARCHAR) AS line
FROM emp JOIN lookup USING (deptno)
GROUP BY dname
