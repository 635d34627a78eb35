-- Headcount and total salary per department name over every export line.
WITH e AS (SELECT f[8] AS deptno, CAST(f[6] AS BIGINT) AS sal FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines)), lookup AS (
    SELECT deptno, dname FROM (
        SELECT s[1] AS deptno, s[2] AS dname, row_number() OVER (PARTITION BY s[1] ORDER BY line_no DESC) AS rn
        FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS s FROM dept_lines WHERE line <> '')
    ) WHERE rn = 1
)
SELECT dname, count(*) AS headcount, CAST(sum(sal) AS BIGINT) AS total_sal FROM e JOIN lookup USING (deptno) GROUP BY dname
