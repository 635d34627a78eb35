-- Each employee's latest line landed before a month's end, counted by department name.
WITH e AS (
    SELECT file_name, file_time, line_no, f[1] AS empno, CAST(f[6] AS BIGINT) AS sal, f[8] AS deptno
    FROM (SELECT file_name, file_time, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines)
), lookup AS (
    SELECT s[1] AS deptno, arg_max(s[2], line_no) AS dname
    FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS s FROM dept_lines WHERE line <> '') GROUP BY 1
), months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(file_time)), date_trunc('month', max(file_time)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM emp_lines
), latest AS (
    SELECT month, empno, arg_max(struct_pack(deptno := deptno, sal := sal), struct_pack(t := file_time, f := file_name, n := line_no)) AS last
    FROM months JOIN e ON e.file_time < month + INTERVAL 1 MONTH GROUP BY month, empno
)
SELECT month, dname, count(*) AS headcount, CAST(sum(last.sal) AS BIGINT) AS total_sal
FROM latest JOIN lookup ON lookup.deptno = last.deptno GROUP BY month, dname
