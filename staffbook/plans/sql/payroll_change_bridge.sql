-- Each employee's latest line at a month's end next to the one a month earlier, summed by department name.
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
), held AS (
    SELECT month, empno, dname, last.sal AS sal FROM latest LEFT JOIN lookup ON lookup.deptno = last.deptno
), pairs AS (
    SELECT n.month, n.dname, n.sal, o.dname AS old_dname, o.sal AS old_sal, o.empno IS NULL AS is_new
    FROM held n LEFT JOIN held o ON o.empno = n.empno AND o.month + INTERVAL 1 MONTH = n.month
), parts AS (
    SELECT month, dname, 0 AS opening, CASE WHEN is_new THEN sal ELSE 0 END AS joined, CASE WHEN dname = old_dname THEN sal - old_sal ELSE 0 END AS adjusted,
           CASE WHEN NOT is_new AND dname IS DISTINCT FROM old_dname THEN sal ELSE 0 END AS moved_in, 0 AS moved_out, sal AS closing FROM pairs
    UNION ALL
    SELECT month, old_dname, old_sal, 0, 0, 0, CASE WHEN dname IS DISTINCT FROM old_dname THEN old_sal ELSE 0 END, 0 FROM pairs WHERE NOT is_new
)
SELECT month, dname, CAST(sum(opening) AS BIGINT) AS opening_sal, CAST(sum(joined) AS BIGINT) AS joined_sal, CAST(sum(adjusted) AS BIGINT) AS adjusted_sal,
       CAST(sum(moved_in) AS BIGINT) AS moved_in_sal, CAST(sum(moved_out) AS BIGINT) AS moved_out_sal, CAST(sum(closing) AS BIGINT) AS closing_sal
FROM parts WHERE dname IS NOT NULL GROUP BY month, dname
