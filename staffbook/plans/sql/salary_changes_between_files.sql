-- Employee ids with two or more salaries, first and latest in arrival order.
WITH e AS (SELECT file_name, file_time, line_no, f[1] AS empno, CAST(f[6] AS BIGINT) AS sal
           FROM (SELECT file_name, file_time, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines))
SELECT empno, count(*) AS lines, count(DISTINCT sal) AS distinct_sals,
       arg_min(sal, (file_time, file_name, line_no)) AS first_sal,
       arg_max(sal, (file_time, file_name, line_no)) AS last_sal,
       arg_max(file_name, (file_time, file_name, line_no)) AS last_file
FROM e GROUP BY empno HAVING count(DISTINCT sal) >= 2
