-- Per export file: landing time, lines, distinct ids, total salary, largest line number.
SELECT file_name, max(file_time) AS file_time, count(*) AS lines, count(DISTINCT f[1]) AS distinct_empno,
       CAST(sum(CAST(f[6] AS BIGINT)) AS BIGINT) AS total_sal, max(line_no) AS max_line_no
FROM (SELECT file_name, file_time, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines)
GROUP BY file_name
