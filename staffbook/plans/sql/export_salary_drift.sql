-- Largest gap between the salary distributions of neighbouring files.
WITH e AS (SELECT file_name, file_time, CAST(string_split(regexp_replace(line, ',+$', ''), ',')[6] AS BIGINT) AS sal FROM emp_lines),
files AS (SELECT file_name, count(*) AS n, max(file_time) AS t FROM e GROUP BY file_name),
pairs AS (SELECT file_name, n, lag(file_name) OVER (ORDER BY t, file_name) AS prev_file, lag(n) OVER (ORDER BY t, file_name) AS m FROM files),
points AS (SELECT p.file_name AS pair, p.prev_file, p.n, p.m, e.sal, (e.file_name = p.file_name)::INT AS own
           FROM pairs p JOIN e ON e.file_name IN (p.file_name, p.prev_file) WHERE p.prev_file IS NOT NULL),
gaps AS (SELECT *, abs(sum(own) OVER w / n::DOUBLE - sum(1 - own) OVER w / m::DOUBLE) AS gap FROM points WINDOW w AS (PARTITION BY pair ORDER BY sal))
SELECT pair AS file_name, prev_file, max(gap) AS distance, max(gap) > 1.63 * sqrt((n::DOUBLE + m) / (n::DOUBLE * m)) AS drifted
FROM gaps GROUP BY pair, prev_file, n, m
