-- Each salary change with the manager's latest salary by then (0 when unknown).
WITH e AS (SELECT file_name, file_time, line_no, f[1] AS empno, f[4] AS mgr, CAST(f[6] AS BIGINT) AS sal
           FROM (SELECT file_name, file_time, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines)),
before AS (SELECT *, lag(sal) OVER (PARTITION BY empno ORDER BY file_time, file_name, line_no) AS old_sal FROM e),
changes AS (SELECT *, row_number() OVER (PARTITION BY empno ORDER BY file_time, file_name, line_no) AS change FROM before WHERE sal != old_sal),
pay AS (SELECT empno AS id, file_time AS since, arg_max(sal, (file_name, line_no)) AS sal FROM e GROUP BY empno, file_time)
SELECT c.empno, c.change::INT AS change, c.file_time AS changed_at, c.old_sal, c.sal AS new_sal,
       CASE WHEN regexp_matches(c.mgr, '[^\s\p{Z}]') THEN c.mgr END AS mgr,
       CASE WHEN regexp_matches(c.mgr, '[^\s\p{Z}]') THEN coalesce(p.sal, 0) END AS mgr_sal
FROM changes c ASOF LEFT JOIN pay p ON c.mgr = p.id AND c.file_time >= p.since
