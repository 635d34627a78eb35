-- Report groups paid strictly more than their manager's top salary (0 when unknown).
WITH split AS (
    SELECT file_name, line_no, file_time, string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM emp_lines
), emp AS (
    SELECT file_name, line_no, file_time, f[1] AS empno, f[2] AS ename, f[4] AS mgr, f[5] AS hire_text,
           CAST(f[6] AS BIGINT) AS sal, f[8] AS deptno
    FROM split
)
SELECT r.ename, r.sal
FROM (SELECT mgr, ename, max(sal) AS sal FROM emp WHERE regexp_matches(mgr, '[^\s\p{Z}]') GROUP BY mgr, ename) r
LEFT JOIN (SELECT empno, max(sal) AS sal FROM emp GROUP BY empno) m ON r.mgr = m.empno
WHERE r.sal > coalesce(m.sal, 0)
