-- The top-three report lines that replace the salary-order lines.
SELECT ename || chr(9) || CAST(sal AS VARCHAR) AS line FROM (
    SELECT f[2] AS ename, CAST(f[6] AS BIGINT) AS sal FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines)
    ORDER BY sal DESC, ename LIMIT 3)
