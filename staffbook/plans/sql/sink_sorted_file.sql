-- The salary-order report lines, numbered in order.
SELECT row_number() OVER (ORDER BY sal, ename) AS line_no, ename || chr(9) || CAST(sal AS VARCHAR) AS line FROM (
    SELECT f[2] AS ename, CAST(f[6] AS BIGINT) AS sal FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines))
