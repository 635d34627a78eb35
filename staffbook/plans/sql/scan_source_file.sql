-- Typed employee rows tagged with the base name of their file.
WITH split AS (
    SELECT file_name, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines
)
SELECT f[1] AS empno, f[2] AS ename, nullif(f[4], '') AS mgr, CAST(f[6] AS BIGINT) AS sal, f[8] AS deptno,
       regexp_extract(file_name, '([^/]*)$', 1) AS source_file
FROM split
