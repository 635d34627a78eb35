-- Problems of the employee export lines.
WITH p AS (SELECT file_name, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines), lookup AS (
    SELECT deptno, dname FROM (
        SELECT s[1] AS deptno, s[2] AS dname, row_number() OVER (PARTITION BY s[1] ORDER BY line_no DESC) AS rn
        FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS s FROM dept_lines WHERE line <> '')
    ) WHERE rn = 1
),
     ids AS (SELECT DISTINCT f[1] AS empno FROM p WHERE f[1] IS NOT NULL)
SELECT file_name, line_no, 'short_line' AS problem FROM p WHERE len(f) < 8
UNION ALL SELECT file_name, line_no, 'bad_salary' FROM p WHERE f[6] IS NULL OR NOT regexp_matches(f[6], '^[+-]?[0-9]+$') OR TRY_CAST(f[6] AS BIGINT) IS NULL
UNION ALL SELECT file_name, line_no, 'bad_date' FROM p WHERE f[5] IS NULL OR NOT regexp_matches(f[5], '^\s*\d{1,2}-\d{1,2}月-(\d{4}|\d{2})(\D|$)')
UNION ALL SELECT file_name, line_no, 'unknown_dept' FROM p WHERE f[8] IS NULL OR f[8] NOT IN (SELECT deptno FROM lookup)
UNION ALL SELECT file_name, line_no, 'unknown_manager' FROM p WHERE regexp_matches(coalesce(f[4], ''), '[^\s\p{Z}]') AND f[4] NOT IN (SELECT empno FROM ids)
