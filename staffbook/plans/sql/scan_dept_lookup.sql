-- The department lookup: the last line per id.
SELECT deptno, dname, loc FROM (
    SELECT s[1] AS deptno, s[2] AS dname, s[3] AS loc,
           row_number() OVER (PARTITION BY s[1] ORDER BY line_no DESC) AS rn
    FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS s
          FROM dept_lines WHERE line <> '')
) WHERE rn = 1
