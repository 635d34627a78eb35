-- Problems of the department lookup lines.
WITH p AS (SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS s FROM dept_lines),
     last AS (SELECT s[1] AS deptno, max(line_no) AS last_no FROM p WHERE line <> '' GROUP BY s[1])
SELECT line_no, 'empty_line' AS problem FROM p WHERE line = ''
UNION ALL SELECT line_no, 'short_line' FROM p WHERE line <> '' AND len(s) < 2
UNION ALL SELECT p.line_no, 'superseded' FROM p JOIN last ON p.s[1] = last.deptno WHERE p.line <> '' AND p.line_no < last.last_no
UNION ALL SELECT p.line_no, 'no_location' FROM p JOIN last ON p.s[1] = last.deptno WHERE p.line <> '' AND p.line_no = last.last_no AND len(p.s) < 3
