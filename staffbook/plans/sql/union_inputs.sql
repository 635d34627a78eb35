-- North files plus every file, as one bag of lines.
SELECT file_name, line_no, line FROM emp_lines WHERE regexp_extract(file_name, '([^/]*)$', 1) LIKE '%\_north\_%' ESCAPE '\'
UNION ALL
SELECT file_name, line_no, line FROM emp_lines
