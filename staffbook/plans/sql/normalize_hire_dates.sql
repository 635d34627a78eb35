-- Each export line's hire-date text and calendar date.
WITH split AS (
    SELECT file_name, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines
), emp AS (SELECT file_name, line_no, f[5] AS hire_text FROM split)
SELECT file_name, line_no, hire_text, CASE WHEN regexp_matches(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)') THEN
           CAST(make_date(
               CASE WHEN length(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 3)) = 4
                    THEN CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 3) AS INT)
                    ELSE 1950 + ((CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 3) AS INT) - 50 + 100) % 100) END,
               1, 1)
             + to_months(CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 2) AS INT) - 1)
             + to_days(CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 1) AS INT) - 1) AS DATE)
       END AS hiredate FROM emp
