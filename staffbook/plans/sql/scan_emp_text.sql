-- Typed employee rows, one per export line.
WITH split AS (
    SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines
), emp AS (
    SELECT f[1] AS empno, f[2] AS ename, f[3] AS job, nullif(f[4], '') AS mgr, f[5] AS hire_text,
           CAST(f[6] AS BIGINT) AS sal, TRY_CAST(CASE WHEN regexp_matches(f[7], '^[+-]?[0-9]+$') THEN f[7] END AS BIGINT) AS comm,
           f[8] AS deptno
    FROM split
)
SELECT empno, ename, job, mgr, CASE WHEN regexp_matches(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)') THEN
           CAST(make_date(
               CASE WHEN length(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 3)) = 4
                    THEN CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 3) AS INT)
                    ELSE 1950 + ((CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 3) AS INT) - 50 + 100) % 100) END,
               1, 1)
             + to_months(CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 2) AS INT) - 1)
             + to_days(CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 1) AS INT) - 1) AS DATE)
       END AS hiredate, sal, comm, deptno FROM emp
