-- Every output line of the six reports, tagged by report.
WITH split AS (
    SELECT file_name, line_no, file_time, string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM emp_lines
), emp AS (
    SELECT file_name, line_no, file_time, f[1] AS empno, f[2] AS ename, f[4] AS mgr, f[5] AS hire_text,
           CAST(f[6] AS BIGINT) AS sal, f[8] AS deptno
    FROM split
), lookup AS (
    SELECT deptno, dname FROM (
        SELECT s[1] AS deptno, s[2] AS dname,
               row_number() OVER (PARTITION BY s[1] ORDER BY line_no DESC) AS rn
        FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS s
              FROM dept_lines WHERE line <> '')
    ) WHERE rn = 1
), dated AS (
    SELECT dname, ename, CASE WHEN regexp_matches(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)') THEN
           CAST(make_date(
               CASE WHEN length(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 3)) = 4
                    THEN CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 3) AS INT)
                    ELSE 1950 + ((CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 3) AS INT) - 50 + 100) % 100) END,
               1, 1)
             + to_months(CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 2) AS INT) - 1)
             + to_days(CAST(regexp_extract(hire_text, '^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(\D|$)', 1) AS INT) - 1) AS DATE)
       END AS hiredate
    FROM emp JOIN lookup USING (deptno)
)
SELECT 'dept_salary_sum' AS report, dname || chr(9) || CAST(CAST(sum(sal) AS BIGINT) AS VARCHAR) AS line
FROM emp JOIN lookup USING (deptno) GROUP BY dname
UNION ALL
SELECT 'dept_salary_avg', dname || chr(9) || 'dept memberNum :' || CAST(count(*) AS VARCHAR) || ' avg salary :' || CAST(CAST(sum(sal) // count(*) AS BIGINT) AS VARCHAR)
FROM emp JOIN lookup USING (deptno) GROUP BY dname
UNION ALL
SELECT 'dept_earliest_hire', dname || chr(9) || 'the earliest emp :' || arg_min(ename, struct_pack(d := hiredate, n := ename)) || ' date =' || strftime(min(hiredate), '%Y-%m-%d')
FROM dated GROUP BY dname HAVING count(hiredate) = count(*)
UNION ALL
SELECT 'paid_above_manager', r.ename || chr(9) || CAST(r.sal AS VARCHAR)
FROM (SELECT mgr, ename, max(sal) AS sal FROM emp WHERE regexp_matches(mgr, '[^\s\p{Z}]') GROUP BY mgr, ename) r
LEFT JOIN (SELECT empno, max(sal) AS sal FROM emp GROUP BY empno) m ON r.mgr = m.empno
WHERE r.sal > coalesce(m.sal, 0)
UNION ALL
SELECT 'salary_sort', ename || chr(9) || CAST(sal AS VARCHAR) FROM emp
UNION ALL
SELECT 'top_salaries', ename || chr(9) || CAST(sal AS VARCHAR) FROM (SELECT ename, sal FROM emp ORDER BY sal DESC, ename LIMIT 3)
