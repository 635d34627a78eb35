-- Hires and truncated mean salary per department name and hire year.
SELECT dname, CAST(year(hiredate) AS INT) AS hire_year, count(*) AS hires, CAST(sum(sal) // count(*) AS BIGINT) AS avg_sal
FROM staff JOIN departments USING (deptno) WHERE hiredate IS NOT NULL GROUP BY dname, hire_year
