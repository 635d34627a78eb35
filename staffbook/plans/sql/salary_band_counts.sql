-- Rows and payroll per department name and 1000-wide salary band.
SELECT dname, CAST(floor(sal / 1000) * 1000 AS BIGINT) AS band, count(*) AS rows, CAST(sum(sal) AS BIGINT) AS total_sal
FROM staff JOIN departments USING (deptno) GROUP BY dname, band
