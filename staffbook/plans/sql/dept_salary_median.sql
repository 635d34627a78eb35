-- Exact lower median salary per department name.
SELECT dname, count(*) AS rows, CAST(quantile_disc(sal, 0.5) AS BIGINT) AS median_sal FROM staff JOIN departments USING (deptno) GROUP BY dname
