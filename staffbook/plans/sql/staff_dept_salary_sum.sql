-- Total salary per department name over the typed tables.
SELECT dname, CAST(sum(sal) AS BIGINT) AS total_sal FROM staff JOIN departments USING (deptno) GROUP BY dname
