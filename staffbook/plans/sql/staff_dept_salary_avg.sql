-- Headcount and truncated mean salary per department name over the typed tables.
SELECT dname, count(*) AS headcount, CAST(sum(sal) // count(*) AS BIGINT) AS avg_sal FROM staff JOIN departments USING (deptno) GROUP BY dname
