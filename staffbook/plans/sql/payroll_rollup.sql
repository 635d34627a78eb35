-- Headcount and payroll at four levels: grand total, city, department name, job.
SELECT CAST(3 - grouping(loc) - grouping(dname) - grouping(job) AS INT) AS level, loc, dname, job,
       count(*) AS headcount, CAST(sum(sal) AS BIGINT) AS total_sal, CAST(sum(sal) // count(*) AS BIGINT) AS avg_sal
FROM staff JOIN departments USING (deptno) GROUP BY ROLLUP (loc, dname, job) HAVING count(*) > 0
