-- Headcount and total salary per department id.
SELECT deptno, dname, count(*) AS headcount, CAST(sum(sal) AS BIGINT) AS total_sal FROM staff JOIN departments USING (deptno) GROUP BY deptno, dname
