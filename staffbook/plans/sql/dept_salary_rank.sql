-- Salary rank of every joined row within its department name.
SELECT empno, ename, dname, sal, rank() OVER (PARTITION BY dname ORDER BY sal DESC) AS sal_rank,
       count(*) OVER (PARTITION BY dname) AS dept_rows
FROM staff JOIN departments USING (deptno)
