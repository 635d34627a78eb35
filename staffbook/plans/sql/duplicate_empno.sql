-- Employee ids on two or more rows.
SELECT empno, count(*) AS row_count, count(DISTINCT (empno, ename, job, mgr, hiredate, sal, comm, deptno)) AS distinct_rows,
       min(sal) AS min_sal, max(sal) AS max_sal
FROM staff GROUP BY empno HAVING count(*) >= 2
