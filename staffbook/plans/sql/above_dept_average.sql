-- Rows paid strictly more than the truncated mean of their department name.
SELECT empno, ename, dname, sal, avg_sal FROM (
    SELECT empno, ename, dname, sal, CAST(sum(sal) OVER (PARTITION BY dname) // count(*) OVER (PARTITION BY dname) AS BIGINT) AS avg_sal
    FROM staff JOIN departments USING (deptno)
) WHERE sal > avg_sal
