-- The three best-paid rows of each department name.
SELECT dname, rank, empno, ename, sal FROM (
    SELECT dname, CAST(row_number() OVER (PARTITION BY dname ORDER BY sal DESC, ename, empno) AS INT) AS rank, empno, ename, sal
    FROM staff JOIN departments USING (deptno)
) WHERE rank <= 3
