-- Dated staff rows that no row of the same department name beats in both service and lower pay.
WITH s AS (SELECT dname, empno, ename, hiredate, sal FROM staff JOIN departments USING (deptno) WHERE hiredate IS NOT NULL),
lows AS (SELECT dname, hiredate, min(min(sal)) OVER (PARTITION BY dname ORDER BY hiredate ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low
         FROM s GROUP BY dname, hiredate)
SELECT dname, empno, ename, hiredate, sal FROM s JOIN lows USING (dname, hiredate) WHERE low IS NULL OR sal <= low
