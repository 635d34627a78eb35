-- Staff rows whose department id exists.
SELECT * FROM staff WHERE deptno IN (SELECT deptno FROM departments)
