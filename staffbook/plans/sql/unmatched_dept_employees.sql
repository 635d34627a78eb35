-- Staff rows whose department id does not exist.
SELECT * FROM staff WHERE deptno NOT IN (SELECT deptno FROM departments)
