-- Departments without staff.
SELECT deptno, dname, loc FROM departments WHERE deptno NOT IN (SELECT deptno FROM staff)
