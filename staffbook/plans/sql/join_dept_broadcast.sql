-- Staff rows with their department name; unknown ids drop.
SELECT s.*, d.dname FROM staff s JOIN departments d ON s.deptno = d.deptno
