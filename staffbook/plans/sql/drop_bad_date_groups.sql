-- Department names whose joined rows all have a hire date.
SELECT dname, count(*) AS headcount FROM staff JOIN departments USING (deptno) GROUP BY dname HAVING count(hiredate) = count(*)
