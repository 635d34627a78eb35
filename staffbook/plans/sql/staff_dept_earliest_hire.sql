-- Earliest hire per department name; a name with a missing date has no row.
SELECT dname, arg_min(ename, struct_pack(d := hiredate, n := ename)) AS ename, min(hiredate) AS hiredate
FROM staff JOIN departments USING (deptno) GROUP BY dname HAVING count(hiredate) = count(*)
