-- One payroll summary row per department name.
SELECT dname, count(*) AS headcount, CAST(sum(sal) AS BIGINT) AS total_sal, CAST(sum(sal) // count(*) AS BIGINT) AS avg_sal,
       min(sal) AS min_sal, max(sal) AS max_sal,
       CASE WHEN count(hiredate) = count(*) THEN min(hiredate) END AS earliest_hire,
       CASE WHEN count(hiredate) = count(*) THEN arg_min(ename, struct_pack(d := hiredate, n := ename)) END AS earliest_ename
FROM staff JOIN departments USING (deptno) GROUP BY dname
