-- Department names carried by two or more ids, with their staff rows.
SELECT d.dname, list_sort(list(d.deptno)) AS ids,
       CAST(coalesce(sum((SELECT count(*) FROM staff s WHERE s.deptno = d.deptno)), 0) AS BIGINT) AS staff_rows
FROM departments d GROUP BY d.dname HAVING count(*) >= 2
