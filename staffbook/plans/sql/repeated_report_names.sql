-- (manager, report name) pairs on several report rows.
SELECT mgr, ename, count(*) AS rows, count(DISTINCT sal) AS distinct_sals, max(sal) AS kept_sal
FROM staff WHERE mgr IS NOT NULL AND regexp_matches(mgr, '[^\s\p{Z}]') GROUP BY mgr, ename HAVING count(*) >= 2
