-- One row per (manager, report name) with the top salary.
SELECT mgr, ename, max(sal) AS sal FROM staff WHERE mgr IS NOT NULL AND regexp_matches(mgr, '[^\s\p{Z}]') GROUP BY mgr, ename
