-- Manager ids that match no employee id.
SELECT mgr, count(*) AS report_rows FROM staff WHERE mgr IS NOT NULL AND regexp_matches(mgr, '[^\s\p{Z}]') AND mgr NOT IN (SELECT empno FROM staff) GROUP BY mgr
