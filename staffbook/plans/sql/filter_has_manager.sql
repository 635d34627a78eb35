-- Staff rows that name a manager.
SELECT * FROM staff WHERE mgr IS NOT NULL AND regexp_matches(mgr, '[^\s\p{Z}]')
