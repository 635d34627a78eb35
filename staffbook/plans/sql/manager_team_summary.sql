-- Per manager id: direct report rows, names, payroll and whether the id exists.
SELECT mgr, count(*) AS report_rows, count(DISTINCT ename) AS distinct_names, CAST(sum(sal) AS BIGINT) AS total_report_sal,
       max(sal) AS max_report_sal, mgr IN (SELECT empno FROM staff) AS known
FROM staff WHERE mgr IS NOT NULL AND regexp_matches(mgr, '[^\s\p{Z}]') GROUP BY mgr
