-- Report groups with their manager's top salary, 0 when unknown.
SELECT r.mgr, r.ename, r.sal, coalesce(m.sal, 0) AS mgr_sal
FROM (SELECT mgr, ename, max(sal) AS sal FROM staff WHERE mgr IS NOT NULL AND regexp_matches(mgr, '[^\s\p{Z}]') GROUP BY mgr, ename) r
LEFT JOIN (SELECT empno, max(sal) AS sal FROM staff GROUP BY empno) m ON r.mgr = m.empno
