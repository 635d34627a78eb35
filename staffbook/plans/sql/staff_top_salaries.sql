-- The three best-paid staff rows.
SELECT CAST(row_number() OVER (ORDER BY sal DESC, ename) AS INT) AS rank, ename, sal
FROM staff ORDER BY sal DESC, ename LIMIT 3
