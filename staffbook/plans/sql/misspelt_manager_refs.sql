-- Unknown manager ids and every employee id at edit distance one, by comparing code points at each place.
WITH unknown AS (SELECT mgr, count(*) AS report_rows FROM staff
                 WHERE regexp_matches(mgr, '[^\s\p{Z}]') AND mgr NOT IN (SELECT empno FROM staff) GROUP BY mgr),
known AS (SELECT DISTINCT empno FROM staff),
close AS (SELECT * FROM unknown, known WHERE abs(length(mgr) - length(empno)) <= 1),
forms AS (SELECT *, unnest(range(1, greatest(length(mgr), length(empno)) + 1)) AS k FROM close)
SELECT DISTINCT mgr, empno, report_rows FROM forms
WHERE left(mgr, k - 1) = left(empno, k - 1)
  AND substring(mgr, k + (length(mgr) >= length(empno))::INT) = substring(empno, k + (length(empno) >= length(mgr))::INT)
