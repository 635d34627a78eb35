-- Rows beyond three quartile distances from the quartiles of their job.
WITH placed AS (
  SELECT job, sal, row_number() OVER (PARTITION BY job ORDER BY sal) AS place, count(*) OVER (PARTITION BY job) AS k FROM staff
), quartiles AS (
  SELECT job, max(sal) FILTER (place = (k + 3) // 4) AS q1, max(sal) FILTER (place = (3 * k + 3) // 4) AS q3 FROM placed GROUP BY job
)
SELECT empno, ename, job, sal, q1, q3 FROM staff JOIN quartiles USING (job)
WHERE sal > q3 + 3 * (q3 - q1) OR sal < q1 - 3 * (q3 - q1)
