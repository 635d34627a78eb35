-- Employees whose last line by landing time differs from their last line by export date.
WITH e AS (SELECT file_name, file_time, line_no, f[1] AS empno,
                  {'ename': f[2], 'job': f[3], 'mgr': f[4], 'sal': CAST(f[6] AS BIGINT), 'deptno': f[8], 'file': file_name} AS r,
                  coalesce(TRY_CAST(nullif(regexp_extract(file_name, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE), file_time::DATE) AS day
           FROM (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM emp_lines)),
b AS (SELECT empno, arg_max(r, (file_time, file_name, line_no)) AS l, arg_max(r, (day, file_time, file_name, line_no)) AS d FROM e GROUP BY empno),
c AS (SELECT *, list_filter([CASE WHEN l.ename IS DISTINCT FROM d.ename THEN 'ename' END, CASE WHEN l.job IS DISTINCT FROM d.job THEN 'job' END,
                             CASE WHEN l.mgr IS DISTINCT FROM d.mgr THEN 'mgr' END, CASE WHEN l.sal IS DISTINCT FROM d.sal THEN 'sal' END,
                             CASE WHEN l.deptno IS DISTINCT FROM d.deptno THEN 'deptno' END], lambda x: x IS NOT NULL) AS differs FROM b)
SELECT empno, l.file AS landed_file, d.file AS dated_file, l.sal AS landed_sal, d.sal AS dated_sal, differs FROM c WHERE len(differs) > 0
