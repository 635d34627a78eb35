-- Every staff row's name and salary with its place in the ascending salary order.
SELECT row_number() OVER (ORDER BY sal, ename) AS position, ename, sal FROM staff
