-- Every staff row's name and salary with its place in the descending salary order.
SELECT row_number() OVER (ORDER BY sal DESC, ename) AS position, ename, sal FROM staff
