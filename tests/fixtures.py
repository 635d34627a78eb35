"""Small text inputs for the report jobs.

SAMPLE is the classic twelve-employee demo table (dates written day-month-year
with the Chinese month marker) and its four departments. EDGE is a made-up
set aimed at the tricky rules: a later lookup line replacing an earlier one,
two ids sharing a name, a zero-padded id, an unreadable date, roll-over
dates, self, blank, whitespace and unknown managers, and a repeated name.
"""

SAMPLE_EMP = """\
7369,SMITH,CLERK,7902,17-12月-80,800,,20
7499,ALLEN,SALESMAN,7698,20-2月-81,1600,300,30
7521,WARD,SALESMAN,7698,22-2月-81,1250,500,30
7566,JONES,MANAGER,7839,02-4月-81,2975,,20
7654,MARTIN,SALESMAN,7698,28-9月-81,1250,1400,30
7698,BLAKE,MANAGER,7839,01-5月-81,2850,,30
7782,CLARK,MANAGER,7839,09-6月-81,2450,,10
7839,KING,PRESIDENT,,17-11月-81,5000,,10
7844,TURNER,SALESMAN,7698,08-9月-81,1500,0,30
7900,JAMES,CLERK,7698,03-12月-81,950,,30
7902,FORD,ANALYST,7566,03-12月-81,3000,,20
7934,MILLER,CLERK,7782,23-1月-82,1300,,10
"""

SAMPLE_DEPT = """\
10,ACCOUNTING,NEW YORK
20,RESEARCH,DALLAS
30,SALES,CHICAGO
40,OPERATIONS,BOSTON
"""

EDGE_EMP = """\
1,ADA,BOSS,,01-1月-99,900,,1
2,BO,DEV,1,15-3月-01,900,,1
3,CY,DEV,1,31-2月-95,950,,2
4,DI,DEV,99,03-3月-95,100,,3
5,ED,OPS,4,10-10月-96,200,,2
6,ED,OPS,4,11-10月-96,301,,3
7,FAY,OPS,7,05-5月-97,900,,01
8,GUS,OPS,1,unknown,50,,5
9,HAL,OPS,1,06-6月-98,60,5,5
10,IVY,OPS,99,07-7月-98,-9,,6
11,JO,OPS, ,08-8月-1998,2,,6
"""

EDGE_DEPT = """\
1,OLDNAME,OSLO
2,LAB,LIMA
3,LAB,ROME
4,EMPTY,BERN
5,BADDATE,KYIV
6,DEBT,RIGA
1,CORE,OSLO
"""

SAMPLE_EXPECTED = {
    "dept_salary_sum": ["ACCOUNTING\t8750", "RESEARCH\t6775", "SALES\t9400"],
    "dept_salary_avg": [
        "ACCOUNTING\tdept memberNum :3 avg salary :2916",
        "RESEARCH\tdept memberNum :3 avg salary :2258",
        "SALES\tdept memberNum :6 avg salary :1566",
    ],
    "dept_earliest_hire": [
        "ACCOUNTING\tthe earliest emp :CLARK date =1981-06-09",
        "RESEARCH\tthe earliest emp :SMITH date =1980-12-17",
        "SALES\tthe earliest emp :ALLEN date =1981-02-20",
    ],
    "paid_above_manager": ["FORD\t3000"],
    "salary_sort": [
        "SMITH\t800", "JAMES\t950", "MARTIN\t1250", "WARD\t1250", "MILLER\t1300", "TURNER\t1500",
        "ALLEN\t1600", "CLARK\t2450", "BLAKE\t2850", "JONES\t2975", "FORD\t3000", "KING\t5000",
    ],
    "top_salaries": ["KING\t5000", "FORD\t3000", "JONES\t2975"],
}

EDGE_EXPECTED = {
    "dept_salary_sum": ["BADDATE\t110", "CORE\t1800", "DEBT\t-7", "LAB\t1551"],
    "dept_salary_avg": [
        "BADDATE\tdept memberNum :2 avg salary :55",
        "CORE\tdept memberNum :2 avg salary :900",
        "DEBT\tdept memberNum :2 avg salary :-3",
        "LAB\tdept memberNum :4 avg salary :387",
    ],
    "dept_earliest_hire": [
        "CORE\tthe earliest emp :ADA date =1999-01-01",
        "DEBT\tthe earliest emp :IVY date =1998-07-07",
        "LAB\tthe earliest emp :CY date =1995-03-03",
    ],
    "paid_above_manager": ["CY\t950", "DI\t100", "ED\t301"],
    "salary_sort": [
        "IVY\t-9", "JO\t2", "GUS\t50", "HAL\t60", "DI\t100", "ED\t200", "ED\t301",
        "ADA\t900", "BO\t900", "FAY\t900", "CY\t950",
    ],
    "top_salaries": ["CY\t950", "ADA\t900", "BO\t900"],
}


def write(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path
