"""Command line for the six report jobs.

    python -m staffbook dept_salary_sum --dept hr/dept.txt --out reports/sum hr/exports/*/
    spark-submit staffbook/cli.py top_salaries --out reports/top hr/exports/

Employee paths may be files, folders or globs. The output folder is
required, must not overlap any input, and is replaced if it exists. The
session comes from the environment (spark-submit settings, or a local
session when run directly).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from staffbook.plans import jobs

NEEDS_LOOKUP = ("dept_salary_sum", "dept_salary_avg", "dept_earliest_hire")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="staffbook", description="Run one payroll report job.")
    parser.add_argument("report", choices=jobs.REPORTS)
    parser.add_argument("emp_paths", nargs="+", help="employee export files, folders or globs")
    parser.add_argument("--out", required=True, help="output folder (replaced)")
    parser.add_argument("--dept", help="department lookup file (department reports)")
    parser.add_argument("--single-file", action="store_true", help="write exactly one data file")
    args = parser.parse_args(argv)
    if args.report in NEEDS_LOOKUP and not args.dept:
        parser.error(f"{args.report} needs --dept")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"staffbook-{args.report}").getOrCreate()
    dept = args.dept if args.report in NEEDS_LOOKUP else None
    jobs.run_report(spark, args.report, args.emp_paths, args.out, dept, single_file=args.single_file)
    return 0


if __name__ == "__main__":
    sys.exit(main())
