"""Plain-Python versions of the six reports over export lines, for small inputs."""

import calendar
import datetime
import re

DATE = re.compile(r"^\s*(\d{1,2})-(\d{1,2})月-(\d{4}|\d{2})(?:\D|$)")
BLANKS = re.compile(r"\S")


def fields(line):
    return re.sub(",+$", "", line).split(",")


def hire_date(text, start=1950):
    m = DATE.match(text or "")
    if not m:
        return None
    day, month, year = int(m.group(1)), int(m.group(2)), m.group(3)
    year = int(year) if len(year) == 4 else start + (int(year) - start % 100) % 100
    year += (month - 1) // 12
    month = (month - 1) % 12 + 1
    return datetime.date(year, month, 1) + datetime.timedelta(days=day - 1)


def lookup(dept_lines):
    best = {}
    for no, line in dept_lines:
        if line == "":
            continue
        f = fields(line)
        if f[0] not in best or no > best[f[0]][0]:
            best[f[0]] = (no, f[1] if len(f) > 1 else None)
    return {k: v[1] for k, v in best.items()}


def reports(lines, dept_lines):
    names = lookup(dept_lines)
    emp = [fields(line) for line in lines]
    joined = [(names[f[7]], f) for f in emp if f[7] in names]
    groups = {}
    for dname, f in joined:
        groups.setdefault(dname, []).append(f)
    out = {}
    out["dept_salary_sum"] = [(d, sum(int(f[5]) for f in fs)) for d, fs in groups.items()]
    out["dept_salary_avg"] = [(d, len(fs), int(sum(int(f[5]) for f in fs) / len(fs))) for d, fs in groups.items()]
    hires = []
    for d, fs in groups.items():
        dated = [(hire_date(f[4]), f[1]) for f in fs]
        if all(x is not None for x, _ in dated):
            first = min(dated)
            hires.append((d, first[1], first[0]))
    out["dept_earliest_hire"] = hires
    report_groups, managers = {}, {}
    for f in emp:
        managers[f[0]] = max(managers.get(f[0], int(f[5])), int(f[5]))
        if f[3] and BLANKS.search(f[3]):
            key = (f[3], f[1])
            report_groups[key] = max(report_groups.get(key, int(f[5])), int(f[5]))
    out["paid_above_manager"] = [(n, s) for (m, n), s in report_groups.items() if s > managers.get(m, 0)]
    ordered = sorted(((int(f[5]), f[1]) for f in emp), key=lambda x: (x[0], x[1].encode()))
    out["salary_sort"] = [(i + 1, n, s) for i, (s, n) in enumerate(ordered)]
    top = sorted(((int(f[5]), f[1]) for f in emp), key=lambda x: (-x[0], x[1].encode()))[:3]
    out["top_salaries"] = [(i + 1, n, s) for i, (s, n) in enumerate(top)]
    return out
