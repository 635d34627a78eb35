"""Plain-Python answers to the management-graph questions, for small tables."""

import re
from collections import deque

NON_BLANK = re.compile(r"\S")  # Python counts Unicode spaces as whitespace too


def graph(rows):
    """rows: iterable of (empno, mgr, sal). Returns (ids, links, tops, pay)."""
    ids, named, pay, links = set(), {}, {}, {}
    rows = list(rows)
    for empno, mgr, sal in rows:
        ids.add(empno)
        pay[empno] = max(pay.get(empno, sal), sal)
        has = mgr is not None and NON_BLANK.search(mgr) is not None
        named[empno] = named.get(empno, False) or has
    for empno, mgr, _ in rows:
        if mgr is not None and NON_BLANK.search(mgr) and mgr in ids:
            links.setdefault(empno, set()).add(mgr)
    tops = {e for e in ids if not named[e]}
    return ids, links, tops, pay


def distances_from(start, links):
    """Fewest links from start to every node reachable by one or more links."""
    dist, queue = {}, deque([(start, 0)])
    seen_start = False
    while queue:
        node, d = queue.popleft()
        for nxt in sorted(links.get(node, ())):
            if nxt == start and not seen_start:
                dist[start] = d + 1
                seen_start = True
            if nxt not in dist and nxt != start:
                dist[nxt] = d + 1
                queue.append((nxt, d + 1))
    return dist


def answers(rows):
    ids, links, tops, pay = graph(rows)
    reach = {e: distances_from(e, links) for e in ids}
    depth = {}
    for e in ids:
        cands = [d for t, d in reach[e].items() if t in tops]
        depth[e] = 0 if e in tops else (min(cands) if cands else None)
    chains = {}
    for e in sorted(ids, key=lambda x: depth[x] if depth[x] is not None else 10**9):
        if depth[e] in (None, 0):
            continue
        m = min(m for m in links[e] if depth.get(m) == depth[e] - 1)
        chains[e] = [m] + chains.get(m, [])
    targets = {d for ds in links.values() for d in ds}
    below = {t: {e for e in ids if e != t and t in reach[e]} for t in targets}
    direct = {t: {e for e in ids if e != t and t in links.get(e, ())} for t in targets}
    knots = {e: sorted({e} | {f for f in reach[e] if e in reach[f]}) for e in ids}
    return {
        "management_knots": [(e, k[0], len(k)) for e, k in knots.items() if len(k) > 1],
        "approx_reports_below": [(t, len(below[t])) for t in targets],
        "management_chain_depth": [(e, depth[e]) for e in ids],
        "reporting_chain": [(e, c, c[-1], len(c)) for e, c in chains.items()],
        "manager_cycles": [(e, reach[e][e]) for e in ids if e in reach[e]],
        "transitive_report_counts": [(t, len(direct[t]), len(below[t])) for t in targets],
        "subtree_payroll": [
            (t, len(below[t]), sum(pay[e] for e in below[t]), max((pay[e] for e in below[t]), default=None))
            for t in targets
        ],
    }
