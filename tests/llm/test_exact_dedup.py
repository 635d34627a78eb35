import hashlib
import re

import pytest

from staffbook.llm.exact_dedup import equal_text_groups
from tests.llm.frames import ODD_ROWS, documents


def expected(rows):
    groups = {}
    for key, text, _ in rows:
        digest = hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append(key)
    first = {d: min((k for k in ids if k is not None), default=None) for d, ids in groups.items()}
    return sorted((str(k), str(first[d]), len(ids), d) for d, ids in groups.items() for k in ids)


@pytest.mark.parametrize("share", [0.001, 0.2, 0.9])
def test_groups_equal_brute_force(spark, share):
    rows = ODD_ROWS + [(100 + k, f"text {k % 7}", "a") for k in range(60)] + [(200 + k, "the same  text", "a") for k in range(90)]
    got = equal_text_groups(documents(spark, rows), frequent_share=share).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == expected(rows)
    # One row of each group stays, also where an id repeats.
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_empty_table(spark):
    assert equal_text_groups(documents(spark, [])).collect() == []
