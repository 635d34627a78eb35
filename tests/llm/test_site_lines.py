import time
from collections import Counter

from staffbook.llm.site_lines import drop_site_lines
from tests.llm.frames import ODD_ROWS, documents


def test_lines_go_by_their_share_on_each_site(spark):
    rows = []
    for k in range(100):
        site = "ab"[k % 2]
        lines = [f"own line {k}", "menu" if site == "a" else f"b{k}", " rare " if k < 6 else f"c{k}", "", "menu" if k == 1 else f"d{k}"]
        rows.append((k, "\n".join(lines), site))
    # Plain count per site; a line at exactly the ratio stays.
    pages = Counter()
    for _, text, site in rows:
        pages.update({(site, line.strip()) for line in text.split("\n")})
    want = {k: "\n".join(x for x in t.split("\n") if not x or pages[s, x.strip()] <= 50 * 0.1) for k, t, s in rows}
    got = drop_site_lines(documents(spark, rows), ratio=0.1)
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert "menu" in want[1] and "menu" not in want[2]


def test_small_sites_lose_their_menu_and_keep_copied_articles(spark):
    for size in (10, 50, 100):
        own = [f"article {max(k, 1)}" for k in range(size)]
        rows = [(k, f"menu\n{text}" if k < 0.4 * size else text, "a") for k, text in enumerate(own)]
        got = drop_site_lines(documents(spark, rows))
        assert {r.doc_id: r.text for r in got.collect()} == dict(enumerate(own))


def test_odd_rows_stay(spark):
    docs = documents(spark, ODD_ROWS)
    got = drop_site_lines(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, docs.collect()))
    assert drop_site_lines(documents(spark, [])).collect() == []


def test_copied_texts_keep_their_lines(spark):
    """A text on a third of a site's rows is one page, so near-duplicate removal still finds it whole."""
    article = "first line\nsecond line\nmenu\t"
    rows = [(k, article if k % 3 == 0 else f"menu\r\nown {k}", None) for k in range(300)]
    kept = {r.doc_id: r.text for r in drop_site_lines(documents(spark, rows)).collect()}
    assert kept == {k: "first line\nsecond line" if k % 3 == 0 else f"own {k}" for k in range(300)}


def test_time_grows_with_the_lines(spark):
    """Three versions of a text of 20,000 lines: every line is looked up, none is compared with all others."""
    lines = "\n".join(f"line {k}" for k in range(20_000))
    docs = documents(spark, [(k, f"{lines}\nversion {k}", "a") for k in range(3)])
    start = time.monotonic()
    assert [r.text for r in drop_site_lines(docs).orderBy("doc_id").collect()] == ["version 0", "version 1", "version 2"]
    assert time.monotonic() - start < 15
