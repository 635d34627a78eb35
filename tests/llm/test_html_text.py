import itertools
import math
import time

from staffbook.llm import html_text
from staffbook.llm.labelled_pages import labelled_pages

MODEL = html_text.train(labelled_pages())

# Made-up pages in forms that the labelled ones do not have.
SENTENCE = "The river rose by two metres in one night and the old mill had to close its gates. "
PAGES = {
    f"<p>stray<article><h1>A &amp; B</h1><p>{SENTENCE}<p>Second&nbsp;one <b>bold\n text</b> here.<br><div class=ad>Buy now</div></article>":
        f"A & B\n{SENTENCE.strip()}\nSecond one bold text here.",
    f'<body><div class="cookie-banner">We use cookies on this site.</div><div class=menu><a href=/>Home</a> <a href=/x>News</a></div>'
    f'<div class="article-content"><h1>Flood</h1><p>{SENTENCE * 3}</p><ul><li>one</li><li>two</li></ul></div>'
    f'<div class="comments"><p>{SENTENCE}</p></div><form><p>Your name and your message to us</p></form></body>':
        f"Flood\n{(SENTENCE * 3).strip()}\none\ntwo",
    "": "",
    "<script>var a = '<p>no</p>'": "",
    "<nav><a href=/>only a menu</a></nav>": "",
}


def test_articles_of_new_pages():
    for page, text in PAGES.items():
        assert html_text.main_text(page, MODEL) == text


def test_unclosed_hidden_elements_hide_no_article():
    for opening in ("<svg><path d='x'>", "<math><mi>", "<select><option>one", "<object data=x>", "<noscript><img src=x>", "<template>", "<iframe src=x>", "<head><title>T</title>", "<!-- never closed ", "<title>T"):
        page = f"<body>{opening}<article><h1>Flood</h1><p>{SENTENCE * 2}</p></article></body>"
        assert html_text.main_text(page, MODEL) == f"Flood\n{(SENTENCE * 2).strip()}", opening
        inside = f"<body><article><h1>Flood</h1><div>{opening}</div><p>{SENTENCE * 2}</p></article></body>"
        assert html_text.main_text(inside, MODEL) == f"Flood\n{(SENTENCE * 2).strip()}", opening


def test_closed_hidden_elements_hide_their_blocks():
    page = f"<article><h1>Flood</h1><noscript><p>{SENTENCE}</p></noscript><p>{SENTENCE}</p><script>if (a < b) '<p>no</p>'</script></article>"
    assert html_text.main_text(page, MODEL) == f"Flood\n{SENTENCE.strip()}"


def test_linked_paragraphs_belong_to_the_article():
    page = f'<body><nav><a href="/">Home</a></nav><article><h1>Flood</h1><p>{SENTENCE * 3}</p><p><a href="/mill">{SENTENCE}</a></p><p>{SENTENCE}</p></article></body>'
    assert html_text.main_text(page, MODEL).split("\n")[2] == SENTENCE.strip()


def test_broken_pages_take_time_in_proportion():
    for unit in ('<a b="', "<a b='", "<center>", "<p", "<!--", "<!", "<script>", "<", "</", "<li><ul>", "<a b=\"<c d='", "<svg>", "&", "<p>x"):
        times = []
        for n in (20_000, 80_000):
            start = time.process_time()
            html_text.main_text(unit * n, MODEL)
            times.append(time.process_time() - start)
        # Four times the page: well below the sixteen times of a quadratic reader.
        assert times[1] < 9 * times[0] + 0.3, (unit, times)


def test_marginals_equal_full_enumeration():
    for page in labelled_pages()[:3] + list(PAGES):
        nodes = html_text.parse(page).nodes[:11]
        odds = [sum(MODEL.shows.get(t, 0.0) for t in n.shows()) for n in nodes]
        total, article = 0.0, [0.0] * len(nodes)
        for states in itertools.product((0, 1), repeat=len(nodes) - 1):
            states = (0, *states)
            weight = 1.0
            for k in range(1, len(nodes)):
                up = MODEL.child[states[nodes[k].parent]]
                weight *= (up * math.exp(max(-30, min(30, odds[k])))) if states[k] else 1 - up
            total += weight
            article = [a + weight * s for a, s in zip(article, states)]
        got = html_text.article_chances(nodes, MODEL)
        assert all(abs(a / total - b) < 1e-9 for a, b in zip(article, got))


def test_table_of_pages(spark):
    rows = [(k, None, p, "x") for k, p in enumerate(PAGES)] + [(None, "u", None, None), (99, "u", "<p>" * 3000 + "x" * 200_000, "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.extract_text(frame)
    assert got.columns == ["page_id", "url", "text"]
    found = {r.page_id: r.text for r in got.collect()}
    assert [found[k] for k in range(len(PAGES))] == list(PAGES.values())
    assert found[None] == ""
    assert html_text.extract_text(frame.where("false")).collect() == []
