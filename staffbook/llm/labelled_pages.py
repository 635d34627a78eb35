"""Small labelled pages from which the page model is counted.

The pages are made up. An element marked data-part="main" belongs to the article
with all it holds, up to an element marked data-part="other". A number in braces
stands for that many words of text.
"""

from __future__ import annotations

import re

LABEL = "data-part"

HEADER = '<header class="site-header"><div class="logo">{2}</div><nav class="menu"><ul><li><a href="/">{1}</a></li><li><a href="/a">{1}</a></li><li><a href="/b">{2}</a></li></ul></nav></header>'
MENU = '<nav><ul><li><a href="/a">{1}</a></li><li><a href="/b">{1}</a></li><li><a href="/c">{1}</a></li><li><a href="/d">{1}</a></li></ul></nav>'
FOOTER = "<footer>{12}</footer>"
FOOTER_COLUMNS = '<div id="footer" class="footer"><div class="column"><a href="/">{2}</a><a href="/x">{3}</a></div><p class="copyright">{9}</p></div>'
ADVERT = '<div class="ad">{9}</div>'
ADVERT_BOX = '<div class="advert banner sponsored promo"><p>{14}</p><a href="/buy">{3}</a></div>'
NOTICE = '<div class="cookie notice consent" id="cookie-banner"><p>{24}</p><button>{1}</button><button>{2}</button></div>'
ALERT = '<div class="alert notice popup" role="alert">{15}</div>'
SIDEBAR = '<aside class="sidebar"><h3>{2}</h3><ul><li><a href="/1">{6}</a></li><li><a href="/2">{7}</a></li><li><a href="/3">{5}</a></li></ul></aside>'
SIDEBAR_TEXT = '<div id="sidebar" class="sidebar widget"><h4>{2}</h4><p>{22}</p></div>'
RELATED = '<section class="related more recommended"><h2>{2}</h2><ul><li><a href="/1">{8}</a></li><li><a href="/2">{7}</a></li></ul></section>'
FORM = '<form class="newsletter subscribe search" action="/s"><label>{3}</label><p>{12}</p><input name="q"><button>{1}</button></form>'
COMMENTS = '<section class="comments" id="comments"><h3>{2}</h3><div class="comment"><p class="author">{2}</p><p>{35}</p></div><div class="comment"><p>{18}</p></div></section>'
REPLIES = '<div id="comments"><ol class="comment-list"><li class="comment"><p>{40}</p><a href="#r">{1}</a></li><li class="comment reply"><p>{25}</p></li></ol></div>'
SHARE = '<div class="share social"><a href="/f">{1}</a><a href="/t">{1}</a></div>'
CRUMBS = '<div class="breadcrumb"><a href="/">{1}</a> <a href="/n">{2}</a></div>'


def _other(*parts: str) -> str:
    """Parts that stand inside an article but do not belong to it."""
    return "".join(re.sub(r"^<(\w+)", rf'<\1 {LABEL}="other"', part) for part in parts)


ARTICLE_PARTS = (
    "<h1>{8}</h1><p>{60}</p><p>{85}</p><p>{4}</p>",
    "<h1>{6}</h1><p>{40}</p><h2>{4}</h2><p>{120}</p><ul><li>{9}</li><li>{14}</li><li>{7}</li></ul><p>{33}</p>",
    '<h1>{11}</h1><p>{300}</p><p><a href="/x">{24}</a></p>',
    "<h1>{9}</h1><p>{2}</p>",
    '<h1>{7}</h1><p><a href="/x">{12}</a></p><p>{64}</p><ul><li>{1}</li><li>{2}</li><li>{1}</li></ul><p><a href="/y">{31}</a></p>',
    '<h2>{7}</h2><p>{28} <a href="/x">{3}</a> {31}</p><blockquote><p>{26}</p></blockquote><p>{55}</p><figure><figcaption>{10}</figcaption></figure>',
    "<h1>{5}</h1><p>{18}</p><table><tr><th>{1}</th><th>{2}</th></tr><tr><td>{2}</td><td>{1}</td></tr></table><p>{47}</p><pre>{20}</pre><ol><li>{21}</li><li>{16}</li></ol>",
)

FRAMES = (
    '<body>{menu}{advert}<article data-part="main">{text}</article>{footer}</body>',
    '<body>{header}<main data-part="main"><article>{text}</article></main>{side}{footer}</body>',
    '<body>{notice}{header}<div class="container"><div class="content" data-part="main">{text}</div>{side}</div>{footer}</body>',
    '<body><div id="wrapper">{menu}{crumbs}<div class="post entry" data-part="main"><div class="entry-content post-body">{text}</div></div>{comments}{footer}</div></body>',
    '<body>{header}<article class="article story" data-part="main">{text}{inside}</article>{comments}{side}{footer}</body>',
    '<body>{header}<main><article data-part="main"><header class="article-header"><h1>{{7}}</h1></header>{text}{inside}</article>{related}{comments}</main>{form}{footer}</body>',
    '<body>{menu}<div id="content"><div class="article-body text" data-part="main">{text}</div>{related}{form}</div>{footer}</body>',
)


def labelled_pages() -> list[str]:
    """Every frame with every kind of article, the surroundings taken in turn."""
    pick = lambda k, *parts: parts[k % len(parts)]
    pages = []
    for f, frame in enumerate(FRAMES):
        for a, text in enumerate(ARTICLE_PARTS):
            k = f + a
            page = frame.format(
                text=text,
                header=HEADER,
                menu=MENU,
                footer=pick(k, FOOTER, FOOTER_COLUMNS),
                advert=pick(k, ADVERT, ADVERT_BOX),
                notice=pick(k, NOTICE, ALERT),
                side=pick(k, SIDEBAR, SIDEBAR_TEXT, ADVERT_BOX),
                comments=pick(k, COMMENTS, REPLIES),
                related=RELATED,
                form=FORM,
                crumbs=CRUMBS,
                inside=_other(pick(k, ADVERT, SHARE, FORM, RELATED), pick(a, SHARE, ADVERT_BOX, ALERT, SIDEBAR, COMMENTS)),
            )
            pages.append(re.sub(r"\{(\d+)\}", lambda m: " ".join(["words"] * int(m[1])), page))
    return pages
