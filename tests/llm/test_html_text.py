from pyspark.sql import functions as F

from ledgerflow.llm.html_text import extracted_text, learn_tag_costs, main_text

ARTICLE = "The tide turned before noon and the boats came home. " * 6

# Made-up pages: the same article among different furniture.
PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{{}}</style><script>var a = "</p></title><p>no script</p>";</script></head>
<body><nav><ul><li><a href="/">no menu</a></li></ul></nav>{before}<{tag}><h1>Head&amp;line &#x263A;</h1><p>{article}</p>
<p>An <b>in</b>line <a href="x">link</a>,<br>a break&nbsp;here</p></{tag}>{after}<footer>no footer</footer></body></html>"""
TEXT = "Head&line ☺ " + " ".join(ARTICLE.split()) + " An inline link, a break here"
FURNITURE = [
    ("", ""),
    ('<div class="cookie-notice">no cookies please, we said no</div>', '<section id="comments"><p>no comment at all, really none</p></section>'),
    ("<!-- no <p>comment</p> --><form><p>no form</p><input></form>", '<aside><p>no aside</p></aside><div class="ad sidebar"><div>no advert</div></div>'),
]


def test_article_without_furniture(spark):
    pages = [PAGE.format(tag=tag, article=ARTICLE, before=b, after=a) for tag in ("article", "main", "div") for b, a in FURNITURE]
    rows = spark.createDataFrame([(i, page) for i, page in enumerate(pages * 3)], "page_id long, html string")
    costs = learn_tag_costs(rows)
    for row in rows.select("page_id", extracted_text(F.col("html"), costs).alias("text")).collect():
        assert row.text == TEXT, row.page_id


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "words in a deep place" + "</div>" * 5000
    pages = {None: "", "": "", "   ": "", "<p></p>": "", "plain  text\n": "plain text", "<p>open <b>end": "open end", "a < b": "a < b", "<script>never closed <p>x</p>": ""}
    rows = spark.createDataFrame([(page,) for page in [*pages, deep]], "html string")
    found = {r.html: r.text for r in rows.select("html", extracted_text(F.col("html"), {}).alias("text")).collect()}
    assert found == pages | {deep: "words in a deep place"}


def test_no_labelled_pages(spark):
    rows = spark.createDataFrame([], "html string")
    assert set(learn_tag_costs(rows).values()) == {2.0}
    assert main_text("<div>some text</div>", {}) == "some text"


def test_short_lists_stay_in_the_article(spark):
    """Lists in menus say nothing about lists in articles."""
    page = PAGE.format(tag="article", article=ARTICLE, before="", after="")
    costs = learn_tag_costs(spark.createDataFrame([(page + f"<!-- {i} -->",) for i in range(20)], "html string"))
    items = [f"item{i}" for i in range(80)]
    short_list = "<ul>" + "".join(f"<li><a href='x'>{item}</a></li>" for item in items) + "</ul>"
    body = f"<p>{ARTICLE}</p>"
    text, listed = " ".join(ARTICLE.split()), " ".join(items)
    for parts, want in [
        ((short_list, body), (listed, text)),
        ((body, short_list, body), (text, listed, text)),
        ((body, short_list), (text, listed)),
    ]:
        assert main_text(f"<body><nav>{short_list}</nav><article>{''.join(parts)}</article></body>", costs) == " ".join(want)


def test_custom_elements_are_read():
    for name in ("video-player", "svg-icon", "title-bar", "style-guide"):
        assert main_text(f"<p>before</p><{name} size='1'>inside</{name}><p>after</p>", {}) == "before inside after"
    assert main_text("<p>before</p><svg\nwidth='1'>no text</svg><video/><script>no text</script><p>after</p>", {}) == "before after"


def test_names_decide_only_where_they_hold_other_text(spark):
    """Wrappers and parts of an article may bear names that look like those of other elements."""
    costs = learn_tag_costs(spark.createDataFrame([(PAGE.format(tag="article", article=ARTICLE, before=b, after=a) + f"<!-- {i} -->",) for i in range(20) for b, a in FURNITURE], "html string"))
    article, text = f"<p>{ARTICLE}</p>", " ".join(ARTICLE.split())
    around = "<nav><a>no menu</a></nav>{}<footer>no footer at all</footer>"
    for page, want in [
        (around.format(f'<div class="page has-sidebar">{article}</div>'), text),
        (around.format(f'<div class="post no-comments">{article}</div>'), text),
        (f"<form>{around.format(article)}</form>", text),
        (f'<article>{article}<section class="share-price">It rose by two.</section></article>', text + " It rose by two."),
        (f'<article>{article}<div id="related-work">Others did so too.</div></article>', text + " Others did so too."),
        (f"<main><p>A lead of some words.</p><article>{article}</article></main>", "A lead of some words. " + text),
        (f'<article>{article}<aside>no aside</aside><div class="ad">no advert here</div>{article}</article>', f"{text} {text}"),
    ]:
        assert main_text(f"<html><body>{page}</body></html>", costs) == want, page


def test_costs_and_scan_decide(spark):
    """Without learned costs, links and named elements beside an unmarked article are taken for a part of it."""
    pages = [(PAGE.format(tag="article", article=ARTICLE, before=f'<div class="teaser-{i % 2}">no teaser of ours</div>', after=f"<!-- {i} -->"),) for i in range(30)]
    costs = learn_tag_costs(spark.createDataFrame(pages, "html string"))
    links = "<ul>" + "<li><a href='/x'>no</a></li>" * 30 + "</ul>"
    page = f'<body>{links}<div class="teaser-1">no teaser of ours</div><div><p>{ARTICLE}</p></div>{links}</body>'
    assert main_text(page, costs) == " ".join(ARTICLE.split())
    assert "no teaser" in main_text(page, {})
