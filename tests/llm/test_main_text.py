from itertools import product

from modelyard.llm import main_text as m

# A made-up page with menus, an unclosed paragraph, a script that holds markup, and reader comments.
PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></ul></nav>
<div class="ad">Buy now</div><article><h1>Head&amp;line</h1><p>First  <b>bold</b>
text<br>goes on<p>Second &eacute;</p><section id="comments"><p>Great article, thanks</p></section></article>
<footer>&copy; x</footer></body></html>"""


def test_only_the_article_is_left():
    assert m.main_text(PAGE) == "Head&line\nFirst bold text goes on\nSecond é"
    assert m.main_text(None) == m.main_text("") == m.main_text("<nav>x</nav>") == ""


def test_a_wrapped_page_keeps_its_article():
    """Made-up pages inside a form or a layout element, with menus longer than the article or without an article element."""
    text, menu = "A sentence of the article that goes on for a while. " * 5, "<nav>" + "<a href='/'>Somewhere else</a> " * 40 + "</nav>"
    for start, end in (("<form action='/'>", "</form>"), ("<div class='page has-sidebar'>", "</div>"), ("<div id='with-header'><form>", "</form></div>")):
        for page in (f"<nav>Home</nav><p>{text}</p><p>{text}</p>", f"{menu}<article><p>{text}</p><p>{text}</p></article>"):
            for whole in (f"<body>{start}{page}{end}</body>", f"<body>{menu if 'article>' in page else ''}{start}{page}{end}</body>"):
                assert m.main_text(whole) == f"{text.strip()}\n{text.strip()}"
    comments = f"<div id='comments'><article><p>{text * 3}</p></article><article><p>{text}</p></article></div>"
    assert m.main_text(f"<article><p>{text}</p></article>{comments}") == text.strip()


def test_the_cut_is_the_cheapest_labelling():
    costs, edges = [50, -20, 40, -90, 10], {(0, 1): 30, (1, 2): 15, (2, 3): 25, (3, 4): 30, (0, 2): 5}

    def price(labels):
        return (sum(c for c, own in zip(costs, labels) if c > 0 and not own) - sum(c for c, own in zip(costs, labels) if c < 0 and own)
                + sum(w for (a, b), w in edges.items() if labels[a] != labels[b]))

    assert price(m.minimum_cut(costs, edges)) == min(map(price, product([False, True], repeat=5)))


def test_columns_and_rows_stay(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (1, PAGE, "old"), (2, None, "old")], "page_id long, html string, text string")
    rows = m.extract(pages).collect()
    assert sorted((r.page_id, len(r.text)) for r in rows) == [(1, 42), (1, 42), (2, 0)]
    assert m.extract(pages.limit(0)).count() == 0
