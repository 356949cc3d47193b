import pytest

from starloom.llm.main_text import extract_main_text, learn_blocks, main_text, text_blocks

# All pages here are made up for the tests.
PROSE = "The river rose again last night and the lower fields were under water by the morning."


@pytest.fixture(scope="module")
def tree():
    return learn_blocks()


def test_article_between_boilerplate(tree):
    page = f"""<!DOCTYPE html><html><head><title>River</title><style>p {{}}</style></head><body class="has-sidebar">
    <header><a href="/">Home</a> <p>The valley paper, since 1901, printed every day but Sunday</p></header>
    <nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
    <div id="cookie-notice"><p>{PROSE} We use cookies to remember you.</p></div>
    <article><header><h1>River &amp;&nbsp;fields</h1></header><script>var t = "</p>";</script>
    <p>{PROSE}<p><b>Short.<br><p>A <i>who</i>le
       word &lt;b&gt;</p><!-- <p>no</p> --><div class="ad">Buy boats today, all boats must go this week</div>
    <form>Your name <input> <button>Send</button></form></article>
    <aside>{PROSE}</aside><section class="comments"><article class="comment"><p>{PROSE}</p></article></section>
    <footer>&copy; The valley paper</footer>"""
    assert main_text(page, tree) == f"River & fields\n{PROSE}\nShort.\nA whole word <b>"


def test_page_without_hints(tree):
    page = f"<table><tr><td><a>Home</a><td><a>Our news</a></table><p>{PROSE}</p><p>{PROSE}</p><p><a>Top</a></p>"
    assert main_text(page, tree) == f"{PROSE}\n{PROSE}"


@pytest.mark.parametrize("names", ["content has-sidebar", "content-sidebar-wrap", "entry-content share-enabled",
                                   "post search-result"])
def test_names_that_only_mention_a_side_part(tree, names):
    page = f"""<nav><a>Home</a></nav><div class="{names}"><h1>The river</h1><p>{PROSE}</p><p>{PROSE}</p>
    <div class="post-comments"><p>{PROSE}</p></div><div class="related-content"><p>{PROSE}</p></div></div>"""
    assert main_text(page, tree) == f"The river\n{PROSE}\n{PROSE}"


def test_paragraph_with_many_links(tree):
    linked = " ".join(f"<a>The {w} report</a> on the river came out and was read" for w in "first second third".split())
    page = f"<nav><a>Home</a></nav><article><p>{PROSE}</p><p>{linked} <a>by all the people of the valley</a></p><p>{PROSE}</p></article>"
    assert main_text(page, tree).count("\n") == 2


def test_short_heading_after_a_menu_without_hints(tree):
    page = f"<div><a>Home</a></div><div><a>Our news</a></div><h1>River</h1><p>{PROSE}</p><p>{PROSE}</p><p><a>Top</a></p>"
    assert main_text(page, tree) == f"River\n{PROSE}\n{PROSE}"


def test_article_of_one_short_line(tree):
    assert main_text("<nav><a>Home page</a></nav><article><p>Yes.</article><footer><a>Us</a></footer>", tree) == "Yes."


@pytest.mark.parametrize("page", ["<", "<p", "</p></p>", "<a <b> c", "<script>", "<!-- x", "<p class='x>y", "a > b", "&#0;&bogus;"])
def test_broken_markup_does_not_fail(tree, page):
    text_blocks(page)
    text_blocks(page * 2000)


def test_columns_and_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", f"<main><p>é {PROSE}"), (2, None, None), (2, None, "")],
                                  "page_id int, text string, html string")
    got = extract_main_text(pages).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, f"é {PROSE}", len(PROSE) + 2), (2, "", 0), (2, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
