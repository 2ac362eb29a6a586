"""Main text of small pages that are made up for the tests."""

from __future__ import annotations

import time

from fillwise.llm import main_text as M

LONG = "A long paragraph that goes on and on until it is clearly the text of an article and not a caption. "


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_everything_around_the_article_goes():
    html = page(f"""<header><h1>Site</h1></header><nav><ul><li><a href=x>Menu</a></ul></nav><div class="cookie-notice"><p>{LONG}</div>
      <div id="content"><h2>Fish &amp; chips</h2><p>{LONG}<b>bo</b>ld<br>next<p>Second&nbsp;one <script>"</p>"</script>
      <!-- <p>no</p> --><form><p>Sign up</p></form><div class="ad">Buy</div></div>
      <div class="comments"><p>{LONG * 3}</p></div><aside><p>{LONG}</p></aside><footer>&copy; me</footer>""")
    assert M.extract(html, None) == f"Fish & chips {LONG}bold next Second one"


def test_pages_of_a_host_agree(spark):
    article = page(f'<div class="post7 body"><p>{LONG * 2}</p></div><div class="links"><p>short</p></div>')
    # On its own this page would give its long list of links.
    short = page(f'<div class="post8 body"><p>Brief news.</p></div><div class="links"><p>{LONG}</p></div>')
    rows = [(1, "http://h.example/1", article), (2, "http://h.example/2", article), (3, "https://H.example:80/3?x", short),
            (4, None, short), (5, "http://h.example/4", None), (6, "http://h.example/5", ""), (7, "nonsense", "<p>a &lt b</p"), (1, "http://h.example/1", article)]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = sorted((r["page_id"], r["main_text"]) for r in M.main_text(df).collect())
    whole = (LONG * 2).strip()
    assert got == [(1, whole), (1, whole), (2, whole), (3, "Brief news."), (4, LONG.strip()), (5, ""), (6, ""), (7, "a < b")]
    assert M.main_text(df.limit(0)).count() == 0


def test_deep_nesting_keeps_the_text_after_and_inside_it():
    deep, end = "<div>" * 300, "</div>" * 300
    html = page(f'<div class="content"><p>{LONG}</p>{deep}<nav>Menu</nav><div class="ad">Buy</div>in{end}<p>{LONG}</p></div><div><p>Other</p></div>')
    assert M.extract(html, None) == f"{LONG}in {LONG}".strip()
    assert M.extract(html, ">body>div.content") == f"{LONG}in {LONG}".strip()
    html = page(f'{deep}<div class="links">Other</div><div class="content"><p>{LONG * 2}</p></div>{end}')
    assert M.extract(html, None) == (LONG * 2).strip()


def test_broken_markup_takes_linear_time():
    begin = time.monotonic()
    for html in ("<" * 100_000, "<a '" * 30_000, "<!--" * 50_000, "<div>" * 20_000 + "x", "<script>" * 50_000, "</p>" * 50_000, "<p>x" * 30_000,
                 "<div>" * 50_000 + "</section>" * 50_000, "<p><button>" + "<ul>" * 50_000, "<div>x" * 50_000, "<b>" * 50_000 + "</i>" * 50_000):
        M.extract(html, None)
    assert time.monotonic() - begin < 30
