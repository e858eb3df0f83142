"""Tests for main-text extraction. All HTML pages are synthetic."""

from __future__ import annotations

from random import Random

from annals.llm.extraction import extract_main_text, find_content_paths
from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_rows_equal, create_dataframe

PAGE_SCHEMA = "page_id bigint, url string, html string"
FULL_PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p {margin: 0}</style>
<script>var end = "</article>";</script></head><body class="comments-open">
<header><h1>The site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies, and we say so at some length.</div>
<div class="page sidebar-left"><article class="post tag-social">
<h1 id="share-prices">Fish &amp; chips</h1><!-- <p>Hidden</p> -->
<p title="a > b">One <b>bold</b>ly\n\t spaced<br>line<p>Two &lt;b&gt; &#233;&#x41; 1 < 2
<div class="ad"><div>Buy</div> now</div><p class="promo">Subscribe<p><a href="/x">A link</a></p>
<ul><li>First<li>Second</ul><ul><li><a href="/1">More</a><li><a href="/2">And more</a></ul>
<form><input name="q"><button>Go</button></form><span hidden>Unseen</span>
<section id="comments"><article>What a long comment this is!</article></section></article>
<aside>Aside</aside></div><footer>&copy; Someone</footer></body></html>"""
SINGLE_PAGE_CASES = {
    FULL_PAGE: "Fish & chips One boldly spaced line Two <b> éA 1 < 2 A link First Second",
    None: "",
    "": "",
    "just text": "just text",
    "<nav>Menu</nav><footer>Foot</footer>": "",
    "</div></p><DIV><P>Stray</B> ends</DIV></div><script>never closed": "Stray ends",
    "<form><nav>Menu</nav><main><p>All in a form</p></main></form>": "All in a form",
    "<div><h1>Head</h1><div class=body><p>Body text</p></div></div>": "Head Body text",
    "<article><header><h1>Head</h1>By Ann</header><p>Text</article>": "Head Text",
    "<div class=sidebar-left><div class=post><h1>Head</h1>Text</div></div>": "Head Text",
    "<article><section>A long part</section><section>B</section></article>": "A long part B",
    "<article>Up <span class=ad><span>Buy</span> now</span> down</article>": "Up down",
    "<article>Text<ol><li class=comment><ul><li>Yes</li></ul>Signed</li></ol></article>": "Text",
    f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;</p>": "� A",
    "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
    "<article>" + "<p>many words</p>" * 100_000: " ".join(["many words"] * 100_000),
    "<p>open" + '<a href="' * 50_000: "open",
}


def make_blog_page(class_suffix, article, comments):
    return f'<div class="c1 n{class_suffix}"><p>{article}</p></div><div class="k">{comments}</div>'


def test_extracts_single_pages_with_and_without_host(spark):
    cases = list(enumerate(SINGLE_PAGE_CASES.items()))
    rows = [
        (n, url, html)
        for n, (html, _) in cases
        for url in (None, f"http://{n}.example/")
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, PAGE_SCHEMA, rows), "text host paths ballot"
    )
    result_df = extract_main_text(pages_df).select("page_id", "text")
    assert_rows_equal(result_df, [(n, text) for n, (_, text) in cases] * 2)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_uses_host_content_path_when_comments_are_longer_than_article(spark):
    random = Random(1)
    articles = [prose(random, 60) for _ in range(8)]
    typical_pages = [
        make_blog_page(n, text, prose(random, 5)) for n, text in enumerate(articles)
    ]
    comments = prose(random, 200)
    outlier = make_blog_page(8, "Short news", comments)
    empty = make_blog_page(9, "", comments)
    rows = [
        (n, f"http://Blog.example:80/{n}", html)
        for n, html in enumerate([*typical_pages, outlier, empty])
    ]
    result_df = extract_main_text(
        create_dataframe(
            spark, PAGE_SCHEMA, [*rows, (10, "https://other.example", outlier)]
        )
    )
    assert_rows_equal(
        result_df.select("page_id", "text"),
        enumerate([*articles, "Short news", "", comments]),
    )


def test_finds_one_content_path_per_template_and_ignores_boilerplate(spark):
    random = Random(2)
    boilerplate = prose(random, 80)
    posts = [make_blog_page(n, prose(random, 60), boilerplate) for n in range(20)]
    recipes = [
        f"<table><td id=recipe-{n}>{prose(random, 30)}</td></table>" for n in range(3)
    ]
    pages_df = create_dataframe(
        spark, PAGE_SCHEMA, [(1, "//site.example/", html) for html in posts + recipes]
    )
    ranked_paths = (
        find_content_paths(pages_df)
        .orderBy("support", ascending=False)
        .select("host", "path")
        .collect()
    )
    assert ranked_paths == [
        ("site.example", "page>table>td.recipe"),
        ("site.example", "page>div.c.n"),
    ]


def test_uses_host_content_paths_across_many_templates(spark):
    random = Random(3)
    rows, articles = [], []
    for template in range(50):
        typical_posts = [(prose(random, 60), prose(random, 5)) for _ in range(3)]
        for article, comments in [*typical_posts, ("Short news", prose(random, 200))]:
            html = make_blog_page(f" tag-{'x' * template}", article, comments)
            rows.append((len(rows), "http://blog.example/", html))
            articles.append(article)
    pages_df = create_dataframe(spark, PAGE_SCHEMA, rows)
    assert_rows_equal(
        extract_main_text(pages_df).select("page_id", "text"), enumerate(articles)
    )
    next_batch_df = extract_main_text(
        create_dataframe(spark, PAGE_SCHEMA, rows[3::4] * 2),
        find_content_paths(pages_df),
    )
    assert_rows_equal(next_batch_df.select("text"), [("Short news",)] * 100)
