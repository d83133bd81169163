"""Tests for main text extraction on synthetic sites with known article text."""

import math
import random

import pytest

from acquaint.llm.html_outline import outline_of
from acquaint.llm.page_pruning import PruningConfig
from acquaint.llm.site_style import build_style_tree, extract_main_text
from tests.frames import frame, rows
from tests.llm.corpora import get_physical_plan, generate_text, with_conflicting_columns


def make_pages_df(spark, records):
    records_with_ids = [(n, *record) for n, record in enumerate(records)]
    return with_conflicting_columns(
        frame(spark, "page_id bigint, url string, html string", records_with_ids)
    )


def make_page_without_hints(site: str, page_number: int) -> tuple[str, str, str]:
    """Return the URL, HTML and article text of a page with no semantic markup hints."""
    title, *paragraphs = (
        generate_text((site, page_number, n), 4 + 9 * n)
        for n in range(2 + page_number % 3)
    )
    boilerplate = [generate_text((site, "template", n), 40) for n in range(4)]
    html = f"""<div>{boilerplate[0]}</div><div class="k2"><div class="k3">{title}</div>
        <div class="k4">{"".join(f"<p>{text}" for text in paragraphs)}
        <div class="k5">{boilerplate[1]}</div></div></div>
        <table><tr><td>{boilerplate[2]}<td>Visitor {page_number}</table>{boilerplate[3]}"""
    return (
        f"https://{site}.example.org/{page_number}",
        html,
        " ".join([title, *paragraphs]),
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x1F600; &copy</p>x<br>y", "a &lt; b \U0001f600 © x y"),
        ("<P>one<b>two</B>\n three<p>four</i></div><li>five", "onetwo three four five"),
        (
            "<title>t</title><script>a='</p><p>'</SCRIPT ><style>p{}</style>x<!-- <p>y -->z",
            "xz",
        ),
        ('<p title="a>b">1 < 2 <![odd]><?x?>3<a href="', "1 < 2 3"),
        (
            "<nav>m</nav><header><h1>Site</h1></header><p>the text<footer>f</footer>",
            "the text",
        ),
        (
            "n<article><header><h1>T</h1></header>x<aside>s</aside></article><div>o</div>",
            "T x",
        ),
        (
            "<main><h1>T</h1>x<div id=comments><article>long long remark</article></div>",
            "T x",
        ),
        (
            "<article><h1>T</h1>x</article><article>a much longer teaser</article>",
            "T x",
        ),
        (
            "<article>x <span class='adSlot'>buy</span> y<form>Join</form><p hidden>h",
            "x y",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1>text</div><div class=menu>m</div>",
            "T text",
        ),
        (
            "<div><h1>T</h1><p>the whole story</div><div>a remark</div>",
            "T the whole story",
        ),
        (
            "<section><h1>T</h1>first part</section><section>more</section>",
            "T first part more",
        ),
        ("<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>x", "x"),
        (
            "<article>See<ul><li><a href=/a>this</a></ul><h2 id=related>R</h2>",
            "See this R",
        ),
        ("<article><h1 class=t><a href=/a>T</a></h1>x</article>", "T x"),
        ("<pre>f() <span class=comment># why</span></pre>", "f() # why"),
        ("<div class=cookie-notice>We bake.</div>", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("&#" + "9" * 5_000 + ";" + "<a " * 50_000, "\ufffd"),
    ],
    ids=range(19),
)
def test_single_page_extraction_uses_markup_heuristics(html, text):
    assert PruningConfig().main_text(outline_of("", html), {}) == text


@pytest.mark.parametrize(
    "broken",
    [
        "a <!-->b",
        "a <!--->b",
        "a <!-- note --!>b",
        "a </ x></>b",
        "a<h2 class=ad>Buy</h3>b",
        "a<h2 class=ad>Buy<h3>b</h3>",
        "<a class=share href=/s>Share<a href=/t>a</a> b",
        "a <button>Like<button>Print</button> b",
        "a <datalist><option>choice</datalist> b",
        "<ul><li class=ad><div>Buy<li>a</ul>b",
        "<ul><li class=ad><ul><li>Buy<li>now</ul>and save<li>a</ul>b",
        "<table><thead class=nav><tr><td>Home<tbody><tr><td>a</table>b",
        "<table><tr><td class=ad><div>Buy<td>a</table>b",
        "a<div class=ad><table><tr><td>Buy</div><td>now</table></div>b",
        "a<nav><table><tr><td>Home</nav>b",
        "a <script><!-- write('<script>x()</script>'); y() //--></script>b",
        "a <script><!-- x()</script>b<script>write('<script>')</script>",
    ],
)
def test_keeps_article_and_drops_boilerplate_in_malformed_html(broken):
    outline = outline_of("", f"<article><h1>T</h1>{broken}<p>end</article>")
    assert PruningConfig().main_text(outline, {}) == "T a b end"


def test_random_tag_nesting_preserves_all_words_in_order():
    tag_names = "a b dd div dl dt h1 h2 li p pre span table tbody td th tr ul".split()
    for seed in range(500):
        rng = random.Random(seed)
        tags = [
            f"<{rng.choice(['', '', '/'])}{rng.choice(tag_names)}>" for _ in range(40)
        ]
        outline = outline_of("", "".join(f"{tag} {n} " for n, tag in enumerate(tags)))
        assert " ".join(text for _, text in outline.blocks) == " ".join(
            map(str, range(40))
        )


def test_importance_scores_are_entropies_over_distinct_pages_per_host(spark):
    bodies = ["<p>same<p>a", "<p>same<p>b", "<p>c", "<h2>d</h2>", "<p>c"]
    records = [
        ("http://a.org/", f"<div class=top>t</div><div>{body}</div>") for body in bodies
    ]
    tree_df = build_style_tree(
        make_pages_df(spark, [*records, ("http://b.org/", records[0][1])])
    )
    style_entropy = -sum(p * math.log(p, 4) for p in (1 / 2, 1 / 4, 1 / 4))
    assert rows(
        tree_df, "host", "label", "pages", "styles", "presentation", "content"
    ) == [
        pytest.approx(("a.org", "body", 4, 1, 0, 1)),
        pytest.approx(("a.org", "div", 4, 3, style_entropy, 1 - math.log(2, 4) / 5)),
        pytest.approx(("a.org", "div.top", 4, 1, 0, 0)),
    ]


def test_style_tree_alone_removes_templates_and_keeps_duplicated_articles(
    either_strategy,
):
    pages = [
        make_page_without_hints(site, n)
        for site, num_pages in (("a", 40), ("b", 2))
        for n in range(num_pages)
    ]
    pages += [make_page_without_hints("a", 7)] * 60
    pages_df = make_pages_df(either_strategy, [page[:2] for page in pages])
    extracted_df = extract_main_text(
        pages_df, build_style_tree(pages_df), PruningConfig(trusts_markup=False)
    )
    assert rows(extracted_df, "page_id", "text") == [
        (n, page[2]) for n, page in enumerate(pages)
    ]
    assert extracted_df.columns == [*pages_df.columns, "text"]


def test_prebuilt_tree_cleans_new_pages_from_known_hosts_without_shuffle(spark):
    tree_df = build_style_tree(
        make_pages_df(spark, [make_page_without_hints("a", n)[:2] for n in range(5)])
    )
    url, html, article = make_page_without_hints("a", 99)
    extracted_df = extract_main_text(
        make_pages_df(spark, [(url.upper(), html), ("x://b/", html)]), tree_df
    )
    (_, known_host_text), (_, unknown_host_text) = rows(extracted_df, "page_id", "text")
    assert (
        known_host_text == article
        and article in unknown_host_text
        and generate_text(("a", "template", 0), 40) in unknown_host_text
    )
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_content_shared_by_only_two_near_duplicates_is_not_a_template(spark):
    lead_paragraphs = [generate_text(n, 40) for n in range(6)]
    shared_html = "<p class=t>again<p class=t>and again<ul><li>a list</ul>"
    records = [
        ("x://h/", f"<p class=t>{text}{shared_html * (n < 2)}")
        for n, text in enumerate(lead_paragraphs)
    ]
    pages_df = make_pages_df(spark, records)
    assert rows(
        extract_main_text(pages_df, build_style_tree(pages_df)), "page_id", "text"
    ) == [
        (n, text + " again and again a list" * (n < 2))
        for n, text in enumerate(lead_paragraphs)
    ]


def test_handles_null_empty_long_and_duplicate_rows(spark):
    def make_article_html(text):
        return f"<article><h2>Summary</h2><p>{text}<div class=q>Tell a friend</div></article>"

    long_text = generate_text("long", 150_000)
    records = [
        ("x://h/", make_article_html(text)) for text in ("one", "one", "two", long_text)
    ]
    records += [
        (None, "<p>hostless"),
        ("x://h/", None),
        ("", ""),
        *[("x://twice/", "<p>c")] * 2,
    ]
    pages_df = make_pages_df(spark, records).selectExpr(
        "*", "1 AS TEXT", "map(1, 2) AS extra"
    )
    extracted_df = extract_main_text(pages_df, build_style_tree(pages_df))
    assert [text for _, text in rows(extracted_df, "page_id", "text")] == [
        *(f"Summary {text}" for text in ("one", "one", "two", long_text)),
        *("hostless", "", "", "c", "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = make_pages_df(spark, [])
    assert extract_main_text(pages_df, build_style_tree(pages_df)).count() == 0
