"""Tests for HTML main text extraction and URL filtering. All pages and URLs are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from mailgauge.llm.html_extraction import extract_main_text, main_text
from mailgauge.llm.url_filter import classify_urls, build_rule_index, create_rule_table
from tests.llm.corpora import get_executed_plan, make_df_with_collisions, random_text

ONE, TWO, THREE, NOISE = (
    f"{random_text(seed, 25)}, {random_text(-seed, 20)}." for seed in (1, 2, 3, 4)
)
PARAGRAPHS = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = f"{ONE}\n{TWO}\n{THREE}"
MENU = "<ul>" + "<li><a href='/'>A menu entry</a></li>" * 12 + "</ul>"
COMMENTS = f"<div><b>A reader</b><p>{NOISE}</p></div>" * 15
POSTS = f"<article><b>A reader</b><p>{NOISE}</p></article>" * 3
TITLED_ARTICLE = f"Title\n{ARTICLE}"

PAGE_CASES = {
    "declared furniture": (
        f"<title>Site</title><script>var a='</p>';</script><style>p{{}}</style><header><h1>Site</h1></header>"
        f"<nav>{MENU}</nav><!-- a note --><div class='cookie-notice'><p>{NOISE}</p></div><article><h1>Title</h1>"
        f"<p>{ONE}<div class=ad>{NOISE}</div><p>{TWO}<form><p>{NOISE}</p><button>Send</button></form><p>{THREE}"
        f"<p hidden>{NOISE}</p><section id=comments>{COMMENTS}</section></article><aside>{NOISE}</aside>"
        f"<footer>{NOISE}</footer>",
        TITLED_ARTICLE,
    ),
    "nothing but divs": (
        f"<div>{MENU}</div><div>A short notice.</div><div><div>{PARAGRAPHS}</div></div><div>All rights, 2020.</div>",
        ARTICLE,
    ),
    "unnamed comments longer than the article": (
        f"<div class=k><h1>Title</h1>{PARAGRAPHS}</div><div class=m><h3>Readers</h3>{COMMENTS}</div>"
        f"<div class=z><p>{NOISE}</p></div>",
        TITLED_ARTICLE,
    ),
    "headline above the body": (
        f"<div class=k><h1>Title</h1><div class=b>{PARAGRAPHS}</div><div class=m>{COMMENTS}</div></div>",
        TITLED_ARTICLE,
    ),
    "table layout": (
        f"<table><tr><td class=a>{MENU}<td class=b>{ONE}<br><br>{TWO}<br>{THREE}<td class=c>Buy now.</table>",
        ARTICLE,
    ),
    "short blocks inside the article": (
        f"<div><h2>Part</h2>{PARAGRAPHS}<ul><li>one<li>two</ul><blockquote><p>Said</p></blockquote>"
        f"<div class=k>{MENU}</div><p>Yes</p></div>",
        f"Part\n{ARTICLE}\none\ntwo\nSaid\nYes",
    ),
    "an article shorter than the rest": (
        f"<div><p>{NOISE}</p></div><main><p>Hi</p></main>",
        "Hi",
    ),
    "wrapped in a form": (
        f"<form class=has-sidebar><div class=x><h1>Title</h1>{PARAGRAPHS}</div></form>",
        TITLED_ARTICLE,
    ),
    "an unnamed note between paragraphs": (
        f"<div><p>{ONE}<div>Buy now, and save.</div><p>{TWO}<p>{THREE}",
        ARTICLE,
    ),
    "divs as paragraphs": (
        f"<div>{MENU}</div><div class=k><div>{ONE}</div><div>{TWO}</div><div>{THREE}",
        ARTICLE,
    ),
    "a short article beside a long column": (
        f"<div class=k><h1>Title</h1><p>{ONE}</p></div><div class=m>{f'<p>{NOISE}</p>' * 4}</div>",
        f"Title\n{ONE}",
    ),
    "the site's name as the only headline": (
        f"<div class=k><h1>Site</h1><p>All the news, every day.</p></div><div class=m>{PARAGRAPHS}</div>",
        ARTICLE,
    ),
    "comments as nested articles": (
        f"<article><h1>Title</h1>{PARAGRAPHS}<section><h2>3 responses</h2>{POSTS}</section></article>",
        TITLED_ARTICLE,
    ),
    "unnamed comments inside the article": (
        f"<article><h1>Title</h1><p>{ONE}</p><div class=k><h3>Readers</h3>{COMMENTS}</div></article>",
        f"Title\n{ONE}",
    ),
    "only the comments are articles": (
        f"<div><h2>Title</h2>{PARAGRAPHS}</div><div>{POSTS}</div>",
        TITLED_ARTICLE,
    ),
    "other articles beside the one with the headline": (
        f"<main><article><h1>Title</h1>{PARAGRAPHS}</article><article><p>{NOISE}</p></article></main>",
        TITLED_ARTICLE,
    ),
    "a long column beside the article in main": (
        f"<main><article><h1>Title</h1><p>{ONE}</p></article><div>{f'<p>{NOISE}</p>' * 4}</div></main>",
        f"Title\n{ONE}",
    ),
    "sections with headings are no comments": (
        f"<article><h1>Title</h1>{PARAGRAPHS}{f'<section><h2>Part</h2><p>{ONE}</p></section>' * 2}<h2>End</h2>",
        f"{TITLED_ARTICLE}\nPart\n{ONE}\nPart\n{ONE}\nEnd",
    ),
    "names written together, and text hidden from readers": (
        f"<div><h1>Title</h1><p>{ONE}<div class=adbox><p>{NOISE}</div><p>{TWO}<div class=sharebar><p>Share.</div>"
        f"<p>{THREE}<p aria-hidden=true>{NOISE}</div>",
        TITLED_ARTICLE,
    ),
    "a heading between wrapped paragraphs": (
        f"<div><div class=b><p>{ONE}</div><h2>Part</h2><div class=b><p>{TWO}</div><h2>More</h2>{MENU}</div>",
        f"{ONE}\nPart\n{TWO}",
    ),
    "anchors that are never closed": (
        f"<a name=top><p>{ONE}<p><a href=/>a <a href=/>b</a> {TWO}",
        f"{ONE}\na b {TWO}",
    ),
    "a form around a page without a headline": (
        f"<form><div>{MENU}</div><div>{PARAGRAPHS}</div></form>",
        ARTICLE,
    ),
    "nothing but a form": (f"<nav>{MENU}</nav><form><p>{NOISE}</p></form>", ""),
    "a wrapper named after its sidebar": (
        f"<div class=sidebar-left><article>{PARAGRAPHS}</article><div class=sidebar>{NOISE}</div></div>",
        ARTICLE,
    ),
    "such a wrapper beside long comments": (
        f"<div class=sidebar-left><h1>Title</h1>{PARAGRAPHS}</div><div id=comments>{COMMENTS}</div>",
        TITLED_ARTICLE,
    ),
    "the article's own header": (
        f"<header><h1>Site</h1></header><div class=post><header><h1>Title</h1></header>{PARAGRAPHS}</div>",
        TITLED_ARTICLE,
    ),
    "a header named after the article": (
        f"<div><div class=entry-header><h1>Title</h1></div><div class=entry-content>{PARAGRAPHS}</div></div>",
        TITLED_ARTICLE,
    ),
    "references and inline tags": (
        "<P>a &amp;lt; <b>b<i>c</b>\n\t&#233;&nbsp;<a href='>'>d</a> 1 < 2<BR><p><b>open<p>end",
        "a &lt; bc é d 1 < 2\nopen\nend",
    ),
    "no article": (
        f"<nav>{MENU}</nav><div class=ad>{NOISE}</div><article></article><footer>{NOISE}</footer>",
        "",
    ),
    "very deep": ("<div>" * 20_000 + ONE, ONE),
    "a number that names no character": (f"<p>a&#{'9' * 5000};</p>", "a\ufffd"),
}
RULES = [
    ("block", "net", "/"),
    ("block", "net", "/"),
    ("allow", "Example.net", "/en/"),
    ("block", "a+b.org", None),
    ("block", None, "/*/ban"),
    ("block", "*casino*", ""),
    ("allow", "tie.org", "/"),
    ("block", "tie.org", "/"),
]
# Input URL, followed by the expected host, path, matching rule and action.
URL_CASES = [
    (
        "http://WWW.Example.NET/en/1?x=/de/#y",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("x://net/\n", "net", "/\n", "net/", "block"),
    ("http://example.net?to=/en/", "example.net", "", None, "allow"),
    ("http://net.Öl.com/a.net/?http://net/", "net.Öl.com", "/a.net/", None, "allow"),
    ("http://a+b.org", "a+b.org", "", "a+b.org", "block"),
    ("http://aab.org/", "aab.org", "/", None, "allow"),
    ("http://a+b.org.uk/", "a+b.org.uk", "/", None, "allow"),
    ("http://x.com/img/banner.gif", "x.com", "/img/banner.gif", "*/*/ban", "block"),
    ("http://mycasinos.com/", "mycasinos.com", "/", "*casino*", "block"),
    ("http://tie.org/", "tie.org", "/", "tie.org/", "block"),
    ("http://a.net/" + "b/" * 50_000, "a.net", "/" + "b/" * 50_000, "net/", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("name", PAGE_CASES)
def test_extracts_main_text(name):
    html, expected = PAGE_CASES[name]
    assert extract_main_text(html) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <b> </b> <h1> <svg> <![ <!-- < > & a. \n".split(
                " "
            )
        )
    )
)
def test_extraction_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extraction_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, PARAGRAPHS),
        (3, PARAGRAPHS * 3000),
        (4, "plain"),
        (4, "plain"),
    ]
    pages_df = make_df_with_collisions(spark, rows, "page_id long, html string")
    expected = [
        (1, ""),
        (2, ""),
        (None, ARTICLE),
        (3, "\n".join([ARTICLE] * 3000)),
        (4, "plain"),
        (4, "plain"),
    ]
    assert Counter(
        map(tuple, pages_df.select("page_id", main_text("html")).collect())
    ) == Counter(expected)
    assert pages_df.filter("page_id < 0").select(main_text("html")).collect() == []


def assert_url_rules_applied(spark):
    indexed_cases = [
        *enumerate(URL_CASES),
        (0, URL_CASES[0]),
        (0, URL_CASES[1]),
        (None, URL_CASES[2]),
    ]
    pages_df = make_df_with_collisions(
        spark,
        [(page_id, case[0]) for page_id, case in indexed_cases],
        "page_id long, url string",
    )
    result_df = classify_urls(pages_df, create_rule_table(spark, RULES))
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (page_id, *case[1:]) for page_id, case in indexed_cases
    )
    assert "Python" not in get_executed_plan(result_df)


def test_longest_matching_rule_takes_precedence(spark):
    assert_url_rules_applied(spark)


def test_url_rules_apply_when_too_large_to_broadcast(spark, nothing_fits):
    assert_url_rules_applied(spark)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [(token,) for token in "com com com shop shop de".split()], "token string"
    )
    rules_df = create_rule_table(
        spark,
        [
            ("block", "shop.com", "/de/"),
            ("block", "shop.com", "/de"),
            ("block", "*sho*", ""),
        ],
    )
    token_by_rule = {
        row.rule: row.token
        for row in build_rule_index(rules_df, tokens_df).table.collect()
    }
    assert token_by_rule == {"shop.com/de/": "de", "shop.com/de": "shop", "*sho*": ""}


def test_url_filter_handles_empty_inputs_and_rejects_invalid_rule(spark):
    pages_df = make_df_with_collisions(
        spark, [(1, "http://a.net/")], "page_id long, url string"
    )
    assert classify_urls(
        pages_df.filter("page_id < 0"), create_rule_table(spark, RULES)
    ).isEmpty()
    assert classify_urls(pages_df, create_rule_table(spark, []), "block").collect() == [
        (1, "a.net", "/", None, "block")
    ]
    with pytest.raises(PySparkException, match="A URL rule needs"):
        classify_urls(pages_df, create_rule_table(spark, [("maybe", "net", "/")]))
