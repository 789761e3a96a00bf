"""All pages here are made up for the tests."""

import html
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymark.llm import html_text
from daymark.llm.documents import read_corpus
from daymark.llm.html_lines import read_lines
from daymark.llm.html_text import extract_main_text, main_text
from daymark.llm.queries import page_texts
from tests.llm.corpora import random_text, make_corpus_df, with_clashing_columns
from tests.support import collect_multiset

BLOCKS = [
    "A headline",
    random_text(1, 60),
    "Short.",
    random_text(2, 80),
    random_text(3, 40),
    "The end.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(8)
    )
    + "</ul>"
)
READER_COMMENTS = "".join(
    f"<div><div><b>Reader</b> <i>says</i></div><p>{random_text(seed, 50)}</p></div>"
    for seed in range(4, 9)
)
SENTENCE = random_text(9, 12)
PARAGRAPHS = "".join(f"<p>{random_text(seed, 30)}</p>" for seed in range(11, 14))
TEASERS = "".join(
    f'<article><h2><a href="/{seed}">More</a></h2><p>{random_text(seed, 25)}</article>'
    for seed in (20, 21)
)
ADVERTISEMENT = "<div><img src=a><span><b>Buy</b> <i>two</i></span> <span>get <em>one</em> <u>free</u></span></div>"
H2_ARTICLE = ARTICLE.replace("h1", "h2")


def insert_into_article(markup: str) -> str:
    return ARTICLE.replace("<p>Short", f"{markup}<p>Short")


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE}<aside>{SENTENCE}</aside>
        <footer>{SENTENCE}</footer></article><section id="comments"><article>{READER_COMMENTS}</article></section></main>""",
    "class names": f"""<div class="cookieBanner">{SENTENCE}</div><div class="wrap has-sidebar"><div class="post">
        {ARTICLE}<div class="ad-slot">{SENTENCE}</div></div><div class="sidebar"><p>{random_text(10, 400)}</p></div></div>""",
    "meaningless names": f"""<div class="a">{LINKS}</div><div class="b">{SENTENCE}</div><div class="c">{ARTICLE}</div>
        <div class="d">{READER_COMMENTS}</div><div class="e">{SENTENCE}</div>""",
    "table": f"<table><tr><td class=l>{LINKS}<td>{ARTICLE}<tr><td colspan=2>{SENTENCE}</table>",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE}</div><button>Send</button></form>",
    "links in the article": f"<article>{ARTICLE}{LINKS}<form><p>{SENTENCE}</p></form></article>",
    "header in the article": f"<article>{ARTICLE}</article>".replace(
        "<h1>", "<header><p>By Nobody</p><h1>"
    ).replace("</h1>", "</h1></header>"),
    "divs as paragraphs": f"{LINKS}<div>{ARTICLE.replace('p>', 'div>')}</div>{LINKS}",
    "loose in the body": f"<div>{LINKS}</div><div>{SENTENCE}</div>{ARTICLE}<div>{SENTENCE}</div>",
    "headline apart": f"{LINKS}<div class=a>{ARTICLE.replace('</h1>', '</h1></div><div class=b>')}</div>{READER_COMMENTS}",
    "sections": f"{LINKS}<main>{ARTICLE.replace('<p>Short', '<section><p>Short')}</section></main>",
    "comments inside main": f"{LINKS}<main><div class=a>{ARTICLE}</div><div class=b>{READER_COMMENTS}</div></main>",
    "unclosed paragraphs": f"{LINKS}<div>{ARTICLE.replace('</p>', '').replace('<p>', '<p><b>')}</div><footer>Bye",
    "teasers beside": f"{LINKS}<div class=a>{ARTICLE}</div><div class=b>{TEASERS}</div>",
    "teasers after": f"{LINKS}<main><article>{ARTICLE}</article>{TEASERS}</main>",
    "comments as inner articles": f"<article>{ARTICLE}<div><article>{PARAGRAPHS * 4}</article></div></article>",
    "comments under a heading": f"{LINKS}<div class=a>{ARTICLE}<div class=b><h3>5 comments</h3>{READER_COMMENTS}</div></div>",
    "comments that dwarf it": f"<div class=a>{ARTICLE}</div><div class=b><h3>Comments</h3>{PARAGRAPHS * 30}</div>",
    "comments with a label": f"<div>{ARTICLE}<section aria-label='Reader comments'>{READER_COMMENTS}</section></div>",
    "nameless divs": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{LINKS}</div><div>{PARAGRAPHS}</div>",
    "only ids": f"<div><div id=a>{LINKS}</div><div id=b>{ARTICLE}</div><div id=c>{PARAGRAPHS}</div></div>",
    "labelled advert": f"<div>{insert_into_article(f'<div><small>Advertisement</small><p>{SENTENCE}</div>')}</div>",
    "inline advert": f"<article>{insert_into_article(f'<ins class=advert>{SENTENCE}</ins>')}</article>",
    "buttons between paragraphs": f"<article>{insert_into_article('<div><a href=a>Mail</a> <a href=b>Print</a></div>')}",
    "menu as a paragraph": f"<div><p><a href=a>Home</a> | <a href=b>About</a> | <a href=c>Shop</a></p>{ARTICLE}</div>",
    "form without a headline": f"<form><nav>{LINKS}</nav><div>{H2_ARTICLE}</div></form>",
    "states in class names": f"<div class=sidebar-layout><article class='post comments-open'>{H2_ARTICLE}</article>",
    "breaks as paragraphs": f"{LINKS}<div>{'<br><br>'.join(BLOCKS)}</div><div>{SENTENCE}</div>",
    "site name as headline": f"<div class=a><h1>Site</h1>{LINKS}</div><div class=b>{H2_ARTICLE}</div>",
    "linked site name": f"<div class=a><h1><a href=/>Site</a></h1></div><div class=b>{H2_ARTICLE}</div>",
    "hidden notices": f"<article>{ARTICLE}<p aria-hidden=true>{SENTENCE}</p><p style='visibility: hidden'>{SENTENCE}",
    "numbered parts": f"<div class=part1>{insert_into_article(f'</div><div class=ad>{SENTENCE}</div><div class=part2>')}</div>",
    "wrapper named like a sidebar": f"{LINKS}<div class=content-sidebar-wrap><article>{H2_ARTICLE}</article></div>",
    "one form": f"<form>{H2_ARTICLE}</form>",
    "body named like furniture": LINKS
    + ARTICLE.replace("</h1>", '</h1><div class="article-body social-embeds">'),
    "topics as section ids": f"<article>{insert_into_article('<section id=cookies>')}</section></article>".replace(
        "<p>The end", "</section><section id=related-work><p>The end"
    ),
    "lead in the header": f"<article><header>{insert_into_article('</header>')}</article>",
    "late inner article": f"<article>{ARTICLE.replace('<p>The end', '<article><p>The end')}</article></article>",
    "paragraph in a box": f"{LINKS}<div>{ARTICLE.replace(f'<p>{BLOCKS[4]}</p>', f'<div><p>{BLOCKS[4]}</p></div>')}",
    "comments in another language": f"{LINKS}<div class=a>{ARTICLE}<div class=b><h3>Kommentare</h3>{READER_COMMENTS}</div>",
    "a hundred unlabelled comments": f"{LINKS * 9}<article>{ARTICLE}<h3>Kommentare</h3>{READER_COMMENTS * 20}</article>",
    "advert full of tags": f"<article>{insert_into_article(ADVERTISEMENT)}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<head><title>T</title><style>p{}</style><script>var a="<p>no</p>"</script></head>'
    assert main_text(
        f"<!DOCTYPE html><html>{head}<body><!-- no -->{LAYOUTS[layout]}"
    ) == " ".join(BLOCKS)


@pytest.mark.parametrize(
    ("step", "skipped", "layout"),
    [
        ("smoothed", lambda ratios, lines: ratios, "comments in another language"),
        (
            "two_means_threshold",
            lambda values: values[values > 0].min(),
            "advert full of tags",
        ),
    ],
)
def test_boilerplate_remains_without_smoothing_or_clustering(
    monkeypatch, step, skipped, layout
):
    monkeypatch.setattr(html_text, step, skipped)
    assert len(main_text(LAYOUTS[layout])) > len(" ".join(BLOCKS))


def test_smoothing_matches_weighted_sum_over_lines_in_ancestor_containers():
    def self_and_ancestors(element) -> list:
        return [element, *self_and_ancestors(element.parent)] if element else []

    lines = read_lines("".join(LAYOUTS.values()))
    ratios = [len(line.text) / line.tags for line in lines]
    kernel = {d: math.exp(-d * d / 2) for d in range(-3, 4)}
    expected = []
    for i, line in enumerate(lines):
        window = (j for j in range(len(lines)) if abs(j - i) <= 3)
        contributing = [
            j
            for j in window
            if lines[j].element.box in self_and_ancestors(line.element)
        ]
        mean = sum(kernel[j - i] * math.log1p(ratios[j]) for j in contributing) / sum(
            kernel.values()
        )
        expected.append(min(math.expm1(mean), 4 * ratios[i]))
    assert html_text.smoothed(np.array(ratios), lines) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&eacute;</p>", "a &amp; <b> éé"),
        (
            "<p> un<b>bro</b>ken,\n\t<a href=x>linked</a><br>on </p><p>next</p>",
            "unbroken, linked on next",
        ),
        (
            "<p>seen<span hidden> not</span><span style='display: none'> not</span></p>",
            "seen",
        ),
        ("<p>before<![odd[ x ]]> after</p>", "before after"),
        (
            f"<div class=a>{SENTENCE}</div>{LINKS}<div class=b><p>{BLOCKS[1]}</p></div>",
            BLOCKS[1],
        ),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS}</nav><footer>{SENTENCE}</footer>", ""),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
    ],
    ids=[
        "references",
        "inline",
        "hidden",
        "marked section",
        "one paragraph",
        "plain",
        "only furniture",
        "deep",
    ],
)
def test_decodes_entities_and_normalises_whitespace(page, text):
    assert main_text(page) == text


def test_preserves_links_and_labels_in_article_content():
    table = "<table><tr><th>Comments<th>Place<tr><td>none were received<td><a href=x>Pune</a></table>"
    source_list = f"<ul><li><a href=x>A source</a><li>{SENTENCE}</ul><p><a href=x>Its author replies.</a>"
    extra_text = f"Comments Place none were received Pune A source {SENTENCE} Its author replies."
    assert main_text(
        f"{LINKS}<div>{ARTICLE}{table}{source_list}</div>{LINKS}"
    ) == " ".join([*BLOCKS, extra_text])


def test_extracts_blocks_inside_inline_element_opened_mid_line():
    assert "inner" in main_text("<a href=x>link</a><span><p>inner</p></span>")


def test_large_article_is_extracted_in_full():
    blocks = [random_text(seed, seed % 40 + 1) for seed in range(5000)]
    assert main_text(f"{LINKS}<div><p>{'<p>'.join(blocks)}</div>") == " ".join(blocks)


FRAGMENTS = [
    *"<p> </p> <div> </div> <li> <td> <a> </a> <nav> <svg> </svg> <h1> <article> <header> <![ <!-- < > &# x".split(),
    *(
        "<p hidden>",
        "<span role=menu>",
        "<b class=ad>",
        "<a href=x>",
        "<br>",
        "<h2>",
        "Comments",
        "&#" + "9" * 5000,
    ),
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)))
def test_whitespace_is_normalised_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_sample_pages_with_or_without_article_tag(spark, sample_dir):
    for page in (
        page_texts(spark, sample_dir)
        .join(read_corpus(spark, sample_dir, "pages"), "page_id")
        .collect()
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert page.text == main_text(
            re.sub("</?article>", "", page.html)
        ) and page.n_chars == len(page.text)


def test_handles_nulls_duplicate_pages_and_extra_columns(spark):
    pages = with_clashing_columns(
        make_corpus_df(
            spark, "pages", [(None, None, None), (1, "u", "<p>a"), (1, "u", "<p>a")]
        )
    )
    extracted = extract_main_text(pages.withColumn("text", pages["url"])).select(
        "page_id", "text", "size"
    )
    assert collect_multiset(extracted) == {(None, "", "extra"): 1, (1, "a", "extra"): 2}
