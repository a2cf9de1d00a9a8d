from __future__ import annotations

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    make_df,
    sort_rows,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tillstream.llm import queries
from tillstream.llm.corpus import SCHEMAS, read_corpus
from tillstream.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    label_blocks,
)
from tillstream.llm.min_cut import solve_min_cut

TITLE = "A headline"
PARAGRAPHS = [
    f"{random_text(1, 60)}.",
    "Yes.",
    f"{random_text(2, 25)}.",
    random_text(3, 8),
]
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in random_text(4, 6).split()
)
ASIDE = f"{random_text(5, 30)}."
COMMENT = f"{random_text(6, 90)}."


def wrap_in_tag(tag, parts=PARAGRAPHS):
    return "".join(f"<{tag}>{part}</{tag.split()[0]}>\n" for part in parts)


STORY = f"<h1>{TITLE}</h1>{wrap_in_tag('p')}"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{ASIDE}</p></header><nav><ul>{LINKS}</ul></nav><main><article><header>
        <h1>{TITLE}</h1></header>{wrap_in_tag("p")}<footer>{ASIDE}</footer></article><section id="comments"><h2>Replies</h2>
        {wrap_in_tag("article", [f"<p>{COMMENT}</p>"] * 9)}</section></main><aside><p>{ASIDE}</p></aside>""",
    "named boxes": f"""<div class="cookie-bar"><p>{ASIDE}</p></div><div class="page has-sidebar"><div id="content">
        {STORY}<div class="shareBox">{ASIDE}</div></div><div class=sidebar><p>{COMMENT}</p></div></div>""",
    "unnamed boxes": f"""<div class=a1><ul>{LINKS}</ul></div><div class=b2>{ASIDE}</div><div class=c3>{STORY}</div>
        <div class=d4>{wrap_in_tag("div class=e5", [f"<a href=/u>me</a><p>{COMMENT}</p>"] * 4)}</div><div>© Site</div>""",
    "boxes for paragraphs": f"<div><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1>{wrap_in_tag('div')}</div><div>© Site</div>",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{"<br> <br>".join(PARAGRAPHS)}<td>{ASIDE}
        <tr><td colspan=3>Copyright Site</table>""",
    "advert and form inside": f"""<article><h1>{TITLE}</h1>{wrap_in_tag("p", PARAGRAPHS[:2])}<div class="ad-slot"><p>
        {COMMENT}</p></div>{wrap_in_tag("p", PARAGRAPHS[2:])}<ul>{LINKS}</ul><form><p>{ASIDE}</p></form></article>""",
    "form around the page": f"<form id=page><nav>{ASIDE}</nav><div>{STORY}</div><footer>{ASIDE}</footer></form>",
    "sections": f"""<div><h1>{TITLE}</h1><section>{wrap_in_tag("p", PARAGRAPHS[:2])}</section><section>
        {wrap_in_tag("p", PARAGRAPHS[2:])}</section></div><div><ul>{LINKS}</ul></div>""",
    "list, unclosed and cut off": f"<article><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}<ul><li>{'<li>'.join(PARAGRAPHS[1:])}<a",
    "no structure": f"<div><p>We use cookies.</p></div>{STORY}<div><h3>More</h3><p>{ASIDE}</p></div>",
    "headline before the article": f"<main><h1>{TITLE}</h1><article>{wrap_in_tag('p')}</article></main>",
    "comments known by their signatures": f"<main>{STORY}{wrap_in_tag('div class=k', [f'me said:<p>{COMMENT}'] * 2)}",
    "headline in a box of its own": f"""<div><div><h1>Site</h1><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1></div>
        <div>{wrap_in_tag("p")}</div><div><p>{ASIDE}</p></div></div>""",
    "comments known by their heading": f"<div>{STORY}<div><h3>2 Comments</h3>{wrap_in_tag('p', [COMMENT] * 2)}</div></div>",
    "misleading names": f"""<div class=content-sidebar-wrap><article class="post comments-open">{STORY}</article></div>
        <footer>{wrap_in_tag("p", [COMMENT] * 3)}</footer>""",
    "much text beside the article": f"<article>{STORY}</article><div>{wrap_in_tag('p', [COMMENT] * 99)}</div>",
    "form around a page without h1": f"""<form><ul>{LINKS}</ul><div class=content><h2>{TITLE}</h2>{wrap_in_tag("p")}</div>
        <div class=footer>{ASIDE}</div></form>""",
    "frame named after its sidebar": f"""<div class="layout sidebar-right"><article><h2>{TITLE}</h2>{wrap_in_tag("p")}
        </article><aside><p>{ASIDE}</p></aside></div>""",
    "long comments as articles": f"""<main><article>{STORY}</article><section>
        {wrap_in_tag("article", [f"<p>{COMMENT * 12}</p>"] * 2)}</section></main>""",
    "comments without a box": f"<div>{STORY}<h3>2 Comments</h3>{wrap_in_tag('p', [COMMENT] * 2)}</div>",
}


@pytest.fixture(scope="module")
def classifiers(spark, corpus_dir):
    return BlockClassifier(), fit_block_classifier(
        read_corpus(spark, corpus_dir, "pages")
    )


def extract_content_blocks(page, classifier=BlockClassifier()):
    return [text for text, is_content in label_blocks(page, classifier) if is_content]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(gains, edges):
    def score_labels(labels):
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_weight, -sum(labels)

    assert tuple(solve_min_cut(gains, edges)) == max(
        product((False, True), repeat=7), key=score_labels
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(classifiers, layout):
    assert classifiers[0] != classifiers[1]
    page = f"<html><head><title>T</title></head><body>{LAYOUTS[layout]}"
    for classifier in classifiers:
        assert extract_content_blocks(page, classifier) == [TITLE, *PARAGRAPHS]


@pytest.mark.parametrize("paragraph", ["{}", "<p>{}</p>"])
def test_extracts_paragraphs_from_plain_divs_without_headline(paragraph):
    divs = wrap_in_tag("div", [paragraph.format(text) for text in PARAGRAPHS])
    assert (
        extract_content_blocks(
            f"<div><ul>{LINKS}</ul></div><div>{divs}</div><div>{ASIDE}</div>"
        )
        == PARAGRAPHS
    )


def test_boilerplate_only_page_has_no_content():
    sidebar = (
        f"<div class=sidebar><article><h2>More</h2><p>{COMMENT}</p></article></div>"
    )
    assert (
        extract_content_blocks(
            f"<nav><ul>{LINKS}</ul></nav>{sidebar}<form><p>{ASIDE}</p></form>"
        )
        == []
    )


def test_heading_slug_ids_are_not_boilerplate_markers():
    sections = f"""<h2 id=related-work>Related work</h2><section id=side-effects><h2>Side effects</h2><p>{ASIDE}</p>
        </section><section id=related-posts><h2>Related posts</h2><p>{COMMENT}</p></section>"""
    assert extract_content_blocks(f"<article>{STORY}{sections}</article>") == [
        TITLE,
        *PARAGRAPHS,
        "Related work",
        "Side effects",
        ASIDE,
    ]


def test_removes_inline_ads():
    page = "<article><p>One <span class=inline-ad>buy now</span> <span class=lead>two</span>.</p></article>"
    assert extract_content_blocks(page) == ["One two."]


def test_keeps_link_between_content_blocks_but_drops_isolated_link():
    link = "<div><a href=/x>the report</a></div>"
    assert "the report" in extract_content_blocks(
        f"<article><div>{ASIDE}</div>{link}<div>{COMMENT}</div></article>"
    )
    assert "the report" not in extract_content_blocks(
        f"<article><p>{ASIDE}</p><section>{link}</section></article>"
    )


def test_strips_markup_and_decodes_entities_once():
    page = """<ARTICLE><p title="a > b">x &amp;lt; y&nbsp;&#233;\n\t<b>bo</b>ld<br>1 < 2<!-- <p>no</p> --></p>
        <script>let t = "</p><p>no";</script><style>p {}</style><p hidden>no</p><p style="display: none">no</p>
        <p>end<button>no</button></p></ARTICLE>"""
    assert extract_content_blocks(page) == ["x &lt; y é bold 1 < 2", "end"]


@pytest.mark.parametrize(
    "filler",
    [
        "<div>",
        "<b>x<p>",
        "<",
        "<a b='",
        "</i>",
        "&#" + "9" * 50,
        "<p a=b c",
        "<ul><li>x",
    ],
)
def test_parses_pathological_markup_in_linear_time(filler):
    assert extract_content_blocks(f"<article>{STORY}</article>" + filler * 30_000) == [
        TITLE,
        *PARAGRAPHS,
    ]


def test_page_texts_query_returns_article_text(spark, corpus_dir):
    def extract_article(page):
        parts = re.split(
            r"<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_rows(corpus_dir, "pages")
    ]
    actual = queries.page_texts(spark, str(corpus_dir)).collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(
        (*page, len(page[2])) for page in pages
    )


def test_handles_edge_cases_and_empty_input(spark):
    paragraphs = [f"{random_text(seed, 10)}." for seed in range(5000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "u", "<p>Hi.</p>"),
        (None, "u", "<p>Hi.</p>"),
        (3, "u", "<br><img>"),
    ]
    pages = with_conflicting_columns(
        make_df(
            spark, [*rows, (4, "u", wrap_in_tag("p", paragraphs))], SCHEMAS["pages"]
        )
    )
    extracted_df = extract_main_text(
        pages.withColumn("text", F.lit("old")), fit_block_classifier(pages)
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "Hi."),
        (None, "Hi."),
        (3, ""),
        (4, "\n".join(paragraphs)),
    ]
    assert sort_rows(extracted_df.select("page_id", "text").collect()) == sort_rows(
        expected
    )
    assert extracted_df.columns == [
        *pages.drop("html").columns,
        "text",
        "n_blocks",
        "n_kept",
    ]
    assert (
        extract_main_text(
            pages.select("html").limit(0), fit_block_classifier(pages.limit(0))
        ).collect()
        == []
    )
