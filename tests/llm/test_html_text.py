"""Test main-text extraction from HTML. All pages are synthetic, including the deliberately malformed ones."""

import html
import re

import numpy as np
import pytest

from cohortcast.llm import queries
from cohortcast.llm.corpus import read_table
from cohortcast.llm.decision_tree import Split, classify, fit_decision_tree
from cohortcast.llm.html_examples import (
    MARKUP_STYLES,
    flattened,
    generate_labelled_pages,
)
from cohortcast.llm.html_text import (
    FEATURES,
    default_tree,
    extract_main_text,
    fit_tree,
    extract_main_text_batch,
)
from cohortcast.storage import create_small_df
from tests.llm.documents import LONG_TEXT, prose

STORY, CHATTER = prose(1, 70), prose(2, 45)
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><p>a&amp;b &#233;\n\t c<b>d</b><br>e<p>&lt;p&gt; &am",
            "a&b é cd e <p> &am",
        ),
        (
            '<title>t</title><main><script>x="</p>"</script><style>p{}</style><!-- c --><p>a<i hidden>b</i></main>',
            "a",
        ),
        (
            f"<header><h1>Site</h1>{MENU_HTML}</header><article><h1>Title</h1><p>Short.</article><footer><p>{CHATTER}",
            "Title Short.",
        ),
        (
            f"<article><header><h1>Title</h1></header><p>{STORY}<div class='ad-slot'>{CHATTER}</div><p>End.</article>",
            f"Title {STORY} End.",
        ),
        (
            f"<article><p>{STORY}</article><section id=comments><article><p>{CHATTER}</article></section>",
            STORY,
        ),
        (
            f"<p id=cookieBanner>{CHATTER}<div class='entry has-sidebar'><p>{STORY}</div><aside><p>{CHATTER}",
            STORY,
        ),
        (
            f"<form><nav>{MENU_HTML}</nav><main><p>{STORY}<button>Share</button></p></main></form>",
            STORY,
        ),
        (
            f"<div>{MENU_HTML}</div><div><p>{STORY}</p><p>{CHATTER}</p></div><div><a href=/c>Imprint</a></div>",
            f"{STORY} {CHATTER}",
        ),
        (
            f"<article><p>{STORY}<ul><li>one<li>two</ul><table><tr><td>x<td>y</table>{MENU_HTML}</article>",
            f"{STORY} one two x y",
        ),
        ("<div>" * 20_000 + "</span>" * 20_000 + f"<p>{STORY}<![x <a <", STORY),
        (
            f"<div class=sidebar-left><article><h1>Title</h1><p>End.</article><div>{CHATTER}</div></div>",
            "Title End.",
        ),
        (
            f"<article><h1><a href=/>Title</a></h1><p>{STORY}<p><a href=/s>A source</a>",
            f"Title {STORY} A source",
        ),
        (
            "<main><p>End.</main><aside><article><h3><a href=/>More</a></h3></article><p>See <a href=/>this</a>",
            "End.",
        ),
        (MENU_HTML, ""),
        (f"<main><p>1 < 2 &#{'0' * 9_000}65;<svg/>" + "<a " * 100_000, "1 < 2 A"),
        (
            f'{MENU_HTML}<article class="post comments-open"><h1>Title</h1><p>{STORY}</article>',
            f"Title {STORY}",
        ),
        (
            f'{MENU_HTML}<div class="entry-content share-enabled"><p>{STORY}</div>',
            STORY,
        ),
        (
            f"<form>{MENU_HTML}<div><h1>Title</h1><p>{STORY}</div><footer>All ours</footer></form>",
            f"Title {STORY}",
        ),
        (
            f"<h1>Site</h1><div class=content-sidebar-wrap><article><p>{STORY}</article><aside>{CHATTER}",
            STORY,
        ),
        (
            f"<article><section id=related-work><p>{STORY}</section><section id=binary-search><p>{CHATTER}</section>",
            f"{STORY} {CHATTER}",
        ),
        (
            f'<article><p>{STORY}<ins class="ad">{CHATTER}</ins> <ins>End.</ins></article>',
            f"{STORY} End.",
        ),
        (
            f"{MENU_HTML}<div><p>{STORY}</p></div><div>2 comments</div><div>{CHATTER}</div><div>Me too.</div>",
            STORY,
        ),
        (f"<article><p>{STORY}</article><div>{CHATTER}</div><div>Me too.</div>", STORY),
    ],
    ids=range(23),
)
def test_extracts_only_article_text(page, text):
    assert extract_main_text_batch([page], default_tree()) == [text]


@pytest.mark.parametrize("style", MARKUP_STYLES)
def test_generalizes_to_held_out_pages_of_each_style(style):
    pages = generate_labelled_pages(150, seed=1)[
        MARKUP_STYLES.index(style) :: len(MARKUP_STYLES)
    ]
    extracted = extract_main_text_batch([page for page, _ in pages], default_tree())
    actual_words, expected_words = (
        {
            (page_index, word)
            for page_index, text in enumerate(texts)
            for word in text.split()
        }
        for texts in (extracted, [text for _, text in pages])
    )
    assert len(actual_words & expected_words) / len(actual_words | expected_words) > {
        "bare": 0.9,
        "flat": 0.8,
    }.get(style, 0.99)


def test_query_returns_article_text_for_every_page(spark, sample_dir):
    joined_df = queries.page_texts(spark, sample_dir).join(
        read_table(spark, sample_dir, "pages"), ["page_id", "url"], "right"
    )
    for row in joined_df.collect():
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert (row.text, row.n_chars) == (
            " ".join(html.unescape(article).split()),
            len(row.text),
        )


def test_count_and_link_density_features_find_article_without_semantic_markup(
    spark, sample_dir
):
    pages = [row.html for row in read_table(spark, sample_dir, "pages").collect()]
    extracted = extract_main_text_batch(list(map(flattened, pages)), default_tree())
    articles = extract_main_text_batch(pages, default_tree())
    assert (
        np.mean([actual == expected for actual, expected in zip(extracted, articles)])
        > 0.9
    )
    assert FEATURES[default_tree().feature] == "own link density"


def test_handles_edge_case_pages(spark):
    text_by_page = {
        None: "",
        "": "",
        "<p>😀<p>😀": "😀 😀",
        f"<nav>{MENU_HTML}</nav><p>{LONG_TEXT}": LONG_TEXT,
    }
    pages_df = create_small_df(
        spark,
        [(None, page, "extra", "extra") for page in text_by_page] * 2,
        "url string, html string, text string, row string",
    )
    actual = extract_main_text(pages_df).collect()
    expected = [(text, len(text), "extra") for text in text_by_page.values()] * 2
    assert [(row.text, row.n_chars, row.row) for row in actual] == expected
    assert extract_main_text(pages_df.filter("false")).collect() == []


def test_fit_tree_learns_from_labelled_pages(spark):
    training_df = create_small_df(
        spark,
        [(f"<p>{STORY}<p>keep me", "keep me"), (None, None)],
        "html string, text string",
    )
    assert extract_main_text_batch(
        [f"<p>{CHATTER} {STORY}<p>short"], fit_tree(training_df, min_leaf=1)
    ) == ["short"]
    assert fit_tree(training_df.filter("false")) is True


def test_tree_minimizes_impurity_and_breaks_ties_by_first_feature():
    features = np.array([[0, 1, 1], [1, 2, 2], [0, 3, 3], [1, 4, 4], [0, 5, 5]], float)
    labels = np.array([False, False, True, True, True])
    tree = fit_decision_tree(features, labels, max_depth=3, min_leaf=1)
    assert (
        tree == Split(1, 2.5, False, True)
        and (classify(tree, features) == labels).all()
    )
