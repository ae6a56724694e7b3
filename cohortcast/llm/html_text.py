"""Extract the main text of web pages by classifying their text blocks with a decision tree.

Features include the word count and link density of a block and its two neighbours (Kohlschütter, Fankhauser and Nejdl,
2010). Half of the training pages have no descriptive markup, so these shallow features must work on their own. They
cannot always distinguish a long ad or a user comment from article text, so the tree also uses markup features.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import annotate, lengths_to_offsets, sanitise_text
from cohortcast.llm.decision_tree import Tree, classify, fit_decision_tree
from cohortcast.llm.html_blocks import Block, Context, extract_text_blocks
from cohortcast.llm.html_examples import generate_labelled_pages

_CONTEXTS = (Context.HEADER, Context.HEADING, Context.PARAGRAPH)
FEATURES = (
    *(
        f"{position} {metric}"
        for position in ("own", "previous", "next")
        for metric in ("words", "link density")
    ),
    *(f"in {context.name.lower()}" for context in _CONTEXTS),
    # 1 inside the page's marked-up main content, -1 outside it or in boilerplate, and 0 if no content is marked up.
    "placement",
    "page has paragraphs",
    "below the heading of the comments",
)
# Characters per word, used to estimate word counts for writing systems without spaces.
_MAX_WORD_LENGTH = 12
# Matches comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\d\W]*(?:(?:reader )?comments|responses|replies|leave a \w+|kommentare|commentaires|comentarios)[\d\W]*",
    re.I,
)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add ``text``, the space-joined main content blocks of ``html`` in document order, and its length ``n_chars``.

    Pages that are null, empty or have no main content get an empty string. Long, deeply nested and malformed pages are
    parsed in full. Identical blocks are classified separately, each in its own context. Rows are processed
    independently, so duplicates get identical results and empty input gives empty output. Existing ``text`` and
    ``n_chars`` columns are overwritten.
    """
    tree = default_tree() if tree is None else tree

    def extract_batch(html: pa.Array) -> list:
        texts = extract_main_text_batch(html.to_pylist(), tree)
        return [texts, list(map(len, texts))]

    return annotate(pages, "text string, n_chars bigint", extract_batch, source="html")


def fit_tree(
    examples: DataFrame, max_pages: int = 2_000, max_depth: int = 10, min_leaf: int = 10
) -> Tree:
    """Train a block classifier on up to ``max_pages`` rows of ``html`` and expected main ``text``, sampled by hash.

    A block is labelled as main content if its words appear consecutively in the page's ``text``. If the examples
    contain no blocks, the tree classifies everything as main content.
    """
    pages = examples.select(sanitise_text("html"), sanitise_text()).orderBy(
        F.xxhash64("html"), "text"
    )
    return _fit(pages.take(max_pages), max_depth, min_leaf)


@cache
def default_tree() -> Tree:
    """Return the default classifier, trained on the built-in synthetic pages."""
    return _fit(generate_labelled_pages(), max_depth=10, min_leaf=10)


def extract_main_text_batch(pages: Sequence[str], tree: Tree) -> list[str]:
    """Return the main text of each page, classifying the blocks of all pages in a single batch."""
    blocks = [extract_text_blocks(html) for html in pages]
    predictions = np.split(
        classify(tree, _features(blocks)),
        lengths_to_offsets(list(map(len, blocks)))[1:-1],
    )
    return [
        " ".join(block.text for block in compress(page, is_main))
        for page, is_main in zip(blocks, predictions)
    ]


def _fit(examples: Sequence[tuple[str, str]], max_depth: int, min_leaf: int) -> Tree:
    blocks = [extract_text_blocks(html) for html, _ in examples]
    texts = [f" {' '.join(text.split())} " for _, text in examples]
    labels = [
        f" {block.text} " in text for page, text in zip(blocks, texts) for block in page
    ]
    return fit_decision_tree(
        _features(blocks), np.array(labels, bool), max_depth, min_leaf
    )


def _features(pages: Iterable[Sequence[Block]]) -> np.ndarray:
    """Build a matrix with one row of ``FEATURES`` per block. Each page is padded with an empty block at both ends."""
    rows = []
    for blocks in pages:
        stats = (
            (max(text.count(" ") + 1, len(text) // _MAX_WORD_LENGTH), density)
            for text, density, _ in blocks
        )
        padded_stats = [(0, 0.0), *stats, (0, 0.0)]
        blocks = _classify_form_blocks(blocks)
        main_context = _find_main_content_context(blocks)
        comments_start = _find_comments_start(blocks)
        has_paragraphs = any(Context.PARAGRAPH in block.context for block in blocks)
        for i, block in enumerate(blocks):
            previous, current, following = padded_stats[i : i + 3]
            is_boilerplate = (
                Context.FURNITURE in block.context or main_context not in block.context
            )
            markup = *(context in block.context for context in _CONTEXTS), (
                -1 if is_boilerplate else bool(main_context)
            )
            rows.append(
                (
                    *current,
                    *previous,
                    *following,
                    *markup,
                    has_paragraphs,
                    i >= comments_start,
                )
            )
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _classify_form_blocks(blocks: Sequence[Block]) -> Sequence[Block]:
    """Flag blocks inside forms as boilerplate.

    Some sites wrap the whole page in a form, so this is skipped if forms hold most of the text and no content is
    marked up outside them.
    """
    n_form_chars = sum(
        len(block.text) for block in blocks if Context.FORM in block.context
    )
    if not n_form_chars:
        return blocks
    has_other_content = any(
        block.context & (Context.CONTENT | Context.FORM) == Context.CONTENT
        for block in blocks
    )
    if (
        2 * n_form_chars > sum(len(block.text) for block in blocks)
        and not has_other_content
    ):
        return blocks
    return [
        (
            block._replace(context=block.context | Context.FURNITURE)
            if Context.FORM in block.context
            else block
        )
        for block in blocks
    ]


def _find_comments_start(blocks: Sequence[Block]) -> int:
    """Return the index of the last comment section heading, or ``len(blocks)`` if there is none.

    Over a quarter of the non-link text must precede it, since a match near the top is just a comment count.
    """
    unlinked = (
        (i, block.text) for i, block in enumerate(blocks) if not block.link_density
    )
    headings = [i for i, text in unlinked if _COMMENTS_HEADING_PATTERN.fullmatch(text)]
    lengths = (
        [len(block.text) * (1 - block.link_density) for block in blocks]
        if headings
        else []
    )
    return (
        headings[-1]
        if headings and 4 * sum(lengths[: headings[-1]]) > sum(lengths)
        else len(blocks)
    )


def _find_main_content_context(blocks: Sequence[Block]) -> Context:
    """Return the flag that marks the page's main content, or an empty context if there is none.

    Articles that together hold less than a quarter of the content are treated as teasers.
    """
    content = [
        block
        for block in blocks
        if block.context & (Context.CONTENT | Context.FURNITURE) == Context.CONTENT
    ]
    if not content:
        return Context(0)
    n_article_chars = sum(
        len(block.text) for block in content if Context.ARTICLE in block.context
    )
    return (
        Context.ARTICLE
        if 4 * n_article_chars >= sum(len(block.text) for block in content)
        else Context.CONTENT
    )
