"""Parse HTML into a flat list of text blocks, each tagged with context flags from its ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntFlag, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Context(IntFlag):
    """Flags describing ancestor elements. ``FURNITURE`` marks boilerplate such as navigation, sidebars and footers."""

    CONTENT = auto()
    ARTICLE = auto()
    FURNITURE = auto()
    FORM = auto()
    HEADER = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    LINK = auto()
    UNSEEN = auto()


BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTEXT_TAGS = {
    Context.CONTENT: "main",
    Context.CONTENT | Context.ARTICLE: "article",
    Context.FURNITURE: "aside dialog footer menu nav",
    Context.FORM: "form",
    Context.HEADER: "header",
    Context.HEADING: "h1 h2 h3 h4 h5 h6",
    Context.PARAGRAPH: "blockquote p pre",
    Context.UNSEEN: "audio button canvas iframe noscript object script select style svg template textarea title video",
}
# Keywords matched against a block element's class, id or role. The first matching context takes precedence.
CONTEXT_KEYWORDS = {
    Context.FURNITURE: """
        ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
        contentinfo cookie cookies copyright disqus foot footer gdpr login menu modal nav navbar navigation newsletter
        notice pager pagination popup promo recommended related replies reply respond search share sharing side sidebar
        signup social sponsor sponsored subscribe toolbar widget""",
    Context.HEADER: "head header masthead topbar",
    Context.CONTENT: "article articlebody content entry main post story",
}
# Words that can appear alongside a keyword in the same name without affecting the inferred context.
NEUTRAL_WORDS = """
    area articles bar block body bottom box buttons container form global inner item left links list outer page panel
    posts primary right secondary section site slot text top unit wrap wrapper"""

_KNOWN_WORDS = frozenset(" ".join([*CONTEXT_KEYWORDS.values(), NEUTRAL_WORDS]).split())
_CONTEXT_BY_TAG = {
    tag: context for context, tags in CONTEXT_TAGS.items() for tag in tags.split()
}
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    tag: group
    for group in (("a",), ("li",), ("dd", "dt"), ("td", "th"))
    for tag in group
}

# Tokenize markup as browsers do. Unterminated constructs consume the rest of the page, so input is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Truncate long numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block. ``link_density`` is the fraction of its non-whitespace characters that are inside links."""

    text: str
    link_density: float
    context: Context


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order.

    Character references are decoded and whitespace is collapsed. Any string is accepted, including malformed HTML.
    """
    parser, position = _BlockParser(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["closing"]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not match["attributes"].endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            parser.open(tag, match["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    context: Context


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element("", Context(0))]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_linked = 0
        self._has_title = False
        self._context = Context(0)

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.close("p")
        if self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self._open[-1].tag)
        if tag == "br":
            self.add_text(" ")
        if tag not in VOID_TAGS and not (
            attributes.endswith("/") and _CONTEXT_BY_TAG.get(tag) == Context.UNSEEN
        ):
            parent_context = self._open[-1].context
            # <main> inherits only visibility, so a wrapping form or "layout-sidebar" does not make it boilerplate.
            inherited = (
                parent_context & Context.UNSEEN if tag == "main" else parent_context
            )
            self._open.append(
                _Element(tag, inherited | _infer_element_context(tag, attributes))
            )
            self._n_open[tag] += 1
        if tag == "h1" and not self._has_title:
            self._has_title = True
            if self._n_open["article"]:
                self._free_article()

    def _free_article(self) -> None:
        """Clear the inherited ``FURNITURE`` flag from the article that contains the page's first ``h1``."""
        start = [element.tag for element in self._open].index("article")
        if Context.FURNITURE in self._open[start - 1].context:
            self._open[start:] = [
                _Element(tag, context & ~Context.FURNITURE)
                for tag, context in self._open[start:]
            ]

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        # An inline end tag must not close a block element that is still open inside it.
        if self._n_open[tag] and (
            tag in BLOCK_TAGS
            or tag in _CONTEXT_BY_TAG
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open.pop().tag
                self._n_open[closed_tag] -= 1

    def add_text(self, data: str) -> None:
        context = self._open[-1].context
        if data and Context.UNSEEN not in context:
            data = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", data))
            self._parts.append(data)
            self._context = context
            if Context.LINK in context:
                self._n_linked += len("".join(data.split()))

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            self.blocks.append(
                Block(
                    " ".join(words),
                    self._n_linked / sum(map(len, words)),
                    self._context,
                )
            )
        self._parts, self._n_linked = [], 0


def _infer_element_context(tag: str, raw_attributes: str) -> Context:
    context = _CONTEXT_BY_TAG.get(tag, Context(0))
    if not raw_attributes or tag in ("html", "body"):
        return context
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    if "hidden" in attributes or re.search(
        r"display\s*:\s*none", attributes.get("style", "")
    ):
        return Context.UNSEEN
    if tag == "a" and "href" in attributes:
        return Context.LINK
    if (
        (tag not in BLOCK_TAGS and tag != "ins")
        or tag == "main"
        or context == Context.HEADING
    ):
        return context
    inferred = _infer_context_from_names(
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
    )
    if tag == "ins":
        # Ads injected with <ins> sit inside another block and cannot be classified separately, so hide them here.
        return Context.UNSEEN if inferred == Context.FURNITURE else context
    return context | inferred


@lru_cache(maxsize=10_000)
def _infer_context_from_names(names: str) -> Context:
    """Infer a context from class, id, role and itemprop values.

    Names with any unknown word are ignored to avoid false positives such as "comments-open" (a state) or
    "binary-search" (a topic).
    """
    words = set()
    for name in names.split():
        tokens = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if _KNOWN_WORDS.issuperset(tokens):
            # A name like "content-sidebar-wrap" lists the element's children, so use only the leading "content".
            words.update(tokens[:1] if tokens[:1] == ["content"] else tokens)
    return next(
        (
            context
            for context, keywords in CONTEXT_KEYWORDS.items()
            if words.intersection(keywords.split())
        ),
        Context(0),
    )
