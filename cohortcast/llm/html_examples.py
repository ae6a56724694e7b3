"""Generate the small labelled dataset used to train the default block classifier.

The pages are synthetic and filled with numbered placeholder words. There are four markup styles: semantic elements,
``div`` elements with descriptive class names, generic ``div`` elements around headings and paragraphs, and ``div``
elements only. In the last two, the classifier has to rely on text length and link density.
"""

from __future__ import annotations

import re
from itertools import count
from random import Random

from cohortcast.llm.html_blocks import BLOCK_TAGS

# Maps each page section to its tag in the "semantic" style and its class name in the "named" style.
PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "article": ("article", "post-content"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "footer": ("footer", "footer"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "ad"),
    "comments": (None, "comments"),
}
MARKUP_STYLES = ("semantic", "named", "bare", "flat")


def generate_labelled_pages(
    n_pages: int = 1_600, seed: int = 0
) -> list[tuple[str, str]]:
    """Return ``(html, text)`` pairs of a synthetic page and its expected main text."""
    rng = Random(seed)
    return [
        _PageBuilder(rng, MARKUP_STYLES[i % len(MARKUP_STYLES)]).write()
        for i in range(n_pages)
    ]


def flattened(html: str) -> str:
    """Replace every block element with a ``div`` that has no attributes."""
    return re.sub(rf"<(/?)(?:{'|'.join(BLOCK_TAGS)})\b[^>]*>", r"<\1div>", html)


class _PageBuilder:
    def __init__(self, rng: Random, style: str):
        self._random = rng
        self._style = "bare" if style == "flat" else style
        self._is_flat = style == "flat"
        self._numbers = count()
        self._main: list[str] = []

    def write(self) -> tuple[str, str]:
        comments = "".join(
            f"<div>{self._link(2)} {self._words(2, 4)}</div>{self._other(3, 80)}"
            for _ in range(self._random.randint(1, 4))
        )
        article = self._part("article", self._article())
        comments_heading = self._some(0.7, "3 Comments") or self._words(1, 3)
        main_sections = [
            self._part("advert", self._other(2, 40), 0.5),
            self._some(0.3, f"<div>{self._words(1, 14)}</div>"),
            article,
            self._part("comments", f"<h3>{comments_heading}</h3>{comments}", 0.4),
            self._part("form", f"{self._other(3, 15)}<input name=mail>", 0.3),
            self._some(
                0.3 * (self._style != "bare"), f"<div><p>{self._words(3, 60)}</p></div>"
            ),
            self._some(0.3, f"<p>{self._words(0, 2)} {self._link(6)}</p>"),
        ]
        wrapper = (
            "main"
            if self._style == "semantic" and self._random.random() < 0.5
            else "div"
        )
        sections = [
            self._part("notice", f"{self._other(10, 40)}{self._link(2)}", 0.4),
            self._part("header", f"<h2>{self._link(3)}</h2>{self._other(3, 14)}", 0.5),
            self._part("header", f"<h1>{self._words(1, 4)}</h1>", 0.2),
            self._part("menu", self._links(2), 0.9),
            f"<{wrapper}>{''.join(main_sections)}</{wrapper}>",
            self._part(
                "sidebar",
                f"<h3>{self._words(1, 3)}</h3>{self._links(8)}{self._other(5, 60)}",
                0.6,
            ),
            self._part(
                "footer", self._some(0.5, self._links(2)) + self._other(3, 40), 0.9
            ),
        ]
        # Include article-only pages so the classifier does not learn that first and last blocks are always boilerplate.
        body = self._some(0.1 if self._is_flat else 0.3, article) or "".join(sections)
        html = f"<html><body>{body}</body></html>"
        return flattened(html) if self._is_flat else html, " ".join(self._main)

    def _other(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text. In styles whose markup identifies the section, it may resemble article text."""
        if self._style == "bare":
            return f"<div>{self._words(min_words, max_words // 2)}</div>"
        tag = self._random.choice(["div", "p", "p", "h3"])
        wrapper = self._random.choice(["div", "div", "article"])
        text = (
            self._words(min_words, 2 * max_words)
            if self._random.random() < 0.7
            else f"{self._words(0, 6)} {self._link(8)}"
        )
        return f"<{wrapper}><{tag}>{text}</{tag}></{wrapper}>"

    def _article(self) -> str:
        is_title_linked = self._style != "bare" and self._random.random() < 0.2
        html = self._kept(
            "h1", self._link(10) if is_title_linked else self._words(1, 14)
        )
        if self._random.random() < 0.2:
            html, self._main = "", []
        elif self._random.random() < 0.3:
            html = self._part(
                "header", f"{html}<div>{self._words(1, 2)} {self._link(2)}</div>"
            )
        if not self._is_flat and self._random.random() < 0.2:
            return html + "".join(
                self._kept("p", self._words(1, 6))
                for _ in range(self._random.randint(1, 3))
            )
        for _ in range(self._random.randint(1, 10)):
            html += self._section()
        return html + self._some(0.3, self._links(6))

    def _section(self) -> str:
        kind = self._random.choices(
            ["long", "short", "linked", "heading", "list", "advert"], [9, 3, 3, 1, 1, 1]
        )[0]
        if kind == "advert":
            return self._part(
                "advert", self._random.choice([self._link(8), self._other(2, 40)])
            )
        if kind == "list":
            return f"<ul>{''.join(self._kept('li', self._words(1, 15)) for _ in range(3))}</ul>"
        if kind == "linked" and self._style != "bare" and self._random.random() < 0.3:
            return self._kept(self._random.choice(["p", "p", "h2"]), self._link(12))
        if kind == "linked":
            return self._kept(
                "p", f"{self._words(2, 30)} {self._link(5)} {self._words(1, 20)}"
            )
        if kind == "heading":
            return self._kept("h2", self._words(1, 8))
        tag = "p" if self._random.random() < 0.85 else "div"
        return self._kept(
            tag, self._words(15, 120) if kind == "long" else self._words(1, 14)
        )

    def _kept(self, tag: str, html: str) -> str:
        self._main.append(html.replace("<a href=x>", "").replace("</a>", ""))
        return f"<{tag}>{html}</{tag}>"

    def _part(self, part: str, html: str, probability: float = 1.0) -> str:
        tag, class_name = PAGE_SECTIONS[part]
        if self._style == "semantic" and tag:
            return self._some(probability, f"<{tag}>{html}</{tag}>")
        return self._some(
            probability,
            f'<div class="{class_name if self._style != "bare" else "box"}">{html}</div>',
        )

    def _some(self, probability: float, html: str) -> str:
        return html if self._random.random() < probability else ""

    def _links(self, max_words: int) -> str:
        if self._random.random() < 0.3:
            return f"<div>{' | '.join(self._link(max_words) for _ in range(self._random.randint(2, 15)))}</div>"
        return f"<ul>{''.join(f'<li>{self._link(max_words)}</li>' for _ in range(self._random.randint(1, 7)))}</ul>"

    def _link(self, max_words: int) -> str:
        return f"<a href=x>{self._words(1, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._numbers):04}"
            for _ in range(self._random.randint(min_words, max_words))
        )
