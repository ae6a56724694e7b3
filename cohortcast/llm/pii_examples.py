"""Synthetic labelled training data for the default PII tagger.

Lines are generated at random from the phrase templates below. All names, addresses, numbers and keys are fictitious.
"""

from __future__ import annotations

import re
import string
from random import Random

from cohortcast.llm.pii_patterns import Span

# Format symbols: 9 = digit, X = uppercase letter, h = hex digit, b = alphanumeric, W/w = capitalised/lowercase word.
PII_FORMATS = {
    "name": ["W W", "W W", "W", "W X. W", "W W-W"],
    "address": [
        "99 W {street}",
        "9999 W W {street}",
        "999 W {street}, W, XX 99999",
        "9 W {street}, W",
    ],
    "birth_date": [
        "99/99/9999",
        "9999-99-99",
        "99.99.9999",
        "9 {month} 9999",
        "99 {month} 9999",
        "{month} 99, 9999",
    ],
    "local_phone": [
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "999 9999 9999",
        "99 99 99 99 99",
        "9999999999",
    ],
    "id_number": [
        "999-99-9999",
        "X99999999",
        "XX9999999",
        "999999999",
        "XX99999999999999999999",
    ],
    "secret": [
        "h" * 32,
        "h" * 40,
        "h" * 64,
        "b" * 20,
        "b" * 40,
        "w_" + "b" * 30,
        "w_w_" + "b" * 24,
        "bbbbbbbb9",
        "w99",
    ],
}
PLACEHOLDER_VALUES = {
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Court",
    "month": "January February March April May June July August September October November December",
    "title": "Mr. Mrs. Ms. Dr. Prof. Mr Dr Herr Frau Mme Señor Señora",
    "key": "token password passwd secret api_key apikey access_token",
    "link": "is Is on On at At to To by By me no No number",
}
PII_PHRASES = """
{title} <name>|{title} <name>,|ask {title} <name> about|my name is <name>|Name: <name>|Dear <name>,|signed by <name>.
lives at <address>|send it to <address>.|Address: <address>|<address>,
born on <birth_date>|was born <birth_date> in|Date of birth: <birth_date>|DOB <birth_date>
call <local_phone>|call me on <local_phone>.|Phone: <local_phone>|tel. <local_phone>|mobile <local_phone>,
SSN <id_number>|passport number <id_number>|account no. <id_number>.|IBAN: <id_number>|my SSN is <id_number>
{key} = "<secret>"|{key} = '<secret>'|{key}: <secret>|the {key} is <secret>|Bearer <secret>|"{key}": "<secret>",
{key}=<secret>|export {key}=<secret>|contact <name>|please contact <name>.|born on <birth_date>.|born <birth_date>,
"""
NON_PII_PHRASES = """
[W W]|[W W W W W]|the [W W],|in [W]|by [W W]|[W]. [W]. [W].|[W]: [W w]|is [W]|the name of|name [w]|dear [w]|{title}
[W W W W W W W W W W W W]|[W, W, W, W, W, W, W, W, W, W, W,]|[W. W. W. W. W. W. W. W.]|[W W, W W, XX W]|[W] {link} [W]
{link}. [W]|{link}. [W],|{link}. [W]. [W]|{link} {link} {link} {link} {link} {link} {link} {link}|{link} [W W]
{street}|{street}. [W]|[W]. {street},|[w]. {street} {link}|[W] {street}|{street} {street} {street} {street} {street}
version [9.9].|release [9.99.9]|[XX XX-XX 9.9]|page [99]|in [9999]|[99] [w]|[9] [W]|[999,999] [w]|[99]%|[99:99]|[9 9 9]
on [9999-99-99]|on [9] {month} [9999]|since {month} [9999]|updated [99/99/9999]|[9999-9999]|born in [W]|[w] street
order [999999999]|ISBN [999-9-99-999999-9]|[9999999999999999]|[999.99.9.999]|[w.99]@[w9.w.w]|https://[w.w]/[w]/[9999]
commit [hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh]|[w] = [99]|[w] = "[w]"
a {key} of|the {key} is [w]|call [w]|account [w]
[W] **[XXX] [999]**|[W] [XXX] [9999].|**[XXX] [9999]** - [W W W]|[W] in version [9.9]: [W]|([w] [9.99])|[99] [W W]
>>> [w].[w]([9], [99])|"[w].[w]()"|"__[w]__()",|[w]_[w]_[w]_[w]([w],|"[WW]"|[WWW]:|[w]=[W],|[w]=[9])|[w] ::= "[w]"
call "[w].[w]_[w]()"|call to "[w]()".|name "[w]"|name is [w]|name. [W w]|name "[W]"|*name* [W].|name = [w]|address of
[w] = [w].[w]([w]_[w].[w])|[w] = [W]()|[w] == [9]|'[W W]'|[9], [99], [999],|[9.99999999]|+------+------+|contact [w]
"[w]",|*[w]*|"[W]",|([w])|'[w]'|# [W w]|... [w]|[9]. [W w]|[X] [X]|[XXXXX] [w]|may [w]|[W] may|-[9]|[w]-[w]|"%"|->
[w]: [99];|[W]: [9]|[w]: [9w99]|[W]: [99.99X],|[w]: [999999]|[w]: [w9]|[w]: [w].[w]([9.99])|[X]: [X9],|[w] = [w9_w]
see [W W W-W]|the [W W-W]|[W W W-W]|[9999999999]|[9w999]|[w]([w]).__[w]__('[w]').[w]([w],
"""

_ALPHABETS = {
    "9": string.digits,
    "X": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "b": string.ascii_letters + string.digits,
}


def generate_labelled_lines(
    n_lines: int = 3000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, PII spans)`` examples, each made of two random phrases surrounded by filler words."""
    rng = Random(seed)
    pii_phrases, non_pii_phrases = (
        re.split(r"[|\n]", phrases.strip())
        for phrases in (PII_PHRASES, NON_PII_PHRASES)
    )
    lines = []
    for _ in range(n_lines):
        first, second = (
            rng.choice(rng.choice([pii_phrases, non_pii_phrases])) for _ in range(2)
        )
        template = " ".join(
            filter(
                None,
                [
                    _generate_filler(rng),
                    first,
                    _generate_filler(rng) or "and",
                    second,
                    _generate_filler(rng),
                ],
            )
        )
        text, spans = "", []
        for index, part in enumerate(re.split(r"<(\w+)>", template)):
            if index % 2:
                value = _render_format(rng, rng.choice(PII_FORMATS[part]))
                spans.append(Span(part, len(text), len(text) + len(value)))
                text += value
            else:
                text += re.sub(
                    r"\[(.*?)\]|\{\w+\}",
                    lambda match: _render_format(rng, match[1] or match[0]),
                    part,
                )
        use_uppercase = rng.random() < 0.1 and all(
            span.kind != "name" for span in spans
        )
        lines.append((text.upper() if use_uppercase else text, spans))
    return lines


def _generate_filler(rng: Random) -> str:
    templates = [
        "[w]",
        "[w]",
        "[w]",
        "[w]",
        "the",
        "is",
        "on",
        "[w],",
        "[w]. [W]",
        "[w]!!",
        "[w]***",
        "|",
    ]
    return " ".join(rng.choices(templates, k=rng.randint(0, 3)))


def _render_format(rng: Random, format_string: str) -> str:
    def render_symbol(match: re.Match) -> str:
        if match[1]:
            return rng.choice(PLACEHOLDER_VALUES[match[1]].split())
        if match[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[match[0]])
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return word.capitalize() if match[0] == "W" else word

    return re.sub(r"\{(\w+)\}|[9XhbWw]", render_symbol, format_string)
