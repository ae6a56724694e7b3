"""Score clauses for abuse with five small finite-state transducers over word roles.

Reported speech and negation down-weight the words in their scope (``force``), and a target marks them as directed at
the reader (``aimed``). The insult and threat transducers read those annotations and emit the weights.

======================================  ======
``you are an idiot``                    3
``what a stupid rule``                  1
``she said you are an idiot``           0.75
``you are not an idiot``                0.3
``you are trash``                       3
``take out the trash``                  0
``I will hurt you``, ``... hurt them``  4
``that will hurt``, ``did I hurt you``  0
======================================  ======
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache
from itertools import groupby
from typing import NamedTuple

from cohortcast.llm.transducers import Automaton, Transducer

# SLIGHT is an everyday word that is an insult only when targeted. VICTIM is a third person who can be threatened.
Role = IntEnum(
    "Role",
    "OTHER INSULT SLIGHT HARM INTENT TARGET VICTIM NEGATION REPORT QUOTE PAUSE STOP",
    start=0,
)

# Seed words of each role in English, German, French and Spanish. More insults are learned from labelled documents.
SEED_WORDS = {
    Role.INSULT: """
        asshole bastard bitch cretin dumbass idiot idiotic idiots imbecile loser losers moron morons scumbag stupid
        abschaum arschloch dummkopf trottel vollidiot  abruti connard crétin imbécile salaud
        estúpido gilipollas idiota imbécil pendejo""",
    Role.SLIGHT: "clown disgusting dumb fool jerk pathetic scum trash vermin worthless",
    Role.HARM: """
        hurt kill murder punch shoot stab strangle torture
        töten umbringen verprügeln  frapper tuer  golpear matar""",
    Role.INTENT: "gonna going i'll shall should we'll will  werde werden  allons vais  vamos voy",
    Role.TARGET: """
        ya you you're your yourself yourselves  dich dir du euch  t'es te toi tu vous  eres tú usted vosotros""",
    Role.VICTIM: "everybody everyone her him them",
    Role.NEGATION: """
        ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't weren't won't wouldn't
        kein keine nicht nie niemals  jamais pas  jamás nunca""",
    Role.REPORT: """
        according alleged called claimed claims quoted reported said says shouted testified told wrote
        nannte sagte schrieb  dit écrit selon  dijo escribió llamó según""",
    Role.QUOTE: '" “ ” „ « »',
    Role.PAUSE: ", but aber sondern mais pero sino",
    Role.STOP: ". ! ? ;",
}

# Leetspeak digits that are substituted for letters to evade a blocklist.
LEET_SUBSTITUTIONS = {
    "a": "4",
    "e": "3",
    "i": "1",
    "l": "1",
    "o": "0",
    "s": "5",
    "t": "7",
}

BARE_INSULT, AIMED_INSULT, THREAT = 1.0, 3.0, 4.0
REPORTED_FORCE, NEGATED_FORCE = 0.25, 0.1
# Number of following words in the scope of a negation, a target, an intent and a harm verb.
NEGATION_SCOPE = 3
TARGET_SCOPE = 4
INTENT_SCOPE = 4
HARM_SCOPE = 2


class Word(NamedTuple):
    role: Role
    force: float = 1.0
    aimed: bool = False


@cache
def disguised_spellings(role: Role) -> str:
    """Return a regex for a role's seed words that allows leetspeak digits and letters repeated three or more times."""

    def build_run_pattern(letter: str, length: int) -> str:
        char_class = f"[{letter}{LEET_SUBSTITUTIONS.get(letter, '')}]"
        return f"(?:{char_class}{{{length}}}|{char_class}{{3,}})"

    patterns = (
        "".join(build_run_pattern(letter, len([*run])) for letter, run in groupby(word))
        for word in SEED_WORDS[role].split()
    )
    return f"^(?:{'|'.join(patterns)})$"


def _mark_reported_speech(state: tuple[bool, bool], word: Word):
    """Down-weight the words after a reporting verb, up to the end of the quotation if there is one."""
    in_report, in_quote = state
    if word.role == Role.QUOTE:
        return (in_report and not in_quote, in_report and not in_quote), word, 0.0
    output_word = (
        word._replace(force=word.force * REPORTED_FORCE) if in_report else word
    )
    return (in_report or word.role == Role.REPORT, in_quote), output_word, 0.0


def _mark_negation(left: int, word: Word):
    """Down-weight the ``NEGATION_SCOPE`` words after a negation, stopping at a comma or a "but"."""
    if word.role in (Role.NEGATION, Role.PAUSE):
        return NEGATION_SCOPE * (word.role == Role.NEGATION), word, 0.0
    return (
        max(left - 1, 0),
        word._replace(force=word.force * NEGATED_FORCE) if left else word,
        0.0,
    )


def _mark_target(left: int, word: Word):
    """Mark the ``TARGET_SCOPE`` words after a form of "you" as directed at the reader."""
    return (
        TARGET_SCOPE if word.role == Role.TARGET else max(left - 1, 0),
        word._replace(aimed=left > 0),
        0.0,
    )


def _score_insult(waiting_force: float, word: Word):
    """Score an insult, with a higher weight if it is in a target's scope or is immediately followed by a target."""
    if word.role == Role.INSULT or (word.role == Role.SLIGHT and word.aimed):
        return (
            (0.0, word, AIMED_INSULT * word.force)
            if word.aimed
            else (word.force, word, BARE_INSULT * word.force)
        )
    return (
        0.0,
        word,
        (AIMED_INSULT - BARE_INSULT) * waiting_force * (word.role == Role.TARGET),
    )


def _score_threat(state: tuple[Role | None, int, float], word: Word):
    """Score a threat: an intent followed by a harm verb, with a target nearby or a victim after it.

    The weight is scaled by the minimum ``force`` of the matched words.
    """
    initial_state = (None, 0, 0.0)
    expected_role, remaining, force = state
    if word.role == expected_role or (word.role, expected_role) == (
        Role.VICTIM,
        Role.TARGET,
    ):
        if expected_role == Role.TARGET or word.aimed:
            return initial_state, word, THREAT * min(force, word.force)
        return (Role.TARGET, HARM_SCOPE, min(force, word.force)), word, 0.0
    if word.role == Role.INTENT:
        return (Role.HARM, INTENT_SCOPE, word.force), word, 0.0
    return (
        (expected_role, remaining - 1, force) if remaining > 1 else initial_state,
        word,
        0.0,
    )


STAGES = (
    Transducer((False, False), _mark_reported_speech),
    Transducer(0, _mark_negation),
    Transducer(0, _mark_target),
    Transducer(0.0, _score_insult),
    Transducer((None, 0, 0.0), _score_threat),
)


@cache
def clause_automaton() -> Automaton:
    """Compose all stages into a single automaton that scores a clause in one transition per word."""
    reported_speech, negation, target, insult, threat = STAGES
    return (
        reported_speech.then(negation)
        .then(target)
        .then(insult)
        .then(threat)
        .compile([Word(role) for role in Role])
    )
