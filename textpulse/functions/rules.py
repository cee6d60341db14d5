"""The rule-based sentiment scorer, as plain Python over one text.

This module is the per-row helper behind the scoring UDF. It imports only the
standard library so that Spark can ship it to Python workers by value.

The rules are those of the VADER method (Hutto and Gilbert, ICWSM 2014), in
the simplified form this library defines:

1. Split the text on runs of space, tab, CR, LF and form feed. Strip ASCII
   punctuation from both ends of a token unless fewer than two characters
   would remain (so ``:)`` survives), then drop tokens shorter than two
   characters. Lookups use the lower-cased token.
2. A token's valence is its lexicon value; unknown tokens contribute nothing.
3. An all-capitals token in a text that also has lower case gains
   ``cap_boost`` in the direction of its valence.
4. Each booster (dampener) 1, 2 or 3 tokens back adds (subtracts)
   ``degree_step`` times 1, 0.95 or 0.9 in the direction of the valence.
5. Each negator, or token ending in ``n't``, among the previous three tokens
   multiplies the valence by ``negation``.
6. Valences before the first ``but`` are scaled by ``before_but``, those after
   it by ``after_but``.
7. The sum is rounded to 9 decimals; each ``!`` in the text (at most
   ``max_exclamations``) adds ``exclamation_step`` in the direction of the
   sum; the score is ``s / sqrt(s * s + alpha)`` rounded to 4 decimals.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

BOOSTER = "booster"
DAMPENER = "dampener"
NEGATOR = "negator"
MODIFIER_KINDS = (BOOSTER, DAMPENER, NEGATOR)


@dataclass(frozen=True)
class ScorerSettings:
    """Constants of the scoring rules, as commonly quoted for the method."""

    cap_boost: float = 0.733
    degree_step: float = 0.293
    distance_weights: tuple[float, float, float] = (1.0, 0.95, 0.9)
    negation: float = -0.74
    before_but: float = 0.5
    after_but: float = 1.5
    exclamation_step: float = 0.292
    max_exclamations: int = 4
    alpha: float = 15.0
    sum_decimals: int = 9
    score_decimals: int = 4


DEFAULT_SETTINGS = ScorerSettings()

# Separators between tokens: space, tab, LF, CR and form feed only.
_SPLIT = re.compile(r"[ \t\n\r\f]+")
_PUNCTUATION = string.punctuation
_HAS_UPPER = re.compile(r"[A-Z]")
_HAS_LOWER = re.compile(r"[a-z]")


def tokenize(text: str) -> list[str]:
    """Tokens of ``text`` in their original case, as the scorer sees them."""
    tokens = []
    for raw in _SPLIT.split(text):
        stripped = raw.strip(_PUNCTUATION)
        token = stripped if len(stripped) >= 2 else raw
        if len(token) >= 2:
            tokens.append(token)
    return tokens


def phrase_tree(lexicon: dict[str, float]) -> tuple[dict, dict[str, float]]:
    """The lexicon's phrases as a tree of lower-cased tokens, and the valence of each.

    A phrase is an entry of two or more tokens. Entries with equal tokens take their mean
    valence. A phrase is spelled with a space after each token, so no single token equals it.
    """
    tree: dict = {}
    found: dict[str, list[float]] = {}
    for entry, valence in lexicon.items():
        tokens = [token.lower() for token in tokenize(entry)]
        if len(tokens) > 1:
            node = tree
            for token in tokens:
                node = node.setdefault(token, {})
            node[None] = True
            found.setdefault("".join(f"{token} " for token in tokens), []).append(valence)
    return tree, {phrase: math.fsum(values) / len(values) for phrase, values in found.items()}


def join_phrases(tokens: list[str], tree: dict) -> list[str]:
    """``tokens`` with the longest phrase that starts at each place as one token, from left to right."""
    out, at = [], 0
    while at < len(tokens):
        node, end, place = tree, at + 1, at
        while place < len(tokens) and (node := node.get(tokens[place].lower())) is not None:
            place += 1
            if None in node:
                end = place
        out.append("".join(f"{token} " for token in tokens[at:end]) if end > at + 1 else tokens[at])
        at = end
    return out


def _is_negation(token_lower: str, modifiers: dict[str, str]) -> bool:
    return modifiers.get(token_lower) == NEGATOR or token_lower.endswith("n't")


def raw_sum(
    text: str,
    lexicon: dict[str, float],
    modifiers: dict[str, str],
    settings: ScorerSettings = DEFAULT_SETTINGS,
    tokens: list[str] | None = None,
) -> float:
    """Sum of rule-adjusted valences, rounded, before exclamation marks.

    ``tokens`` are those of the text, unless phrases were joined in them.
    """
    if tokens is None:
        tokens = tokenize(text)
    lowers = [t.lower() for t in tokens]
    try:
        first_but = lowers.index("but")
    except ValueError:
        first_but = -1
    text_has_lower = _HAS_LOWER.search(text) is not None
    weights = settings.distance_weights
    total = 0.0
    for i, low in enumerate(lowers):
        base = lexicon.get(low)
        if not base:
            continue
        sign = 1.0 if base > 0 else -1.0
        value = base
        token = tokens[i]
        if text_has_lower and _HAS_UPPER.search(token) and not _HAS_LOWER.search(token):
            value += sign * settings.cap_boost
        for back in (1, 2, 3):
            j = i - back
            if j < 0:
                break
            kind = modifiers.get(lowers[j])
            if kind == BOOSTER:
                value += sign * settings.degree_step * weights[back - 1]
            elif kind == DAMPENER:
                value -= sign * settings.degree_step * weights[back - 1]
        for back in (1, 2, 3):
            j = i - back
            if j < 0:
                break
            if _is_negation(lowers[j], modifiers):
                value *= settings.negation
        if first_but >= 0:
            if i < first_but:
                value *= settings.before_but
            elif i > first_but:
                value *= settings.after_but
        total += value
    return round(total, settings.sum_decimals)


def normalize(total: float, text: str, settings: ScorerSettings = DEFAULT_SETTINGS) -> float:
    """Adds the exclamation emphasis to a rounded sum and maps it into [-1, 1]."""
    return bounded_score(total, text.count("!"), settings)


def bounded_score(total: float, marks: int, settings: ScorerSettings = DEFAULT_SETTINGS) -> float:
    """The score in [-1, 1] of a rounded sum, in a text with so many exclamation marks."""
    if total == 0:
        return 0.0
    marks = min(marks, settings.max_exclamations)
    if total > 0:
        total += settings.exclamation_step * marks
    else:
        total -= settings.exclamation_step * marks
    score = total / math.sqrt(total * total + settings.alpha)
    return round(score, settings.score_decimals)


def score(
    text: str | None,
    lexicon: dict[str, float],
    modifiers: dict[str, str],
    settings: ScorerSettings = DEFAULT_SETTINGS,
) -> float:
    """Sentiment of one text in [-1, 1]; null or empty text scores 0.0."""
    if not text:
        return 0.0
    return normalize(raw_sum(text, lexicon, modifiers, settings), text, settings)


def score_phrases(
    text: str | None,
    lexicon: dict[str, float],
    modifiers: dict[str, str],
    tree: dict,
    settings: ScorerSettings = DEFAULT_SETTINGS,
) -> tuple[float, int]:
    """The score of one text in which phrases count as single tokens, and how many there are.

    ``lexicon`` holds the phrases of ``tree`` too, both from :func:`phrase_tree`. A phrase can be modified like any
    token, but its words no longer count by themselves and it modifies nothing.
    """
    if not text:
        return 0.0, 0
    tokens = join_phrases(tokenize(text), tree)
    return normalize(raw_sum(text, lexicon, modifiers, settings, tokens), text, settings), sum(token[-1] == " " for token in tokens)
