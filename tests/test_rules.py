"""The scoring rules on hand-made phrases with a small made-up lexicon."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from textpulse.functions import rules

LEXICON = {"good": 2.0, "great": 3.0, "love": 3.0, "best": 3.2, ":)": 2.0, "bad": -2.5, "hate": -3.0}
MODIFIERS = {"very": "booster", "really": "booster", "slightly": "dampener", "not": "negator", "never": "negator"}

PHRASES = [
    ("the service is good", 0.4588),
    ("the service is bad", -0.5423),
    ("the parcel arrived on tuesday", 0.0),
    ("the service is very good", 0.5095),
    ("the service is slightly good", 0.4033),
    ("the service is not good", -0.357),
    ("the service isn't very good", -0.4013),
    ("the service is GOOD", 0.5766),
    ("THE SERVICE IS GOOD", 0.4588),
    ("the service is good!!", 0.555),
    ("bad!!!!!!", -0.6876),
    ("the food is good, but the service is bad", -0.5789),
    ("see you at the café :)", 0.4588),
    ("really very good", 0.5531),
    ("", 0.0),
    ("great screen, love the battery, and the best keyboard of the year", 0.9217),
    ('they said "good"\nand left 😀', 0.4588),
    (None, 0.0),
    ("the parcel was left at the front desk on wednesday", 0.0),
]


@pytest.mark.parametrize("text,expected", PHRASES)
def test_phrase_scores(text, expected):
    assert rules.score(text, LEXICON, MODIFIERS) == expected


def test_raw_sums():
    assert rules.raw_sum("the service isn't very good", LEXICON, MODIFIERS) == -1.69682
    assert rules.raw_sum("really very good", LEXICON, MODIFIERS) == 2.57135
    assert rules.raw_sum("the food is good, but the service is bad", LEXICON, MODIFIERS) == -2.75


def test_tokenize_keeps_short_punctuation_tokens():
    assert rules.tokenize("hi :) a ... ok!") == ["hi", ":)", "...", "ok"]
    assert rules.tokenize("a b c") == ["a b"]
    assert rules.tokenize("  x  ") == []


def test_negation_window_is_three_tokens():
    assert rules.raw_sum("not aa bb cc good", LEXICON, MODIFIERS) == 2.0
    assert rules.raw_sum("not bb cc good", LEXICON, MODIFIERS) == -1.48
    # single characters are not tokens, so they do not widen the window
    assert rules.raw_sum("not a b c good", LEXICON, MODIFIERS) == -1.48


def test_cancelling_words_give_zero():
    # 0.1 + 0.1 + 0.1 - 0.3 is 5.5e-17 in floating point; rounding makes it 0
    assert rules.score("up up up down!!", {"up": 0.1, "down": -0.3}, {}) == 0.0


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("good bad not very GOOD but !:) \n\t")), max_size=60))
def test_score_is_bounded(text):
    s = rules.score(text, LEXICON, MODIFIERS)
    assert -1.0 <= s <= 1.0
    assert not math.isnan(s)
