"""Labels and readable report lines for scored posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textpulse.functions.text import preview_text

POSITIVE, NEGATIVE, NEUTRAL = "positive", "negative", "neutral"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)
DEFAULT_THRESHOLD = 0.05

# Badges printed in front of each report line; the neutral one is padded with
# two spaces so that the columns after it line up.
BADGES = {POSITIVE: "🟢 POSITIVO", NEGATIVE: "🔴 NEGATIVO", NEUTRAL: "⚪ NEUTRO  "}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score4(score: str | Column) -> Column:
    """A stored score as the 4-decimal double it stands for.

    Scores are stored as 32-bit floats; widening 0.05f gives 0.0500000007,
    which must still count as 0.05.
    """
    return F.round(_col(score).cast("double"), 4)


def label_sentiment(score: str | Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """'positive' above the threshold, 'negative' below its negative, else 'neutral'.

    Both bounds are strict, so a score of exactly 0.05 is neutral.
    """
    s = score4(score)
    return (
        F.when(s > threshold, F.lit(POSITIVE))
        .when(s < -threshold, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def badge(label: str | Column) -> Column:
    lab = _col(label)
    return (
        F.when(lab == POSITIVE, F.lit(BADGES[POSITIVE]))
        .when(lab == NEGATIVE, F.lit(BADGES[NEGATIVE]))
        .otherwise(F.lit(BADGES[NEUTRAL]))
    )


def pad_user(user: str | Column, width: int = 15) -> Column:
    """Pads a user name with spaces to ``width`` code points, never cutting it."""
    u = _col(user)
    return F.rpad(u, F.greatest(F.lit(width), F.length(u)), F.lit(" "))


def report_line(label: str | Column, score: str | Column, user: str | Column, preview: str | Column) -> Column:
    """One aligned line: badge, score (width 7, 4 decimals), padded user, preview."""
    return F.concat(
        badge(label),
        F.lit(" | Score: "),
        F.format_string("%7.4f", score4(score)),
        F.lit(" | User: "),
        pad_user(user),
        F.lit(" | "),
        _col(preview),
    )


def scored_report_line(score: str | Column, user: str | Column, text: str | Column) -> Column:
    """Report line of a scored post whose missing fields were already defaulted."""
    return report_line(label_sentiment(score), score, user, preview_text(text))
