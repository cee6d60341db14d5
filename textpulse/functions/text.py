"""Tokenizing and shortening text with built-in expressions.

The tokenizer here follows the scorer's rules exactly, so token statistics
computed in the JVM agree with what the scorer sees.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of space, tab, LF, CR and form feed separate tokens.
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]+"
# The ASCII punctuation characters stripped from token ends. Trimming a
# character set is linear in the token length, where an end-anchored regular
# expression backtracks quadratically on long runs of punctuation.
PUNCTUATION = string.punctuation


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Scorer tokens of a text in original case; empty array for null text."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), TOKEN_SEPARATORS)
    pairs = F.transform(parts, lambda raw: F.struct(raw.alias("raw"), F.btrim(raw, F.lit(PUNCTUATION)).alias("cut")))
    chosen = F.transform(pairs, lambda p: F.when(F.length(p["cut"]) >= 2, p["cut"]).otherwise(p["raw"]))
    return F.filter(chosen, lambda t: F.length(t) >= 2)


def lower_tokens(text: str | Column) -> Column:
    """Scorer tokens, lower-cased, as used for lexicon lookups."""
    return F.transform(tokens(text), lambda t: F.lower(t))


def preview_text(text: str | Column, width: int = 50) -> Column:
    """Text of more than ``width`` code points becomes its first ``width`` plus '...'.

    Null text becomes the empty string; newlines are kept.
    """
    t = F.coalesce(_col(text), F.lit(""))
    return F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("..."))).otherwise(t)
