"""The scoring UDF: an iterator pandas UDF over a broadcast lexicon.

Only the lexicon lookups and the sequential rules run in Python (see
:mod:`textpulse.functions.rules`); texts arrive in Arrow batches, and the
lexicon is unpacked once per task rather than once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import textpulse
from textpulse.functions import rules

# Python workers may not have this package on their path, so the UDF and the
# rules it calls travel with the task instead of being imported there.
cloudpickle.register_pickle_by_value(textpulse)

# Largest lexicon or modifier list this scorer broadcasts to every executor.
# A sentiment lexicon has thousands of entries; a million is far beyond any
# published one and still only tens of MB per Python worker.
MAX_BROADCAST_ENTRIES = 1_000_000


class LexiconTooLarge(ValueError):
    """Raised when a lexicon exceeds what may be broadcast."""


@dataclass(frozen=True)
class ScorerTables:
    """Lexicon valences and modifier kinds, as plain dictionaries."""

    lexicon: dict
    modifiers: dict
    settings: rules.ScorerSettings = rules.DEFAULT_SETTINGS


def _bounded_dict(df: DataFrame, key: str, value: str, limit: int, what: str) -> dict:
    # One job: at most limit + 1 rows ever reach the driver.
    rows = df.select(key, value).limit(limit + 1).collect()
    if len(rows) > limit:
        raise LexiconTooLarge(f"{what} has more than the {limit} entries that may be broadcast; operators.joinscore.JoinScorer scores tables with any number")
    return {r[0]: r[1] for r in rows}


class Scorer:
    """A lexicon and modifier list, broadcast once, usable as a column function.

    ``lexicon`` has columns (token, valence) with lower-cased tokens, as made
    by :func:`textpulse.operators.lexicon.load_lexicon`; ``modifiers`` has
    (token, kind) as made by :func:`textpulse.operators.lexicon.normalize_modifiers`.
    Both are size-checked before they are collected and broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        lexicon: DataFrame,
        modifiers: DataFrame,
        settings: rules.ScorerSettings = rules.DEFAULT_SETTINGS,
        max_entries: int = MAX_BROADCAST_ENTRIES,
    ):
        lex = _bounded_dict(lexicon, "token", "valence", max_entries, "lexicon")
        mods = _bounded_dict(modifiers, "token", "kind", max_entries, "modifier list")
        self._spark = spark
        self.tables = ScorerTables(lex, mods, settings)
        # Broadcast values are plain pickles, so only built-in types go in them.
        self._broadcast = spark.sparkContext.broadcast((lex, mods))
        self._strict = _make_udf(self._broadcast, settings, guarded=False)
        self._guarded = _make_udf(self._broadcast, settings, guarded=True)

    def score(self, text: str | Column) -> Column:
        """Sentiment in [-1, 1] as a float; null or empty text scores 0.0."""
        c = F.col(text) if isinstance(text, str) else text
        return self._strict(c)

    def score_or_default(self, text: str | Column, default: float = 0.0) -> Column:
        """Like :meth:`score`, but any value is coerced to text and a row that
        fails to score gives ``default`` instead of failing the task."""
        c = F.col(text) if isinstance(text, str) else text
        return F.coalesce(self._guarded(c.cast("string")), F.lit(default).cast("float"))

    def score_phrases(self, text: str | Column) -> Column:
        """The score in which the lexicon's phrases count as single tokens, and their number: a struct
        of ``score`` and ``phrases``. Without phrases the score is that of :meth:`score`."""
        lexicon, modifiers, settings = self.tables.lexicon, self.tables.modifiers, self.tables.settings
        tree, phrases = rules.phrase_tree(lexicon)
        shared = self._spark.sparkContext.broadcast((lexicon | phrases, modifiers, tree))

        def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            words, modifier_words, phrase_tree = shared.value
            for texts in batches:
                rows = [rules.score_phrases(t, words, modifier_words, phrase_tree, settings) for t in texts]
                yield pd.DataFrame({"score": pd.Series([r[0] for r in rows], dtype="float32"), "phrases": pd.Series([r[1] for r in rows], dtype="int32")})

        score_batches.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
        udf = F.pandas_udf(score_batches, "score float, phrases int").asNondeterministic()
        return udf(F.col(text) if isinstance(text, str) else text)

    def add_score(self, df: DataFrame, text: str = "text", name: str = "sentiment_score") -> DataFrame:
        """``df`` with the score of ``text`` appended as ``name``."""
        return df.withColumn(name, self.score(F.col(text)))

    def score_python(self, text: str | None) -> float:
        """The same score computed locally, for checks and small inputs."""
        t = self.tables
        return rules.score(text, t.lexicon, t.modifiers, t.settings)


def _make_udf(broadcast, settings: rules.ScorerSettings, guarded: bool):
    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon, modifiers = broadcast.value
        score = rules.score
        for texts in batches:
            if guarded:
                out = []
                for t in texts:
                    try:
                        out.append(score(t, lexicon, modifiers, settings))
                    except Exception:
                        out.append(0.0)
            else:
                out = [score(t, lexicon, modifiers, settings) for t in texts]
            yield pd.Series(out, dtype="float32")

    score_batches.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score_batches, "float").asNondeterministic()
