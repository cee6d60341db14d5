"""Scoring by joining the lexicon in the JVM, for lexicons too large to broadcast.

Each row's tokens are exploded with their positions and joined to the
lexicon as ordinary rows, so the lexicon can be any size (a hot token such as
"the" is split by adaptive skew-join handling). The tokens are gathered back
per row, which only ever holds one text's tokens, and the scoring rules run as
higher-order functions over that array. The result equals the broadcast scorer's.

Choose :class:`JoinScorer` by name for batch DataFrames; streaming jobs need the broadcast scorer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.rules import BOOSTER, DAMPENER, DEFAULT_SETTINGS, NEGATOR, ScorerSettings, bounded_score
from textpulse.functions.text import tokens
from textpulse.operators.joins import small_side
from textpulse.session import checkpoint_root


def _rule_sum(arr: Column, first_but: Column, has_lower: Column, st: ScorerSettings) -> Column:
    """Sum of rule-adjusted valences of one row from its (pos, tok, low, valence, kind) array, ordered by pos.

    ``first_but`` is the 0-based position of the first 'but' (null if none),
    ``has_lower`` whether the text has a-z. These are columns computed once per row, never inside the per-token lambda.
    """

    def contribution(x: Column, i: Column) -> Column:
        # Each rule is an added term or a factor, so the value is referenced
        # once per step; adding 0.0 or multiplying by 1.0 leaves it unchanged.
        base = x["valence"]
        sign = F.when(base > 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        caps = has_lower & F.regexp(x["tok"], F.lit("[A-Z]")) & ~F.regexp(x["tok"], F.lit("[a-z]"))
        v = base + F.when(caps, sign * st.cap_boost).otherwise(F.lit(0.0))

        def prev(back: int) -> Column:
            return F.when(i - back >= 0, F.element_at(arr, i - back + 1))

        for back, w in zip((1, 2, 3), st.distance_weights):
            kind = prev(back)["kind"]
            step = sign * st.degree_step * w
            v = v + F.when(kind == BOOSTER, step).when(kind == DAMPENER, -step).otherwise(F.lit(0.0))
        for back in (1, 2, 3):
            p = prev(back)
            negated = (p["kind"] == NEGATOR) | p["low"].endswith("n't")
            v = v * F.when(negated, F.lit(st.negation)).otherwise(F.lit(1.0))
        contrast = (
            F.when(first_but.isNull(), F.lit(1.0))
            .when(i < first_but, F.lit(st.before_but))
            .when(i > first_but, F.lit(st.after_but))
            .otherwise(F.lit(1.0))
        )
        return F.when(base.isNull() | (base == 0), F.lit(0.0)).otherwise(v * contrast)

    return F.aggregate(F.transform(arr, contribution), F.lit(0.0), lambda acc, x: acc + x)


def _finish(settings: ScorerSettings):
    """The last step of both scorers, so that they round alike."""

    def finish(total: pd.Series, marks: pd.Series) -> pd.Series:
        scores = [bounded_score(round(t, settings.sum_decimals), m, settings) for t, m in zip(total, marks)]
        return pd.Series(scores, dtype="float32")

    return F.pandas_udf(finish, "float")


def score_by_join(
    df: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    text: str = "text",
    name: str = "sentiment_score",
    settings: ScorerSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Appends the sentiment score of ``text``, joining the lexicon instead of broadcasting it.

    Rows get an id and are checkpointed first, so the id is stable when the
    scores are joined back. Null or empty text scores 0.0.
    """
    checkpoint_root(df.sparkSession)
    t = F.coalesce(F.col(text), F.lit(""))
    rows = df.withColumns(
        {
            "_rid": F.monotonically_increasing_id(),
            "_has_lower": F.regexp(t, F.lit("[a-z]")),
            "_marks": F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit(""))),
        }
    ).checkpoint(eager=True)
    toks = rows.select("_rid", F.posexplode(tokens(text)).alias("pos", "tok")).withColumn("low", F.lower("tok"))
    lex = lexicon.select(F.col("token").alias("low"), "valence")
    mods = small_side(modifiers.select(F.col("token").alias("low"), "kind"))
    joined = toks.join(lex, "low", "left").join(mods, "low", "left")
    per_row = joined.groupBy("_rid").agg(
        F.array_sort(F.collect_list(F.struct("pos", "tok", "low", "valence", "kind"))).alias("_arr"),
        F.min(F.when(F.col("low") == "but", F.col("pos"))).alias("_but"),
    )
    with_arr = rows.join(per_row, "_rid", "left")
    total = F.coalesce(_rule_sum(F.col("_arr"), F.col("_but"), F.col("_has_lower"), settings), F.lit(0.0))
    return with_arr.withColumn(name, _finish(settings)(total, F.col("_marks"))).drop("_rid", "_arr", "_but", "_has_lower", "_marks")


class JoinScorer:
    """A scorer for whole tables that takes a lexicon of any size."""

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame, settings: ScorerSettings = DEFAULT_SETTINGS):
        self.lexicon, self.modifiers, self.settings = lexicon, modifiers, settings

    def add_score(self, df: DataFrame, text: str = "text", name: str = "sentiment_score") -> DataFrame:
        return score_by_join(df, self.lexicon, self.modifiers, text, name, self.settings)

    def score(self, text) -> Column:
        raise TypeError(
            "this scorer joins whole batch DataFrames in add_score; column expressions and streaming jobs need Scorer"
        )

    score_or_default = score
