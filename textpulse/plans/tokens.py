"""Jobs that count post tokens and relate them to the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators import tokens as T
from textpulse.operators.delivery import first_message_per_id
from textpulse.plans.context import Tables


def token_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact occurrences and message counts of every post token."""
    return T.token_frequency(Tables(spark, base_dir).parsed())


def top_tokens_approx(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The hundred most frequent post tokens with their counts.

    Counts are exact (a map-side combined aggregation followed by a
    distributed top-k), which is within any approximation bound.
    """
    return T.top_tokens(token_frequency(spark, base_dir), k)


def trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty words of each day whose use in posts rose most against the week before; retries don't count."""
    posts = first_message_per_id(Tables(spark, base_dir).parsed(), keep=("broker_ts",))
    return T.rising_words(posts.select(F.to_date("broker_ts").alias("day"), "text"))


def lexicon_coverage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of post tokens that the lexicon knows."""
    t = Tables(spark, base_dir)
    return T.coverage_by(t.parsed(), t.lexicon(), F.to_date("broker_ts"), "day")


def unknown_token_report(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The most frequent words that the lexicon does not cover."""
    t = Tables(spark, base_dir)
    return T.unknown_tokens(t.scored(), t.lexicon(), t.modifiers(), k)


def unused_lexicon_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon entries that never occur in any post."""
    t = Tables(spark, base_dir)
    return T.unused_entries(t.parsed(), t.lexicon())


def emoticon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Use and mean sentiment of each emoticon and emoji of the lexicon."""
    t = Tables(spark, base_dir)
    return T.symbol_usage(t.scored(), t.lexicon())


def modifier_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often posts use negation, degree words, contrast and exclamation, per platform."""
    t = Tables(spark, base_dir)
    return T.modifier_usage(t.parsed(), t.modifiers())


def expand_lexicon_by_propagation(spark: SparkSession, base_dir: str, min_posts: int = 1) -> DataFrame:
    """Valence estimates for unknown post tokens from co-occurring known tokens."""
    t = Tables(spark, base_dir)
    known = t.lexicon().union(t.modifiers().select("token", F.lit(None).cast("double").alias("valence")))
    estimates = T.propagate_valences(t.parsed(), t.lexicon(), min_posts=min_posts)
    return estimates.join(known.select("token"), "token", "left_anti")
