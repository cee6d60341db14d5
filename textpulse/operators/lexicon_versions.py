"""Versions of the lexicon, each valid from a broker time on, that running jobs can look up."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators.batchlog import BatchLog

#: Valid from before any message.
ALWAYS = datetime(1970, 1, 1, tzinfo=timezone.utc)


class LexiconVersions:
    """Normalized lexicons in one folder, numbered from 1. Publishing one leaves the others as they are."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchLog(spark, path, "token string, valence double, valid_from timestamp")

    def publish(self, lexicon: DataFrame, valid_from: datetime = ALWAYS) -> int:
        """Adds ``lexicon`` (token, valence) as a new version, for messages from ``valid_from`` on."""
        number = max(self.numbers(), default=0) + 1
        if lexicon.isEmpty():
            raise ValueError("a lexicon without entries can't be published")
        self.log.append(lexicon.select("token", "valence", F.lit(valid_from).alias("valid_from")), number)
        return number

    def numbers(self) -> list[int]:
        return self.log.numbers()

    def read(self, number: int) -> DataFrame:
        """The lexicon of one version, as the scoring jobs take it."""
        return self.log.read_batch(number).select("token", "valence")

    def valid_from(self, number: int) -> datetime:
        micros = self.log.read_batch(number).agg(F.unix_micros(F.min("valid_from"))).first()[0]
        return datetime.fromtimestamp(micros // 1_000_000, timezone.utc).replace(microsecond=micros % 1_000_000)


def revalued(entries: DataFrame) -> DataFrame:
    """Lexicon rows whose valence is the mean of their raw ratings; rows without any keep theirs."""
    ratings = F.filter("ratings", lambda r: r.isNotNull())
    mean = F.aggregate(ratings, F.lit(0.0), lambda total, r: total + r) / F.size(ratings)
    return entries.withColumn("valence", F.when(F.size(ratings) > 0, mean).otherwise(F.col("valence")))


def propose_update(
    learned: DataFrame, lexicon: DataFrame, modifiers: DataFrame, min_posts: int = 5, max_step: float = 0.5
) -> DataFrame:
    """Every token of the lexicon or of labelled posts with its old, learned and new valence.

    ``learned`` holds ``token``, ``posts`` and ``learned_valence``. A token moves towards what was learned by at most
    ``max_step``, and only if at least ``min_posts`` posts hold it. Modifiers and "but" keep their valence, as the
    scoring rules use them otherwise.
    """
    fixed = modifiers.select("token").union(modifiers.sparkSession.createDataFrame([("but",)], "token string")).distinct()
    rows = lexicon.select("token", F.col("valence").alias("old_valence")).join(learned.select("token", "posts", "learned_valence"), "token", "full")
    rows = rows.join(fixed.withColumn("fixed", F.lit(True)), "token", "left").withColumn("posts", F.coalesce("posts", F.lit(0)).cast("long"))
    start = F.coalesce("old_valence", F.lit(0.0))
    moved = F.greatest(F.least("learned_valence", start + max_step), start - max_step)
    keeps = (F.col("posts") < min_posts) | F.col("fixed").isNotNull()
    return rows.select("token", "posts", "old_valence", "learned_valence", F.when(keeps, F.col("old_valence")).otherwise(moved).alias("new_valence"))
