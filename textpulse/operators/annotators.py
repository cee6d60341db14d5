"""True labels estimated from the votes of annotators who are not equally reliable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.report import LABELS, NEGATIVE, NEUTRAL, POSITIVE
from textpulse.operators.joins import small_side
from textpulse.session import checkpoint_root

#: An annotator starts as if this many of so many earlier votes had been right.
RIGHT_BEFORE, VOTES_BEFORE = 4.0, 5.0
#: Chances that differ by no more than this are equal but for rounding.
TIED = 1e-12


def _chances(votes: DataFrame, factors: dict[str, Column]) -> DataFrame:
    """``votes`` with the chance of each class for their post: the class's factors, scaled to a sum of 1."""
    scaled = votes.select("*", *[f.alias(f"f_{c}") for c, f in factors.items()])
    total = sum(F.col(f"f_{c}") for c in LABELS)
    return scaled.select(*votes.columns, *[(F.col(f"f_{c}") / total).alias(f"p_{c}") for c in LABELS])


def _reliability(votes: DataFrame) -> DataFrame:
    """How far each annotator's votes agree with the chances, and what their posts add to the share of each class."""
    own = reduce(lambda rest, c: F.when(F.col("label") == c, F.col(f"p_{c}")).otherwise(rest), LABELS, F.lit(0.0))
    shares = [F.sum(F.col(f"p_{c}") / F.col("votes")).alias(f"s_{c}") for c in LABELS]
    agreed = (F.sum(own) + RIGHT_BEFORE) / (F.count(F.lit(1)) + VOTES_BEFORE)
    return votes.groupBy("annotator_id").agg(agreed.alias("reliability"), *shares)


def estimate_labels(votes: DataFrame, rounds: int = 20) -> DataFrame:
    """The likeliest label of each post: ``post_id``, ``votes``, ``label`` and its ``probability``.

    ``votes`` holds one ``label`` per ``post_id`` and ``annotator_id``. The chances of a post's classes start as
    their shares of its votes. Each round then rates every annotator by the chances of the
    labels they gave, and every post by its voters' ratings and the shares of the classes overall.
    Equal chances go to neutral, then positive, then negative.

    Votes stay partitioned by post through all rounds; only one row per annotator and task is shuffled.
    """
    checkpoint_root(votes.sparkSession)
    post = Window.partitionBy("post_id")
    votes = votes.select("post_id", "annotator_id", "label").repartition("post_id").sortWithinPartitions("post_id")
    votes = votes.withColumn("votes", F.count(F.lit(1)).over(post)).checkpoint()
    given = {c: F.avg((F.col("label") == c).cast("double")).over(post) for c in LABELS}
    rated = _chances(votes, given)
    for _ in range(rounds):
        annotators = _reliability(rated).checkpoint()
        shares = annotators.agg(*[F.sum(f"s_{c}").alias(c) for c in LABELS]).first()
        posts = sum(share or 0.0 for share in shares) or 1.0
        known = votes.join(small_side(annotators.select("annotator_id", "reliability")), "annotator_id").select(*votes.columns, "reliability")
        # Logarithms, less the largest of the post's classes: products over many votes would vanish.
        wrong = (1 - F.col("reliability")) / 2
        for c in LABELS:
            known = known.withColumn(f"l_{c}", F.sum(F.log(F.when(F.col("label") == c, F.col("reliability")).otherwise(wrong))).over(post))
        top = F.greatest(*[F.col(f"l_{c}") for c in LABELS])
        factors = {c: F.exp(F.col(f"l_{c}") - top) * F.lit((shares[c] or 0.0) / posts) for c in LABELS}
        rated = _chances(known, factors).select(*votes.columns, *[f"p_{c}" for c in LABELS])
    best = F.greatest(*[F.col(f"p_{c}") for c in LABELS])
    label = F.coalesce(*[F.when(F.col(f"p_{c}") >= best - TIED, F.lit(c)) for c in (NEUTRAL, POSITIVE, NEGATIVE)])
    return rated.dropDuplicates(["post_id"]).select("post_id", "votes", label.alias("label"), best.alias("probability"))
