"""Human sentiment labels: votes, majorities, agreement and scorer evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.report import LABELS, NEGATIVE, NEUTRAL, POSITIVE, score4
from textpulse.operators.lexicon import normalize_token


def votes(labels: DataFrame) -> DataFrame:
    """One vote per (post, annotator): their latest valid label.

    Labels are trimmed and lower-cased; anything but positive, negative or
    neutral is ignored. Ties at the same time take the smallest label.
    """
    clean = labels.select("post_id", "annotator_id", "labeled_at", normalize_token("label").alias("label")).where(
        F.col("label").isin(*LABELS)
    )
    order = F.struct((-F.unix_micros("labeled_at")).alias("t"), F.col("label").alias("l"))
    return clean.groupBy("post_id", "annotator_id").agg(F.min_by("label", order).alias("label"))


def majority(vote_rows: DataFrame) -> DataFrame:
    """Per post: vote count, the majority label (null on a tie for most) and agreement."""
    counts = vote_rows.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("votes"),
        *[F.count_if(F.col("label") == lab).alias(f"_{lab}") for lab in LABELS],
    )
    top = F.greatest(*[F.col(f"_{lab}") for lab in LABELS])
    n_top = sum((F.col(f"_{lab}") == top).cast("int") for lab in LABELS)
    winner = F.coalesce(*[F.when(F.col(f"_{lab}") == top, F.lit(lab)) for lab in LABELS])
    return counts.select(
        "post_id",
        "votes",
        F.when(n_top == 1, winner).alias("majority"),
        (top / F.col("votes")).alias("agreement"),
    )


def disagreements(vote_rows: DataFrame) -> DataFrame:
    """Posts whose votes hold two or more distinct labels."""
    return (
        vote_rows.groupBy("post_id")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("votes"))
        .where(F.size("labels") >= 2)
    )


def annotator_agreement(vote_rows: DataFrame) -> DataFrame:
    """Per annotator: votes on posts with two or more votes and a majority, and
    the share of those votes that equal the majority."""
    m = majority(vote_rows).where((F.col("votes") >= 2) & F.col("majority").isNotNull()).select("post_id", "majority")
    return (
        vote_rows.join(m, "post_id")
        .groupBy("annotator_id")
        .agg(F.count(F.lit(1)).alias("votes"), F.avg((F.col("label") == F.col("majority")).cast("double")).alias("agreement"))
    )


def latest_post_rows(posts: DataFrame, extra: tuple[str, ...] = ("platform",)) -> DataFrame:
    """One row per post id: the one with the largest timestamp.

    Null timestamps come last; ties go to the smallest text, null text last.
    """
    order = F.struct(
        F.col("timestamp").isNull().alias("a"),
        (-F.col("timestamp")).alias("b"),
        F.col("text").isNull().alias("c"),
        F.col("text").alias("d"),
    )
    chosen = F.min_by(F.struct("text", *extra), order)
    return posts.groupBy("id").agg(chosen.alias("_r")).select("id", "_r.*")


def labelled_posts(posts: DataFrame, labels: DataFrame, extra: tuple[str, ...] = ("platform",)) -> DataFrame:
    """Posts with a human majority label: id, text, the ``extra`` columns and ``human``."""
    m = majority(votes(labels)).where(F.col("majority").isNotNull())
    m = m.select(F.col("post_id").alias("id"), F.col("majority").alias("human"))
    # Only labelled posts are grouped; the others never enter that shuffle.
    return latest_post_rows(posts.join(m.select("id"), "id", "left_semi"), extra).join(m, "id")


def confusion(evaluated: DataFrame) -> DataFrame:
    """Counts of (human, predicted) label pairs."""
    return evaluated.groupBy("human", "predicted").agg(F.count(F.lit(1)).alias("posts"))


def accuracy_by(evaluated: DataFrame, key: str) -> DataFrame:
    ok = (F.col("human") == F.col("predicted")).cast("long")
    return evaluated.groupBy(key).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(ok).alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("posts"))


def best_threshold(evaluated: DataFrame, steps: int = 50, step: float = 0.01) -> DataFrame:
    """The neutral-band threshold t in 0, step, ..., steps*step that best matches humans.

    For one post the thresholds that label it correctly form one contiguous
    range of steps (t below the score for positive, below minus the score
    for negative, at least its magnitude for neutral). Each post therefore
    adds +1 at the start of its range and -1 after its end, and a running sum
    over the few steps gives the number correct at every t. Scores and
    thresholds are compared in exact integer units of 0.0001.
    """
    unit = int(round(step * 10000))
    s = F.round(score4("sentiment_score") * 10000).cast("long")
    hi_pos = F.floor((s - 1) / unit)
    hi_neg = F.floor((-s - 1) / unit)
    lo_neu = F.ceil(F.abs(s) / unit)
    h = F.col("human")
    lo = F.when(h == NEUTRAL, lo_neu).otherwise(F.lit(0))
    hi = F.when(h == POSITIVE, hi_pos).when(h == NEGATIVE, hi_neg).otherwise(F.lit(steps))
    hi = F.least(hi, F.lit(steps))
    ranges = evaluated.select(lo.alias("lo"), hi.alias("hi")).where(F.col("lo") <= F.col("hi"))
    events = ranges.select(F.explode(F.array(
        F.struct(F.col("lo").alias("k"), F.lit(1).alias("d")),
        F.struct((F.col("hi") + 1).alias("k"), F.lit(-1).alias("d")),
    )).alias("e")).select("e.*")
    delta = events.groupBy("k").agg(F.sum("d").alias("d"))
    spark = evaluated.sparkSession
    n = evaluated.count()
    grid = spark.range(steps + 1).select(F.col("id").alias("k"))
    # One row per threshold step (51 by default): a global window here is tiny.
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    per_t = grid.join(delta, "k", "left").select(
        "k", F.sum(F.coalesce("d", F.lit(0))).over(w).alias("correct")
    )
    best = per_t.orderBy(F.desc("correct"), F.asc("k")).limit(1)
    return best.select(
        F.round(F.col("k") * step, 2).alias("threshold"),
        (F.col("correct") / F.lit(n) if n else F.lit(None).cast("double")).alias("accuracy"),
        F.lit(n).cast("long").alias("posts"),
    )
