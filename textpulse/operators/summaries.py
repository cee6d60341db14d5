"""Aggregate summaries of scored posts.

Every summary is a single grouped aggregation with map-side partial
aggregation, so a hot group (one user, platform or day holding a large share
of the rows) is combined in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.report import NEGATIVE, NEUTRAL, POSITIVE, label_sentiment, score4


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def label_counts(score: str = "sentiment_score") -> list[Column]:
    """posts, positive, negative, neutral and mean_score of a group's scores."""
    label = label_sentiment(score)
    return [
        F.count(F.lit(1)).alias("posts"),
        _count_if(label == POSITIVE).alias("positive"),
        _count_if(label == NEGATIVE).alias("negative"),
        _count_if(label == NEUTRAL).alias("neutral"),
        F.avg(score4(score)).alias("mean_score"),
    ]


def sentiment_by(scored: DataFrame, *keys: str) -> DataFrame:
    """Label counts and mean score per group; null keys form their own group."""
    return scored.groupBy(*keys).agg(*label_counts())


def label_shares(scored: DataFrame, key: Column, name: str) -> DataFrame:
    """Share of each label among the posts of each group."""
    label = label_sentiment("sentiment_score")
    n = F.count(F.lit(1))
    return scored.groupBy(key.alias(name)).agg(
        n.alias("posts"),
        (_count_if(label == POSITIVE) / n).alias("positive_share"),
        (_count_if(label == NEGATIVE) / n).alias("negative_share"),
        (_count_if(label == NEUTRAL) / n).alias("neutral_share"),
    )


def change_from_previous(per_step: DataFrame, key: str, value: str, step: Column) -> DataFrame:
    """Adds ``change``: value minus the value of the step just before, if present.

    The previous step is found by an equi-join on the shifted key, so no
    single-partition window is needed however many steps there are.
    """
    prev = per_step.select((step).alias(key), F.col(value).alias("_prev"))
    return per_step.join(prev, key, "left").withColumn("change", F.col(value) - F.col("_prev")).drop("_prev")


def score_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Post counts in equal bins over [-1, 1], empty bins included.

    Binning uses the integer ten-thousandths of the 4-decimal score, so bin
    edges are exact; a score of exactly 1 falls in the top bin.
    """
    width = 20000 // bins
    units = F.round(score4("sentiment_score") * 10000).cast("long")
    b = F.least(F.floor((units + 10000) / width), F.lit(bins - 1)).cast("int")
    counts = scored.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("posts"))
    spark = scored.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            F.round(F.lit(-1.0) + F.col("bin") * (2.0 / bins), 6).alias("bin_low"),
            F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts"),
        )
    )


def length_bucket(text: str | Column) -> Column:
    """Length class of a text by code points; null counts as empty."""
    n = F.coalesce(F.length(F.col(text) if isinstance(text, str) else text), F.lit(0))
    return (
        F.when(n == 0, "empty")
        .when(n <= 50, "short")
        .when(n <= 140, "medium")
        .when(n <= 1000, "long")
        .otherwise("huge")
    )


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, with their rank.

    Spark turns a row_number filter into a per-task partial top-k before the
    shuffle, so a large group never ships more than k rows per task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def first_last_change(per_turn: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Per key: number of steps, first and last value by ``order``, min, mean, change."""
    return (
        per_turn.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("turns"),
            F.min_by(value, order).alias("first_score"),
            F.max_by(value, order).alias("last_score"),
            F.min(value).alias("min_score"),
            F.avg(value).alias("mean_score"),
        )
        .withColumn("change", F.col("last_score") - F.col("first_score"))
    )
