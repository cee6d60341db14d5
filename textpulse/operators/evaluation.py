"""Comparing predicted labels with human ones, and explaining what negative posts are about."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.functions.report import LABELS, POSITIVE, score4
from textpulse.operators.joins import small_side
from textpulse.operators.tokens import message_tokens


def precision_and_recall(predicted: DataFrame, models: list[str]) -> DataFrame:
    """One row per model and label, also for labels that never occur.

    ``predicted`` holds ``model``, ``human`` and ``predicted`` per model and post. ``posts`` have the label, ``predicted`` were
    given it, ``correct`` both; precision and recall are null where they would divide by 0.
    """
    same = (F.col("human") == F.col("predicted")).cast("long")
    sides = F.array(
        F.struct(F.col("human").alias("label"), F.lit(1).alias("posts"), F.lit(0).alias("predicted"), same.alias("correct")),
        F.struct(F.col("predicted").alias("label"), F.lit(0).alias("posts"), F.lit(1).alias("predicted"), F.lit(0).cast("long").alias("correct")),
    )
    names = ["posts", "predicted", "correct"]
    counted = predicted.select("model", F.inline(sides)).groupBy("model", "label").agg(*[F.sum(c).alias(c) for c in names])
    every = predicted.sparkSession.createDataFrame([(m, c) for m in models for c in LABELS], "model string, label string")
    rows = every.join(counted, ["model", "label"], "left").select("model", "label", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names])
    return rows.withColumns({"precision": F.try_divide("correct", "predicted"), "recall": F.try_divide("correct", "posts")})


def calibrate(evaluated: DataFrame, score: str = "sentiment_score") -> DataFrame:
    """For each score that occurs, how likely annotators are to call a post with it positive.

    ``probability`` is the function of the score that never falls and is closest to the posts' human labels in
    least squares. Scores have four decimals, so at most 20,001 rows take part in the fit, however many posts there are.
    """
    positive = (F.col("human") == POSITIVE).cast("double")
    spark = evaluated.sparkSession
    per_score = evaluated.groupBy((score4(score) + 0.0).alias("sentiment_score")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg(positive).alias("positive_share")
    )
    rows = per_score.collect()
    per_score = spark.createDataFrame(rows, per_score.schema)
    if not rows:
        return per_score.withColumn("probability", F.lit(None).cast("double"))
    fit = IsotonicRegression(featuresCol="sentiment_score", labelCol="positive_share", weightCol="_weight", predictionCol="probability")
    return fit.fit(per_score.withColumn("_weight", F.col("posts").cast("double"))).transform(per_score)


def distinctive_words(negative: DataFrame, spikes: DataFrame) -> DataFrame:
    """For each spike and word, how much more negative posts use the word than negative posts outside all spikes do.

    ``negative`` holds ``window_start`` and ``text`` of negative posts, ``spikes`` the ``window_start`` of the spikes. A word
    counts once per post. ``usual_share`` is null without posts outside the spikes; ``lift`` also where it is 0.
    """
    marks = small_side(spikes.select(F.col("window_start").alias("spike")).distinct())
    rows = negative.join(marks, F.col("window_start") == F.col("spike"), "left").select("spike", "text")
    totals = rows.groupBy("spike").agg(F.count(F.lit(1)).alias("total"))
    words = message_tokens(rows, "text", keep=("spike",), distinct=True).groupBy("spike", "token").agg(F.count(F.lit(1)).alias("posts"))
    outside = totals.where("spike is null").first()
    usual = words.where("spike is null").select("token", F.col("posts").alias("usual_posts"))
    rows = words.where("spike is not null").join(small_side(totals.where("spike is not null")), "spike").join(usual, "token", "left")
    usual_share = F.coalesce("usual_posts", F.lit(0)) / F.lit(float(outside.total)) if outside else F.lit(None).cast("double")
    rows = rows.select(F.col("spike").alias("window_start"), "token", "posts", (F.col("posts") / F.col("total")).alias("share"), usual_share.alias("usual_share"))
    return rows.withColumn("lift", F.try_divide("share", "usual_share"))
