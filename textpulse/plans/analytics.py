"""Jobs that summarize scored posts, documents and conversations."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions.report import NEGATIVE, POSITIVE, label_sentiment, score4
from textpulse.operators import summaries as S
from textpulse.operators.records import with_sentiment as add_score
from textpulse.operators.sequences import rolling_mean, sessions
from textpulse.plans.context import Tables


def _scored(spark: SparkSession, base_dir: str, where=None) -> DataFrame:
    return Tables(spark, base_dir).scored(where)


def sentiment_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts and mean sentiment per platform, as written."""
    return S.sentiment_by(_scored(spark, base_dir), "platform")


def sentiment_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user post counts, label counts and mean sentiment."""
    return S.sentiment_by(_scored(spark, base_dir, F.col("user").isNotNull()), "user")


def top_negative_users(spark: SparkSession, base_dir: str, k: int = 20, min_posts: int = 5) -> DataFrame:
    """The users with the highest share of negative posts among those with enough posts."""
    users = sentiment_by_user(spark, base_dir).where(F.col("posts") >= min_posts)
    users = users.withColumn("negative_share", F.col("negative") / F.col("posts"))
    order = [F.desc("negative_share"), F.desc("negative"), F.asc("user")]
    top = users.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "user", "posts", "negative", "negative_share"
    )


def label_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of positive, negative and neutral posts by broker date."""
    return S.label_shares(_scored(spark, base_dir), F.to_date("broker_ts"), "day")


def hourly_score_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean sentiment and its change from the clock hour before."""
    hourly = (
        _scored(spark, base_dir)
        .groupBy(F.date_trunc("hour", "broker_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("posts"), F.avg(score4("sentiment_score")).alias("mean_score"))
    )
    return S.change_from_previous(hourly, "hour", "mean_score", F.col("hour") + F.expr("INTERVAL 1 HOUR"))


def user_rolling_sentiment(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Each user's mean sentiment over their last ten posts, at every post."""
    rows = _scored(spark, base_dir, F.col("user").isNotNull()).select(
        "partition", "offset", "user", "broker_ts", score4("sentiment_score").alias("s")
    )
    rolled = rolling_mean(rows, "user", [F.col("broker_ts"), F.col("partition"), F.col("offset")], "s", size)
    return rolled.select("partition", "offset", "user", "n", "rolling_mean")


FIRST_WEEK = (datetime(2026, 5, 1, tzinfo=timezone.utc), datetime(2026, 5, 8, tzinfo=timezone.utc))
LAST_WEEK = (datetime(2026, 5, 25, tzinfo=timezone.utc), datetime(2026, 6, 1, tzinfo=timezone.utc))


def user_sentiment_shift(
    spark: SparkSession, base_dir: str, first=FIRST_WEEK, last=LAST_WEEK, min_posts: int = 3, min_shift: float = 0.3
) -> DataFrame:
    """Users whose mean sentiment moved strongly between two weeks."""
    ts = F.col("broker_ts")
    in_first = (ts >= F.lit(first[0])) & (ts < F.lit(first[1]))
    in_last = (ts >= F.lit(last[0])) & (ts < F.lit(last[1]))
    # Only the two weeks are parsed and scored; the time filter reaches the scan.
    rows = _scored(spark, base_dir, F.col("user").isNotNull() & (in_first | in_last))
    s = score4("sentiment_score")
    per_user = rows.groupBy("user").agg(
        F.count_if(in_first).alias("_n1"),
        F.avg(F.when(in_first, s)).alias("first_mean"),
        F.count_if(in_last).alias("_n2"),
        F.avg(F.when(in_last, s)).alias("last_mean"),
    )
    return (
        per_user.where((F.col("_n1") >= min_posts) & (F.col("_n2") >= min_posts))
        .withColumn("shift", F.col("last_mean") - F.col("first_mean"))
        .where(F.abs("shift") >= min_shift)
        .select("user", "first_mean", "last_mean", "shift")
    )


def user_session_sentiment(spark: SparkSession, base_dir: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Each user's posts grouped into sessions split by 30 idle minutes."""
    rows = _scored(spark, base_dir, F.col("user").isNotNull()).select(
        "user", "broker_ts", "partition", "offset", score4("sentiment_score").alias("s")
    )
    found = sessions(rows, "user", "broker_ts", [F.col("partition"), F.col("offset")], "s", gap_seconds)
    return found.select("user", "session_start", "session_end", "posts", F.col("mean").alias("mean_score"))


def sliding_window_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-minute windows every five minutes: posts and mean sentiment per platform."""
    rows = _scored(spark, base_dir)
    agg = rows.groupBy(F.window("broker_ts", "10 minutes", "5 minutes").alias("w"), "platform").agg(
        F.count(F.lit(1)).alias("posts"), F.avg(score4("sentiment_score")).alias("mean_score")
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "platform", "posts", "mean_score")


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post counts in twenty equal score bins over [-1, 1]."""
    return S.score_histogram(_scored(spark, base_dir))


def length_vs_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, mean sentiment and positive share per text length bucket."""
    rows = _scored(spark, base_dir)
    return rows.groupBy(S.length_bucket("text").alias("bucket")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(score4("sentiment_score")).alias("mean_score"),
        F.avg((label_sentiment("sentiment_score") == POSITIVE).cast("double")).alias("positive_share"),
    )


def most_polar_posts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten most strongly scored posts of each broker day."""
    rows = _scored(spark, base_dir, F.col("id").isNotNull()).withColumn("day", F.to_date("broker_ts"))
    order = [F.abs(F.col("sentiment_score")).desc(), F.col("partition").asc(), F.col("offset").asc()]
    top = S.top_per_group(rows, "day", order, k)
    return top.select("day", F.col("rank").cast("int"), "partition", "offset", "id", "sentiment_score")


def score_quantiles_by_platform(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile score per platform."""
    rows = _scored(spark, base_dir)
    q = F.percentile_approx(score4("sentiment_score"), [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("platform").agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
    return agg.select("platform", "posts", *[F.col("q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def distinct_users_per_hour_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct posting users per broker hour."""
    rows = Tables(spark, base_dir).parsed().where(F.col("user").isNotNull())
    return rows.groupBy(F.date_trunc("hour", "broker_ts").alias("hour")).agg(
        F.approx_count_distinct("user", rsd).alias("users")
    )


def hot_user_share(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users that account for at least one percent of all input messages."""
    parsed = Tables(spark, base_dir).parsed()
    total = parsed.count()
    per_user = parsed.where(F.col("user").isNotNull()).groupBy("user").agg(F.count(F.lit(1)).alias("messages"))
    share = F.col("messages") / F.lit(total) if total else F.lit(None).cast("double")
    return per_user.withColumn("share", share).where(F.col("share") >= min_share)


def _scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return add_score(t.table("documents").select("doc_id", "lang", "source", "text"), t.scorer)


def documents_sentiment_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sentiment and label counts of shared documents per language and source."""
    docs = _scored_documents(spark, base_dir)
    label = label_sentiment("sentiment_score")
    return docs.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"),
        F.avg(score4("sentiment_score")).alias("mean_score"),
        F.count_if(label == POSITIVE).alias("positive"),
        F.count_if(label == NEGATIVE).alias("negative"),
    )


def _scored_turns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return add_score(t.table("conversations").select("conv_id", "turn", "role", "text"), t.scorer)


def conversation_role_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sentiment and negative share per conversation role."""
    turns = _scored_turns(spark, base_dir)
    n = F.count(F.lit(1))
    return turns.groupBy("role").agg(
        n.alias("turns"),
        F.avg(score4("sentiment_score")).alias("mean_score"),
        (F.count_if(label_sentiment("sentiment_score") == NEGATIVE) / n).alias("negative_share"),
    )


def conversation_sentiment_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """How sentiment moves from the first to the last turn of each conversation."""
    turns = _scored_turns(spark, base_dir).where(F.col("turn").isNotNull())
    per_turn = turns.groupBy("conv_id", "turn").agg(F.avg(score4("sentiment_score")).alias("score"))
    return S.first_last_change(per_turn, "conv_id", "turn", "score")
