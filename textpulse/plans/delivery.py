"""Jobs that check input quality and delivery between the two topics."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textpulse.functions.payload import decode_payload, parse_payload
from textpulse.operators import delivery as D
from textpulse.operators.records import with_sentiment
from textpulse.operators.tables import ScoreTable, export_by_day
from textpulse.plans.context import Tables
from textpulse.schemas import POST_FIELDS
from textpulse.session import run_folder
from textpulse.sources.topics import FolderTopic
from textpulse.streaming.pipeline import append_missing_scores


def _validated(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.validate_messages(Tables(spark, base_dir).parsed())


def quarantine_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Splits input messages into clean posts and a quarantine with reasons.

    Messages are validated in one pass and written once, partitioned by
    status; the clean table (parsed posts) and the quarantine table (reason
    and payload) are then written from that output, so the payloads are
    parsed only once. The quarantine is returned.
    """
    run = run_folder(spark, "quarantine_bad_messages")
    validated = _validated(spark, base_dir).withColumn(
        "status", F.when(F.col("reason") == D.OK, "clean").otherwise("quarantine")
    )
    staged = os.path.join(run, "validated")
    validated.select("partition", "offset", *POST_FIELDS, "reason", "payload", "status").write.partitionBy("status").parquet(staged)
    checked = spark.read.parquet(staged)
    checked.where(F.col("status") == "clean").select("partition", "offset", *POST_FIELDS).write.parquet(os.path.join(run, "clean"))
    checked.where(F.col("status") == "quarantine").select("partition", "offset", "reason", "payload").write.parquet(
        os.path.join(run, "quarantine")
    )
    return spark.read.parquet(os.path.join(run, "quarantine"))


def payload_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input messages per validation outcome, with their share."""
    return D.outcome_counts(_validated(spark, base_dir))


def sentiment_by_client_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, validation outcomes and mean sentiment per version that the producer wrote into its messages."""
    t = Tables(spark, base_dir)
    version = parse_payload("payload", T.StructType([T.StructField("client_version", T.StringType())]))["client_version"]
    messages = D.validate_messages(t.parsed()).select("text", "reason", version.alias("client_version"))
    return D.outcomes_by(with_sentiment(messages, t.scorer), "client_version")


def schema_drift_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON keys in input messages that the post schema does not know."""
    return D.unknown_keys(Tables(spark, base_dir).table("post_messages"))


def dedupe_posts_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """One post per id from its earliest message, with the number of copies."""
    return D.first_message_per_id(Tables(spark, base_dir).parsed())


def duplicate_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post ids delivered more than once and whether their copies agree."""
    return D.duplicate_ids(Tables(spark, base_dir).parsed())


def late_post_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose post time is far behind or ahead of broker time."""
    return D.late_posts(Tables(spark, base_dir).parsed())


def partition_offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing offsets in each partition of the input topic."""
    return D.offset_gaps(Tables(spark, base_dir).table("post_messages"))


RECONCILE_CUTOFF = datetime(2026, 5, 13, tzinfo=timezone.utc)


def reconcile_input_output(spark: SparkSession, base_dir: str, cutoff: datetime = RECONCILE_CUTOFF) -> DataFrame:
    """Ids whose input messages before the cutoff differ in number from their outputs."""
    t = Tables(spark, base_dir)
    inputs = t.parsed().where((F.col("broker_ts") < F.lit(cutoff)) & F.col("id").isNotNull()).select("id")
    outputs = t.table("scored_messages").where(F.col("key").isNotNull()).select(decode_payload("key").alias("id"))
    return D.reconcile(inputs, outputs)


def compact_scored_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest message per (partition, key) of the scored topic."""
    return D.compact(Tables(spark, base_dir).table("scored_messages"))


def throughput_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and bytes per minute on the input and output topics."""
    t = Tables(spark, base_dir)
    cols = ["topic", "timestamp", "value"]
    both = t.table("post_messages").select(*cols).unionByName(t.table("scored_messages").select(*cols))
    return D.throughput(both, "minute")


def _answers(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    t = Tables(spark, base_dir)
    ins = D.first_arrival(t.parsed(), F.col("id"), "broker_ts", "in_at")
    outs = D.first_arrival(t.table("scored_messages"), decode_payload("key"), "timestamp", "out_at")
    return ins.join(outs, "id", how).withColumn("latency_ms", D.latency_ms("in_at", "out_at"))


def end_to_end_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per post, the time from its first input message to its first scored message."""
    return _answers(spark, base_dir, "inner")


def latency_target_report(spark: SparkSession, base_dir: str, target_ms: float = 500.0) -> DataFrame:
    """Posts per day that were answered within the latency target, later, or never."""
    posts = _answers(spark, base_dir, "left").groupBy(F.to_date("in_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("latency_ms") < target_ms).alias("on_time"),
        F.count_if(F.col("latency_ms") >= target_ms).alias("late"),
        F.count_if(F.col("latency_ms").isNull()).alias("unanswered"),
    )
    return posts.withColumn("on_time_share", F.col("on_time") / F.col("posts"))


def scoring_backlog_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that still wait for their score at the end of each minute, to see when scoring falls behind."""
    return D.backlog(_answers(spark, base_dir, "left"))


def backfill_missing_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores the posts that never got an output message and appends them to a copy of the scored topic."""
    t = Tables(spark, base_dir)
    run = run_folder(spark, "backfill_missing_scores")
    topic = FolderTopic(os.path.join(run, "topic"))
    t.table("scored_messages").write.parquet(topic.path)
    return append_missing_scores(t.table("post_messages"), topic, t.scorer, os.path.join(run, "missing"))


def latency_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median, 95th and 99th percentile end-to-end latency."""
    lat = end_to_end_latency(spark, base_dir)
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = lat.groupBy(F.to_date("in_at").alias("day")).agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
    return agg.select("day", "posts", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50_ms", "p95_ms", "p99_ms"))])


UPSERT_SPLIT = datetime(2026, 5, 16, tzinfo=timezone.utc)


def upsert_scores_table(spark: SparkSession, base_dir: str, split: datetime = UPSERT_SPLIT) -> DataFrame:
    """Merges scored posts into a table keyed by id in two batches; the latest message wins."""
    t = Tables(spark, base_dir)
    table = ScoreTable(spark, os.path.join(run_folder(spark, "upsert_scores_table"), "scores"))
    for batch in (F.col("broker_ts") < F.lit(split), F.col("broker_ts") >= F.lit(split)):
        table.merge(t.scored(F.col("id").isNotNull() & batch))
    return table.read().select(*POST_FIELDS, "sentiment_score", "updated_at")


def export_scored_posts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes scored posts into a folder partitioned by broker day and reads it back."""
    t = Tables(spark, base_dir)
    rows = t.scored().select("partition", "offset", *POST_FIELDS, "sentiment_score", F.to_date("broker_ts").alias("day"))
    path = os.path.join(run_folder(spark, "export_scored_posts_daily"), "scored_by_day")
    export_by_day(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
