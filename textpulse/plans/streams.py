"""Streaming jobs, each run to the end of its input and returned as a table.

Every job reads its topic as a stream with an ``availableNow`` trigger, keeps
its progress in a new checkpoint under the session's checkpoint folder, and
returns what it wrote, read back.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.payload import decode_payload
from textpulse.functions.report import NEGATIVE, label_sentiment, score4
from textpulse.operators.batchlog import BatchLog
from textpulse.operators.evaluation import distinctive_words
from textpulse.operators.lexicon import load_lexicon
from textpulse.operators.lexicon_versions import LexiconVersions, revalued
from textpulse.operators.records import parse_messages, with_sentiment
from textpulse.operators.tables import append_new
from textpulse.plans.context import Tables
from textpulse.session import run_folder
from textpulse.sources.topics import EARLIEST, FolderTopic, read_messages
from textpulse.streaming import aggregates as A
from textpulse.streaming.pipeline import VERSIONED_SCORES, await_completion, read_topic_folder, replay_pipeline, run_pipeline, score_with_versions
from textpulse.streaming.report import read_report, write_report

AVAILABLE_NOW = {"availableNow": True}


def _stream(t: Tables, name: str) -> DataFrame:
    return read_messages(t.spark, t.topic(name), start=EARLIEST, stream=True)


def score_post_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every input message as a stream and publishes one keyed JSON message each."""
    t = Tables(spark, base_dir)
    run = run_folder(spark, "score_post_stream")
    sink = FolderTopic(os.path.join(run, "topic"))
    q = run_pipeline(
        spark, t.topic("post_messages"), sink, os.path.join(run, "checkpoint"), t.scorer,
        trigger=AVAILABLE_NOW, start=EARLIEST, scoring_partitions=spark.sparkContext.defaultParallelism,
    )
    await_completion(q)
    return read_topic_folder(spark, sink.path)


REPLAY_START = datetime(2026, 5, 20, tzinfo=timezone.utc)


def replay_post_stream(spark: SparkSession, base_dir: str, since: datetime = REPLAY_START) -> DataFrame:
    """Reprocesses the input topic from a broker time into a new sink and checkpoint."""
    t = Tables(spark, base_dir)
    run = run_folder(spark, "replay_post_stream")
    sink = FolderTopic(os.path.join(run, "topic"))
    q = replay_pipeline(
        spark, t.topic("post_messages"), sink, os.path.join(run, "checkpoint"), t.scorer, since,
        trigger=AVAILABLE_NOW, scoring_partitions=spark.sparkContext.defaultParallelism,
    )
    await_completion(q)
    return read_topic_folder(spark, sink.path)


def report_scored_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reads the scored topic as a stream and appends one report line per message."""
    t = Tables(spark, base_dir)
    run = run_folder(spark, "report_scored_stream")
    path = os.path.join(run, "report")
    q = write_report(spark, t.topic("scored_messages"), path, os.path.join(run, "checkpoint"), AVAILABLE_NOW, start=EARLIEST)
    await_completion(q)
    return read_report(spark, path)


def stream_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of messages per platform and label over the input stream."""
    t = Tables(spark, base_dir)
    run = run_folder(spark, "stream_label_counts")
    scored = parse_messages(_stream(t, "post_messages")).withColumn("sentiment_score", t.scorer.score("text"))
    labelled = scored.select("platform", label_sentiment("sentiment_score").alias("label"))
    log = os.path.join(run, "changelog")
    await_completion(A.running_counts(spark, labelled, ["platform", "label"], log, os.path.join(run, "checkpoint")))
    return A.latest_counts(spark, log, ["platform", "label"])


def _scored_stream(t: Tables) -> DataFrame:
    return with_sentiment(parse_messages(_stream(t, "post_messages")), t.scorer)


def window_sums(rows: DataFrame, time: str, width: str) -> DataFrame:
    """Posts, negative posts and the sum of scores, in units of 0.0001, of scored rows per time window."""
    return rows.groupBy(F.window(time, width).alias("w")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(label_sentiment("sentiment_score") == NEGATIVE).alias("negative"),
        F.sum(F.round(score4("sentiment_score") * 10_000).cast("long")).alias("score_units"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "posts", "negative", "score_units")


WINDOW_SUMS = "window_start timestamp, window_end timestamp, posts long, negative long, score_units long"


def _final_sums(spark: SparkSession, job: str, stream: DataFrame, partial: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """The sums of every window once the stream has reached the end of its input."""
    run = run_folder(spark, job)
    log = BatchLog(spark, os.path.join(run, "sums"), schema)
    await_completion(A.add_partial_sums(stream, partial, log, os.path.join(run, "checkpoint")))
    return A.add_up(log.read(), ["window_start", "window_end"])


def tumbling_minute_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute counts, negative counts and mean sentiment on the input stream; late messages count too."""
    stream = _scored_stream(Tables(spark, base_dir))
    sums = _final_sums(spark, "tumbling_minute_sentiment", stream, lambda rows: window_sums(rows, "broker_ts", "1 minute"), WINDOW_SUMS)
    return sums.select("window_start", "window_end", "posts", "negative", (F.col("score_units") / 10_000 / F.col("posts")).alias("mean_score"))


def _post_time_rows(messages: DataFrame) -> DataFrame:
    p = parse_messages(messages)
    micros = (F.col("timestamp") * 1_000_000).try_cast("long")
    return p.select(F.timestamp_micros(micros).alias("event_ts")).where(F.col("event_ts").isNotNull())


def _five_minute_counts(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy(F.window("event_ts", "5 minutes").alias("w")).agg(F.count(F.lit(1)).alias("posts"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "posts")


def event_time_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute post counts by post time. Posts of any lateness count, and none in the future closes a window early."""
    stream = _post_time_rows(_stream(Tables(spark, base_dir), "post_messages"))
    schema = "window_start timestamp, window_end timestamp, posts long"
    return _final_sums(spark, "event_time_window_counts", stream, _five_minute_counts, schema)


def spikes(sums: DataFrame, min_posts: int = 5, min_share: float = 0.5) -> DataFrame:
    """The windows with enough posts of which at least ``min_share`` are negative."""
    share = (F.col("negative") / F.col("posts")).alias("negative_share")
    rows = sums.select("window_start", "posts", "negative", share)
    return rows.where((F.col("posts") >= min_posts) & (F.col("negative_share") >= min_share))


def negative_spike_alerts(spark: SparkSession, base_dir: str, min_posts: int = 5, min_share: float = 0.5) -> DataFrame:
    """One alert per broker hour in which negative posts reach half of the traffic."""
    stream = _scored_stream(Tables(spark, base_dir))
    sums = _final_sums(spark, "negative_spike_alerts", stream, lambda rows: window_sums(rows, "broker_ts", "1 hour"), WINDOW_SUMS)
    alerts = os.path.join(run_folder(spark, "negative_spike_alerts"), "alerts")
    append_new(spikes(sums, min_posts, min_share), alerts, ["window_start"])
    return spark.read.parquet(alerts)


def explain_negative_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the negative posts of each spike hour use more than negative posts usually do."""
    t = Tables(spark, base_dir)
    path = os.path.join(run_folder(spark, "explain_negative_spikes"), "scored")
    # Scored once; of other than negative posts only the count matters.
    negative = label_sentiment("sentiment_score") == NEGATIVE
    rows = t.scored().select("broker_ts", "sentiment_score", F.when(negative, F.col("text")).alias("text"))
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    found = spikes(window_sums(rows, "broker_ts", "1 hour"))
    return distinctive_words(rows.where(negative).select(F.date_trunc("hour", "broker_ts").alias("window_start"), "text"), found)


LEXICON_CHANGE = datetime(2026, 5, 16, tzinfo=timezone.utc)


def swap_lexicon_in_stream(spark: SparkSession, base_dir: str, change: datetime = LEXICON_CHANGE) -> DataFrame:
    """Scores the input stream with a lexicon that is replaced at a broker time, and tells which version scored what."""
    t = Tables(spark, base_dir)
    run = run_folder(spark, "swap_lexicon_in_stream")
    versions = LexiconVersions(spark, os.path.join(run, "lexicon"))
    versions.publish(t.lexicon())
    versions.publish(load_lexicon(revalued(t.table("lexicon_entries"))), change)
    output = BatchLog(spark, os.path.join(run, "scores"), VERSIONED_SCORES)
    stream = _stream(t, "post_messages")
    await_completion(score_with_versions(stream, versions, t.modifiers(), output, os.path.join(run, "checkpoint"), AVAILABLE_NOW))
    return output.read()


def dedupe_stream_within_watermark(spark: SparkSession, base_dir: str, minutes: int = 10) -> DataFrame:
    """Drops producer retries (repeats of a post id within ten minutes) from the input stream."""
    t = Tables(spark, base_dir)
    run = run_folder(spark, "dedupe_stream_within_watermark")
    kept = A.drop_retries(parse_messages(_stream(t, "post_messages")), minutes)
    path = os.path.join(run, "posts")
    q = kept.writeStream.format("parquet").option("path", path).option("checkpointLocation", os.path.join(run, "checkpoint"))
    await_completion(q.outputMode("append").trigger(availableNow=True).start())
    return spark.read.schema(kept.schema).parquet(path)


def arrivals(messages: DataFrame, answer: bool) -> DataFrame:
    """Messages of either topic by post id: the parsed id of an input message, the key of an output message."""
    if answer:
        rows = messages.select(decode_payload("key").alias("id"), "partition", "offset", F.col("timestamp").alias("at"))
    else:
        rows = parse_messages(messages).select("id", "partition", "offset", F.col("broker_ts").alias("at"))
    return rows.where("id is not null").select("id", F.lit(answer).alias("answer"), "partition", "offset", "at")


def stream_latency_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input and output messages of the same post joined as streams, with their delay."""
    t = Tables(spark, base_dir)
    run = run_folder(spark, "stream_latency_join")
    both = arrivals(_stream(t, "post_messages"), False).union(arrivals(_stream(t, "scored_messages"), True))
    seen, pairs = BatchLog(spark, os.path.join(run, "seen"), A.ARRIVALS), BatchLog(spark, os.path.join(run, "pairs"), A.PAIRS)
    await_completion(A.add_latency_pairs(both, seen, pairs, os.path.join(run, "checkpoint")))
    return pairs.read()
