"""Streaming jobs give the same rows as the same logic run as a batch."""

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from textpulse.functions.payload import decode_payload
from textpulse.functions.report import score4
from textpulse.plans import streams
from textpulse.plans.context import Tables
from textpulse.sources.topics import EARLIEST, FolderTopic, read_messages
from textpulse.streaming.aggregates import drop_retries
from textpulse.streaming.pipeline import await_completion, score_messages
from textpulse.streaming.report import report_lines
from textpulse.operators.records import parse_messages
from textpulse.sources.topics import decode_scored

from .compare import assert_same_rows


def _parsed_json(rows):
    return [(r.key, tuple(sorted(json.loads(r.value).items()))) for r in rows]


def test_score_stream_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    got = streams.score_post_stream(spark, sf001).collect()
    want = score_messages(t.table("post_messages"), t.scorer).collect()
    assert len(got) == t.table("post_messages").count()
    assert_same_rows(_parsed_json(got), _parsed_json(want))


def test_replay_starts_at_broker_time(spark, sf001):
    t = Tables(spark, sf001)
    got = streams.replay_post_stream(spark, sf001).collect()
    since = streams.REPLAY_START
    want = score_messages(t.table("post_messages").where(F.col("timestamp") >= F.lit(since)), t.scorer).collect()
    assert_same_rows(_parsed_json(got), _parsed_json(want))


def _minutes(t):
    """Minute windows of the whole input, grouped at once."""
    scored = t.scored().select(F.window("broker_ts", "1 minute").alias("w"), score4("sentiment_score").alias("s"))
    agg = scored.groupBy("w").agg(F.count("*").alias("n"), F.count_if(F.col("s") < -0.05).alias("neg"), F.avg("s").alias("mean"))
    return [tuple(r) for r in agg.select("w.start", "w.end", "n", "neg", "mean").collect()]


def test_minute_windows_equal_batch(spark, sf001):
    t = Tables(spark, sf001)
    got = streams.tumbling_minute_sentiment(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in got], _minutes(t))


def test_event_time_windows_cover_all(spark, sf001):
    t = Tables(spark, sf001)
    got = streams.event_time_window_counts(spark, sf001).collect()
    want = streams._five_minute_counts(streams._post_time_rows(t.table("post_messages"))).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_label_counts_equal_batch(spark, sf001):
    t = Tables(spark, sf001)
    got = streams.stream_label_counts(spark, sf001).collect()
    from textpulse.functions.report import label_sentiment

    batch = parse_messages(t.table("post_messages")).withColumn("sentiment_score", t.scorer.score("text"))
    want = batch.groupBy("platform", label_sentiment("sentiment_score").alias("label")).count().collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_report_stream_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    got = streams.report_scored_stream(spark, sf001).collect()
    want = report_lines(decode_scored(t.table("scored_messages"))).collect()
    assert sorted(r.line for r in got) == sorted(r.line for r in want)


def _latency_pairs(t):
    i = parse_messages(t.table("post_messages")).where(F.col("id").isNotNull()).alias("i")
    o = t.table("scored_messages").where(F.col("key").isNotNull()).select(decode_payload("key").alias("k"), "partition", "offset", "timestamp").alias("o")
    cond = (F.col("i.id") == F.col("o.k")) & (F.col("o.timestamp") >= F.col("i.broker_ts")) & (
        F.col("o.timestamp") <= F.col("i.broker_ts") + F.expr("INTERVAL 1 HOUR"))
    pairs = i.join(o, cond).select(
        "i.partition", "i.offset", "o.partition", "o.offset", "i.id",
        ((F.unix_micros("o.timestamp") - F.unix_micros("i.broker_ts")) / 1000.0),
    )
    return [tuple(r) for r in pairs.collect()]


def test_latency_join_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    assert_same_rows([tuple(r) for r in streams.stream_latency_join(spark, sf001).collect()], _latency_pairs(t))


def test_drop_retries_matches_greedy_rule(spark):
    t0 = datetime(2026, 5, 1)
    # made-up messages: retries seconds apart, a repeat 11 minutes later, a repeat exactly 10 minutes later
    specs = [("a", 0), ("a", 5), ("a", 600), ("a", 660), ("b", 0), ("b", 601), ("b", 1100), (None, 0), (None, 1), ("c", 30)]
    rows = []
    for off, (pid, sec) in enumerate(specs):
        value = json.dumps({"id": pid, "text": f"t{off}"}).encode() if pid else b'{"text":"x"}'
        rows.append((None, value, "posts-in", off % 2, off, t0 + timedelta(seconds=sec), 0))
    folder = tempfile.mkdtemp(prefix="topic-")
    spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    ).write.mode("append").parquet(folder)
    stream = parse_messages(read_messages(spark, FolderTopic(folder), start=EARLIEST, stream=True))
    out = os.path.join(folder + "-out", "posts")
    q = drop_retries(stream, 10).writeStream.format("parquet").option("path", out).option(
        "checkpointLocation", folder + "-out/checkpoint").trigger(availableNow=True).start()
    await_completion(q)
    got = sorted((r.id or "", r.text) for r in spark.read.parquet(out).collect())
    last, want = {}, []
    for off, (pid, sec) in sorted(enumerate(specs), key=lambda x: (x[1][1], x[0] % 2, x[0])):
        if pid is None:
            want.append(("", "x"))
        elif pid not in last or sec - last[pid] > 600:
            last[pid] = sec
            want.append((pid, f"t{off}"))
    assert got == sorted(want)


def _staged_topic(spark, sf001, parts=4):
    """The input table staged as ``parts`` files in broker-time order, as a topic grows."""
    from datetime import timezone

    t = Tables(spark, sf001)
    m = t.table("post_messages")
    folder = tempfile.mkdtemp(prefix="staged-")
    cuts = [datetime(2026, 5, 1, tzinfo=timezone.utc) + timedelta(days=8 * i) for i in range(1, parts)]
    ts = F.col("timestamp")
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts >= F.lit(lo))
        if hi is not None:
            cond = cond & (ts < F.lit(hi))
        m.where(cond).coalesce(1).write.mode("append").parquet(folder)
    return t, FolderTopic(folder, glob="*.parquet", files_per_trigger=1)


def test_multi_batch_streams_equal_batch(spark, sf001):
    from textpulse.streaming.pipeline import read_topic_folder, run_pipeline

    t, topic = _staged_topic(spark, sf001)
    assert spark.read.parquet(topic.path).count() == t.table("post_messages").count()
    run = tempfile.mkdtemp(prefix="multi-")
    sink = FolderTopic(os.path.join(run, "out"))
    await_completion(run_pipeline(spark, topic, sink, os.path.join(run, "ck"), t.scorer, {"availableNow": True}, EARLIEST))
    got = read_topic_folder(spark, sink.path).collect()
    want = score_messages(t.table("post_messages"), t.scorer).collect()
    assert_same_rows(_parsed_json(got), _parsed_json(want))


def _late_topic(spark, base_dir, order):
    """A folder of tables whose messages come in four files, by broker time backwards or by topic partition."""
    folder = tempfile.mkdtemp(prefix="late-")
    for name in ("post_messages", "scored_messages"):
        messages = Tables(spark, base_dir).table(name)
        part = F.pmod("partition", F.lit(4)) if order == "partition" else F.least(F.floor((31 - F.dayofmonth("timestamp")) / 8), F.lit(3))
        for k in range(4):
            messages.where(part == k).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    for name in ("lexicon_entries", "word_modifiers"):
        os.symlink(os.path.join(base_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("order", ["time backwards", "partition"])
def test_no_late_message_is_lost(spark, sf001, order, monkeypatch):
    """One file per micro-batch gives the results of the whole table at once."""
    folder = _late_topic(spark, sf001, order)
    monkeypatch.setattr(Tables, "topic", lambda t, name: FolderTopic(os.path.join(t.base_dir, f"{name}.parquet"), files_per_trigger=1))
    t = Tables(spark, sf001)
    assert_same_rows([tuple(r) for r in streams.tumbling_minute_sentiment(spark, folder).collect()], _minutes(t))

    hours = streams.spikes(streams.window_sums(t.scored(), "broker_ts", "1 hour")).collect()
    assert hours
    assert_same_rows([tuple(r) for r in streams.negative_spike_alerts(spark, folder).collect()], [tuple(r) for r in hours])

    counts = streams._five_minute_counts(streams._post_time_rows(t.table("post_messages"))).collect()
    assert_same_rows([tuple(r) for r in streams.event_time_window_counts(spark, folder).collect()], [tuple(r) for r in counts])

    assert_same_rows([tuple(r) for r in streams.stream_latency_join(spark, folder).collect()], _latency_pairs(t))
