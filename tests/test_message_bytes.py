"""What is written to topics comes back: null, empty and raw bytes, backfilled answers. All rows are made up."""

import json
import os
import tempfile
from datetime import datetime, timedelta

from textpulse.functions.sentiment import Scorer
from textpulse.sources.topics import EARLIEST, FolderTopic, publish_posts, read_messages, read_scored, write_messages
from textpulse.streaming.pipeline import append_missing_scores, await_completion

from .compare import assert_same_rows

MESSAGES = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
BYTES = [None, b"", b"\x00\xff\xfe", "é😀".encode(), b" x "]


def _folder(name):
    return os.path.join(tempfile.mkdtemp(prefix="topic-"), name)


def test_written_messages_keep_their_bytes(spark):
    rows = [(k, v) for k in BYTES for v in BYTES]
    df = spark.createDataFrame(rows, "key binary, value binary")
    batch, stream = FolderTopic(_folder("batch")), FolderTopic(_folder("stream"))
    write_messages(df, batch)
    source = read_messages(spark, FolderTopic(batch.path, glob="*.parquet"), start=EARLIEST)
    await_completion(write_messages(source, stream, stream.path + "-checkpoint", {"availableNow": True}))
    for topic in (batch, stream):
        got = read_messages(spark, topic, start=EARLIEST, stream=False).collect()
        plain = [tuple(None if x is None else bytes(x) for x in (r.key, r.value)) for r in got]
        assert sorted(plain, key=repr) == sorted(rows, key=repr)


def test_published_posts_come_back(spark):
    posts = [("a", "u", "é \"q\"\n", "Web", 1.5), ("b", None, "", None, None), (None, None, None, None, None), ("", " ", "\u0000", "x", float("nan"))]
    topic = FolderTopic(_folder("posts"))
    publish_posts(spark.createDataFrame(posts, "id string, user string, text string, platform string, timestamp double"), topic)
    rows = read_messages(spark, topic, start=EARLIEST, stream=False).collect()
    assert all(r.key is None for r in rows)
    got = read_scored(spark, topic, start=EARLIEST, stream=False).select("id", "user", "text", "platform", "timestamp", "sentiment_score").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((*p, None)) for p in posts)


def test_scored_messages_are_decoded(spark):
    values = [b'{"id":"a","sentiment_score":0.05}', b'{"sentiment_score":0.0}', b"not json", None, b"", b'{"id":"b","text":"\xff","sentiment_score":null}']
    rows = [(b"k", v, "t", 0, i, datetime(2026, 5, 1), 0) for i, v in enumerate(values)]
    folder = _folder("scored")
    spark.createDataFrame(rows, MESSAGES).write.parquet(folder)
    got = {r.offset: (r.id, r.text, r.sentiment_score and round(r.sentiment_score, 4)) for r in read_scored(spark, FolderTopic(folder), stream=False).collect()}
    none = (None, None, None)
    assert got == {0: ("a", None, 0.05), 1: (None, None, 0.0), 2: none, 3: none, 4: none, 5: ("b", "�", None)}


def test_backfill_appends_each_missing_answer_once(spark):
    scorer = Scorer(spark, spark.createDataFrame([("good", 2.0)], "token string, valence double"), spark.createDataFrame([("not", "negator")], "token string, kind string"))
    t0 = datetime(2026, 5, 1)
    posts = [("a", "good"), ("b", "good"), ("b", "later copy"), ("B", None), (" b", ""), (None, "good")]
    rows = [(None, json.dumps({"id": i, "text": x}).encode(), "in", 0, n, t0 + timedelta(seconds=n), 0) for n, (i, x) in enumerate(posts)]
    messages = spark.createDataFrame([*rows, (None, b"junk", "in", 0, 99, t0, 0)], MESSAGES)
    topic = FolderTopic(_folder("scored"))
    there = [(b"a", b"{}"), (None, b'{"sentiment_score":0.0}'), (b"other", None)]
    write_messages(spark.createDataFrame(there, "key binary, value binary"), topic)

    first = append_missing_scores(messages, topic, scorer, _folder("staging"))
    got = {r.key: json.loads(r.value) for r in first.collect()}
    assert got == {"b": {"id": "b", "text": "good", "sentiment_score": 0.4588}, "B": {"id": "B", "sentiment_score": 0.0}, " b": {"id": " b", "text": "", "sentiment_score": 0.0}}
    assert append_missing_scores(messages, topic, scorer, _folder("staging")).count() == 0
    keys = [(r.key and bytes(r.key),) for r in read_messages(spark, topic, start=EARLIEST, stream=False).collect()]
    assert_same_rows(keys, [(b"a",), (None,), (b"other",), (b"b",), (b"B",), (b" b",)])
