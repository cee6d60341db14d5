"""Decoding, parsing and serializing messages, including malformed ones."""

import json

from pyspark.sql import functions as F

from textpulse.functions.payload import decode_payload, json_object, parse_post, serialize_record
from textpulse.operators.delivery import validate_messages
from textpulse.operators.records import parse_messages, to_messages
from textpulse.sources.tables import read_table

# Payloads made up for the test: malformed, mistyped and unusual messages.
CASES = [
    (b'{"text":"x"}', dict(text="x"), "missing_id"),
    (b'{"id":7,"text":{"a": 1},"user":true}', dict(id="7", user="true", text='{"a":1}'), "mistyped"),
    (b'{"id":"a","timestamp":"soon","text":"x"}', dict(id="a", text="x"), "mistyped"),
    (b'{"id":"a","timestamp":"12.5"}', dict(id="a"), "mistyped"),
    (b'{"id":"a","timestamp":12,"extra":1}', dict(id="a", timestamp=12.0), "ok"),
    (b'{"ID":"a","Text":"x"}', dict(), "missing_id"),
    (b'{"id":"a","id":"b"}', dict(id="b"), "ok"),
    (b"{'id':'a'}", dict(id="a"), "ok"),
    (b'{"id":"a"}{"id":"b"}', dict(id="a"), "ok"),
    (b'{"id":"a","text":"\xff"}', dict(id="a", text="�"), "ok"),
    (b'{"id":"a","text":', dict(), "unreadable"),
    (b"garbage", dict(), "unreadable"),
    (b'[{"id":"a"}]', dict(), "unreadable"),
    (b"null", dict(), "unreadable"),
    (b"{}", dict(), "missing_id"),
    (b"", dict(), "unreadable"),
    (None, dict(), "unreadable"),
    (b'{"id":"a","user":null,"timestamp":null}', dict(id="a"), "ok"),
]


def _messages(spark):
    rows = [(None, v, "t", 0, i, None, 0) for i, (v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )


def test_parse_rules(spark):
    out = {r.offset: r for r in parse_messages(_messages(spark)).collect()}
    for i, (_, fields, _) in enumerate(CASES):
        r = out[i]
        for name in ("id", "user", "text", "platform", "timestamp"):
            assert getattr(r, name) == fields.get(name), (CASES[i][0], name)


def test_validation_reasons(spark):
    out = {r.offset: r.reason for r in validate_messages(parse_messages(_messages(spark))).collect()}
    assert [out[i] for i in range(len(CASES))] == [c[2] for c in CASES]


def test_nan_timestamp_is_a_number(spark):
    df = spark.createDataFrame([('{"id":"a","timestamp":NaN}',)], "p string")
    r = df.select(parse_post("p").alias("r"), json_object("p").isNotNull().alias("ok")).first()
    assert r.ok and r.r.timestamp != r.r.timestamp


def test_timestamps_in_quotes_are_null(spark):
    quoted = ['{"id":"a","timestamp":"%s"}' % word for word in ("NaN", "Infinity", "-Infinity", "1")]
    bare = ['{"id":"a","timestamp":%s}' % word for word in ("NaN", "Infinity", "-Infinity", "1")]
    df = spark.createDataFrame([(p,) for p in quoted + bare], "p string").coalesce(1)
    rows = [r.r for r in df.select(parse_post("p").alias("r")).collect()]
    assert [r.id for r in rows] == ["a"] * 8
    assert [r.timestamp for r in rows[:4]] == [None] * 4
    assert [str(r.timestamp) for r in rows[4:]] == ["nan", "inf", "-inf", "1.0"]


def test_keys_repeated_inside_are_readable(spark):
    df = spark.createDataFrame([('{"id":"a","extra":{"k":1,"k":2}}',)], "p string")
    assert df.select(json_object("p").isNotNull().alias("ok")).first().ok


def test_decode_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(b"\xc3\x28ab",), (b"",), (None,)], "v binary")
    got = [r.d for r in df.select(decode_payload("v").alias("d")).collect()]
    assert got == [b"\xc3\x28ab".decode("utf-8", "replace"), "", None]


def test_serialize_round_trip(spark, odd):
    posts = read_table(spark, odd, "post_records")
    rows = posts.select("*", serialize_record("id", "user", "text", "platform", "timestamp").alias("json")).collect()
    for r in rows:
        obj = json.loads(r.json)
        assert list(obj) == [k for k in ("id", "user", "text", "platform", "timestamp") if r[k] is not None]
        for k, v in obj.items():
            assert v == r[k]


def test_to_messages_keys(spark):
    df = spark.createDataFrame([("a", "u"), (None, "v")], "id string, user string")
    got = sorted(to_messages(df).collect(), key=lambda r: (r.key is None, r.key or ""))
    assert [(r.key, json.loads(r.value)) for r in got] == [("a", {"id": "a", "user": "u"}), (None, {"user": "v"})]


def test_unreadable_message_scores_zero(spark):
    from textpulse.functions.sentiment import Scorer

    lex = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    mods = spark.createDataFrame([("very", "booster")], "token string, kind string")
    scorer = Scorer(spark, lex, mods)
    from textpulse.streaming.pipeline import score_messages

    out = score_messages(_messages(spark).where(F.col("offset") == 11), scorer).collect()
    assert [(r.key, json.loads(r.value)) for r in out] == [(None, {"sentiment_score": 0.0})]


def test_clean_posts(spark):
    from textpulse.operators.records import clean_posts

    # made-up posts: an exact repeat, an edit, odd platform spellings
    rows = [("a", " ann ", "hi", "android ", 1.0), ("a", " ann ", "hi", "android ", 1.0), ("a", "ann", "hi!", "Android", 2.0),
            ("b", None, None, " WEB", None), ("c", "", "x", "Fridge", 3.0)]
    df = spark.createDataFrame(rows, "id string, user string, text string, platform string, timestamp double")
    got = {r.id: tuple(r)[1:] for r in clean_posts(df).collect()}
    assert got == {"a": ("ann", "hi!", "Android", 2.0, 2), "b": (None, None, "Web", None, 1), "c": ("", "x", "Fridge", 3.0, 1)}
