"""Phrases, lexicon versions and proposed changes, on a made-up lexicon and posts."""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from textpulse.functions import rules
from textpulse.functions.sentiment import Scorer
from textpulse.operators.batchlog import BatchLog
from textpulse.operators.lexicon_versions import LexiconVersions, propose_update, revalued
from textpulse.sources.topics import EARLIEST, FolderTopic, read_messages
from textpulse.streaming.pipeline import VERSIONED_SCORES, score_with_versions

from .compare import assert_same_rows

LEXICON = {"good": 2.0, "bad": -2.5, "not bad": 1.5, "not  bad!": 0.5, "not bad at all": 3.0, "but don't": -1.0, "new york": 0.0, ":)": 2.0}
MODIFIERS = {"not": "negator", "very": "booster"}
MESSAGES = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _with_phrases(text):
    tree, phrases = rules.phrase_tree(LEXICON)
    return rules.score_phrases(text, LEXICON | phrases, MODIFIERS, tree)


def _normal(total):
    return round(total / (total * total + 15) ** 0.5, 4)


@pytest.mark.parametrize("text,total,phrases", [
    ("It is Not   BAD.", 1.0, 1),  # the mean of two entries with equal tokens
    ("very not bad", 1.0 + 0.293, 1),  # modified like any word
    ("not bad good", 1.0 + 2.0, 1),  # its "not" no longer negates
    ("not bad at all, good", 3.0 + 2.0, 1),  # the longest phrase
    ("not bad at good", 1.0 + 2.0, 1),
    ("good but don't good", 2.0 - 1.0 + 2.0, 1),  # its "but" is none
    ("so NOT BAD", 1.0 + 0.733, 1),
    ("new york", 0.0, 1),
    ("not not bad not bad", -0.74 + 1.0 * -0.74, 2),
])
def test_phrases(text, total, phrases):
    assert _with_phrases(text) == (_normal(total), phrases)


def test_without_phrases_both_scores_are_equal(spark):
    texts = ["good but bad!", "", None, "VERY good not at all bad", "not", "bad not", ":) x", "not bad"]
    scorer = Scorer(
        spark, spark.createDataFrame(list(LEXICON.items()), "token string, valence double"),
        spark.createDataFrame(list(MODIFIERS.items()), "token string, kind string"),
    )
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", scorer.score("text").alias("word"), scorer.score_phrases("text").alias("p")).select("text", "word", "p.*").collect()
    for row in rows:
        assert (round(row.score, 4), row.phrases) == _with_phrases(row.text)
        assert row.phrases or row.score == row.word
    assert sum(row.phrases for row in rows) == 1


def _messages(spark, folder, first, times):
    rows = [(None, json.dumps({"id": f"p{first + i}", "text": "good"}).encode(), "t", 0, first + i, t, 0) for i, t in enumerate(times)]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_a_new_version_is_taken_up_while_the_stream_runs(spark):
    run = tempfile.mkdtemp(prefix="versions-")
    change = datetime(2026, 5, 16, tzinfo=timezone.utc)
    early, late = change - timedelta(microseconds=1), change
    versions = LexiconVersions(spark, os.path.join(run, "lexicon"))
    schema = "token string, valence double"
    versions.publish(spark.createDataFrame([("good", 2.0)], schema))
    output = BatchLog(spark, os.path.join(run, "scores"), VERSIONED_SCORES)
    topic = os.path.join(run, "topic")
    _messages(spark, topic, 0, [early, early])
    stream = read_messages(spark, FolderTopic(topic, glob="*.parquet"), start=EARLIEST)
    modifiers = spark.createDataFrame([("not", "negator")], "token string, kind string")
    query = score_with_versions(stream, versions, modifiers, output, os.path.join(run, "checkpoint"), {"processingTime": "0 seconds"})
    try:
        query.processAllAvailable()
        assert output.read().count() == 2
        versions.publish(spark.createDataFrame([("good", -3.0)], schema), change)
        _messages(spark, topic, 2, [late, early, late])  # one of them arrives late
        query.processAllAvailable()
    finally:
        query.stop()
    got = [(r.offset, r.lexicon_version, round(r.sentiment_score, 4)) for r in output.read().collect()]
    old, new = (1, _normal(2.0)), (2, _normal(-3.0))
    assert sorted(got) == [(0, *old), (1, *old), (2, *new), (3, *old), (4, *new)]
    assert versions.numbers() == [1, 2] and versions.read(1).first().valence == 2.0


def test_an_empty_lexicon_is_refused(spark):
    versions = LexiconVersions(spark, os.path.join(tempfile.mkdtemp(prefix="versions-"), "lexicon"))
    with pytest.raises(ValueError):
        versions.publish(spark.createDataFrame([], "token string, valence double"))


def test_valences_from_ratings(spark):
    rows = [("a", 1.0, [2, None, 3]), ("b", 1.0, []), ("c", None, None), ("d", None, [None]), ("e", None, [-4])]
    got = revalued(spark.createDataFrame(rows, "token string, valence double, ratings array<int>")).collect()
    assert {r.token: r.valence for r in got} == {"a": 2.5, "b": 1.0, "c": None, "d": None, "e": -4.0}


def test_proposed_changes(spark):
    learned = [("good", 9, 4.0), ("bad", 4, 4.0), ("new", 5, -0.2), ("newer", 5, -3.0), ("but", 50, 1.0), ("very", 50, 1.0), ("rare", 1, 1.0)]
    lexicon = [("good", 2.0), ("bad", -2.0), ("unseen", 1.0), ("very", 0.3)]
    got = propose_update(
        spark.createDataFrame(learned, "token string, posts long, learned_valence double"),
        spark.createDataFrame(lexicon, "token string, valence double"), spark.createDataFrame([("very", "booster")], "token string, kind string"),
    )
    assert_same_rows([tuple(r) for r in got.collect()], [
        ("good", 9, 2.0, 4.0, 2.5), ("bad", 4, -2.0, 4.0, -2.0), ("new", 5, None, -0.2, -0.2), ("newer", 5, None, -3.0, -0.5),
        ("but", 50, None, 1.0, None), ("very", 50, 0.3, 1.0, 0.3), ("rare", 1, None, 1.0, None), ("unseen", 0, 1.0, None, 1.0),
    ])
