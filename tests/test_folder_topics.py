"""Topics stored as one file and as a folder of part files give the same rows."""

import os

import pytest

from textpulse.plans import resume, streams
from textpulse.plans.context import Tables
from textpulse.streaming.pipeline import score_messages


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("parts"))
    for table in ("post_messages", "scored_messages", "lexicon_entries", "word_modifiers"):
        spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(root, f"{table}.parquet"))
    return root


def _values(df):
    return sorted(map(str, df.collect()))


def test_scored_stream_from_a_folder_of_parts(spark, sf001, parts):
    want = _values(streams.score_post_stream(spark, sf001))
    assert want and _values(streams.score_post_stream(spark, parts)) == want


def test_resume_gives_each_message_once(spark, sf001):
    got = resume.resume_post_stream(spark, sf001).collect()
    t = Tables(spark, sf001)
    want = score_messages(t.table("post_messages"), t.scorer).collect()

    def norm(rows):
        return sorted((r.key or "", r.value) for r in rows)

    assert norm(got) == norm(want)


def test_timestamps_that_are_no_numbers_stay_bare(spark):
    from textpulse.functions.payload import parse_post, serialize_record

    # Made-up text that looks like the field, to be left alone.
    rows = spark.createDataFrame([('"timestamp":"NaN"', float("nan")), ("x", float("inf"))], "text string, timestamp double")
    out = [r.v for r in rows.select(serialize_record("text", "timestamp").alias("v")).collect()]
    assert out == ['{"text":"\\"timestamp\\":\\"NaN\\"","timestamp":NaN}', '{"text":"x","timestamp":Infinity}']
    back = spark.createDataFrame([(out[0],)], "v string").select(parse_post("v").timestamp).first()[0]
    assert back != back
