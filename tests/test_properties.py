"""Properties: row counts are kept, results do not depend on partitioning,
and Kafka endpoints pass the connector the options it expects."""

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from textpulse.plans.context import Tables
from textpulse.sources.topics import FolderTopic, KafkaTopic, _start_timestamp


def test_scores_do_not_depend_on_partitioning(spark, odd):
    t = Tables(spark, odd)
    posts = t.table("post_records").select("id", "text")
    results = []
    for n in (1, 3, 11):
        scored = posts.repartition(n).withColumn("s", t.scorer.score("text"))
        results.append(sorted((r.id, r.text or "", r.s) for r in scored.collect()))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == posts.count()


def test_every_message_keeps_its_row(spark, odd):
    t = Tables(spark, odd)
    assert t.scored().count() == t.table("post_messages").count()


def test_kafka_options():
    topic = KafkaTopic("broker:9092", "posts-in", {"kafka.security.protocol": "SSL"})
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "posts-in", "kafka.security.protocol": "SSL"
    }
    assert topic.writer_options()["topic"] == "posts-in"
    assert FolderTopic("/x", glob="*.parquet").glob == "*.parquet"
    assert _start_timestamp(datetime(2026, 5, 20)) == datetime(2026, 5, 20, tzinfo=timezone.utc)
    assert _start_timestamp("latest") is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("good bad not very GOOD but !:)x\\n")), max_size=30), max_size=8))
def test_udf_row_count_and_range(spark_session_for_properties, texts):
    spark, scorer = spark_session_for_properties
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    out = df.select(scorer.score("text").alias("s")).collect()
    assert len(out) == len(texts)
    assert all(-1 <= r.s <= 1 for r in out)
