"""The scoring pipeline: read, parse, score, key and write, as one stream.

The query is stateless: every input message gives exactly one output
message, so its only state is the source progress kept in the checkpoint.
Restarting on the same checkpoint continues after the last committed batch.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textpulse.functions.payload import decode_payload
from textpulse.functions.sentiment import Scorer
from textpulse.operators.batchlog import BatchLog
from textpulse.operators.delivery import first_message_per_id
from textpulse.operators.lexicon_versions import LexiconVersions
from textpulse.operators.records import parse_messages, to_messages, with_sentiment
from textpulse.operators.tables import path_exists
from textpulse.schemas import POST_FIELDS
from textpulse.sources.topics import EARLIEST, LATEST, Endpoint, read_messages, write_messages


def score_messages(messages: DataFrame, scorer, scoring_partitions: int | None = None) -> DataFrame:
    """Input messages to output messages: key = post id, value = scored post JSON.

    Unreadable messages give a null key and ``{"sentiment_score":0.0}``.
    ``scoring_partitions`` spreads a stream with few source partitions over
    more tasks before the Python scoring step.
    """
    posts = parse_messages(messages).select(*POST_FIELDS)
    if scoring_partitions:
        posts = posts.repartition(scoring_partitions)
    scored = posts.withColumn("sentiment_score", scorer.score("text"))
    return to_messages(scored, "id")


def run_pipeline(
    spark: SparkSession,
    source: Endpoint,
    sink: Endpoint,
    checkpoint: str,
    scorer,
    trigger: dict | None = None,
    start=LATEST,
    scoring_partitions: int | None = None,
) -> StreamingQuery:
    """Starts the scoring stream from ``source`` to ``sink``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}``); the default runs micro-batches back to back.
    Restarted on an existing checkpoint, the query resumes from its recorded
    progress and ``start`` is ignored.
    """
    messages = read_messages(spark, source, start=start, stream=True)
    return write_messages(score_messages(messages, scorer, scoring_partitions), sink, checkpoint, trigger)


def resume_pipeline(spark: SparkSession, source: Endpoint, sink: Endpoint, checkpoint: str, scorer, trigger: dict | None = None, **kw) -> StreamingQuery:
    """Restarts the scoring stream on an existing checkpoint."""
    if not path_exists(spark, checkpoint):
        raise FileNotFoundError(f"no checkpoint at {checkpoint}")
    return run_pipeline(spark, source, sink, checkpoint, scorer, trigger=trigger, start=EARLIEST, **kw)


def replay_pipeline(
    spark: SparkSession, source: Endpoint, sink: Endpoint, checkpoint: str, scorer, since: datetime, trigger: dict | None = None, **kw
) -> StreamingQuery:
    """Reprocesses the input from broker time ``since`` into a new sink.

    The checkpoint must be new: reusing one would resume instead of replay.
    """
    if path_exists(spark, checkpoint):
        raise FileExistsError(f"replay needs a new checkpoint, {checkpoint} exists")
    return run_pipeline(spark, source, sink, checkpoint, scorer, trigger=trigger, start=since, **kw)


def append_missing_scores(messages: DataFrame, sink: Endpoint, scorer, staging: str) -> DataFrame:
    """Scores the posts without an answer in the topic ``sink``, appends the answers and returns them.

    A post is answered if its id is the key of any message there. Each other id is scored once,
    from its earliest message. The answers are written to ``staging`` first, a new folder, so that the topic is
    not read while it grows; running this again on the topic finds nothing left to append.
    """
    spark = messages.sparkSession
    keys = read_messages(spark, sink, start=EARLIEST, stream=False).select(decode_payload("key").alias("id"))
    missing = first_message_per_id(parse_messages(messages)).join(keys.where("id is not null"), "id", "left_anti")
    answers = to_messages(with_sentiment(missing.select(*POST_FIELDS), scorer), "id")
    answers.write.parquet(staging)
    answers = spark.read.schema(answers.schema).parquet(staging)
    write_messages(answers, sink)
    return answers


def score_with_versions(
    messages: DataFrame, versions: LexiconVersions, modifiers: DataFrame, output: BatchLog, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Scores a stream of messages, each with the lexicon version that is valid at its broker time.

    Versions are looked up at the start of every micro-batch, so a new one is taken up without a
    restart, and how the stream is cut into batches doesn't matter as long as a version is
    published before the messages it is for. ``output`` gets :data:`VERSIONED_SCORES`, one row per message.
    """
    spark = messages.sparkSession
    known: dict[int, tuple[datetime, Scorer]] = {}

    def score(batch: DataFrame, number: int) -> None:
        for version in versions.numbers():
            if version not in known:
                known[version] = versions.valid_from(version), Scorer(spark, versions.read(version), modifiers)
        # By time; of versions valid from the same time on, the newest counts.
        starts = {start: version for version, (start, _) in sorted(known.items())}
        times = sorted(starts)
        parts = []
        for start, end in zip(times, [*times[1:], None]):
            rows = batch if start == times[0] else batch.where(F.col("broker_ts") >= F.lit(start))
            rows = rows if end is None else rows.where(F.col("broker_ts") < F.lit(end))
            scored = known[starts[start]][1].score("text").alias("sentiment_score")
            parts.append(rows.select("partition", "offset", "id", F.lit(starts[start]).alias("lexicon_version"), scored))
        output.append(reduce(DataFrame.union, parts), number)

    writer = parse_messages(messages).writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


#: The score of a message and the lexicon version it was made with.
VERSIONED_SCORES = "partition int, offset long, id string, lexicon_version int, sentiment_score float"


def await_completion(query: StreamingQuery) -> StreamingQuery:
    """Waits for a query started with an ``availableNow`` or ``once`` trigger."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Output messages written to a topic folder, with key and value as text."""
    return spark.read.parquet(path).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
