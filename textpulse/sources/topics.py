"""Message topics: Kafka, or a folder of parquet files with Kafka's columns.

A topic endpoint is a small value object. Kafka endpoints pass their options
straight to Spark's Kafka connector; folder endpoints hold files whose columns
are those of a Kafka source (key, value, topic, partition, offset, timestamp,
timestampType), so the same jobs run against either.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textpulse.functions.payload import decode_payload, parse_scored, serialize_record
from textpulse.schemas import MESSAGE_SCHEMA, POST_FIELDS

EARLIEST, LATEST = "earliest", "latest"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; ``options`` go to the connector (e.g. security settings)."""

    servers: str
    topic: str
    options: dict = field(default_factory=dict)

    def reader_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic, **self.options}

    def writer_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.topic, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A folder of parquet files with Kafka's message columns.

    ``glob`` narrows which files of the folder belong to the topic and
    ``files_per_trigger`` bounds how many new files one micro-batch reads.
    """

    path: str
    glob: str | None = None
    files_per_trigger: int | None = None


Endpoint = KafkaTopic | FolderTopic


def _start_timestamp(start) -> datetime | None:
    if isinstance(start, datetime):
        return start if start.tzinfo else start.replace(tzinfo=timezone.utc)
    return None


def read_messages(spark: SparkSession, endpoint: Endpoint, start=LATEST, stream: bool = True) -> DataFrame:
    """Messages of a topic with their transport metadata.

    ``start`` is ``"earliest"``, ``"latest"`` or a broker time (datetime). A
    Kafka stream honours it through its starting offsets; a folder has no
    notion of latest and always reads its existing files, and a broker-time
    start filters on the message timestamp. A restarted stream continues from
    its checkpoint whatever ``start`` says.
    """
    since = _start_timestamp(start)
    if isinstance(endpoint, KafkaTopic):
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka").options(**endpoint.reader_options())
        if since is not None:
            millis = str(int(since.timestamp() * 1000))
            reader = reader.option("startingTimestamp", millis)
            # A partition without messages since then starts at its end.
            reader = reader.option("startingOffsetsByTimestampStrategy", "latest")
        elif stream or start == EARLIEST:
            reader = reader.option("startingOffsets", start if stream else EARLIEST)
        df = reader.load()
    else:
        reader = (spark.readStream if stream else spark.read).schema(MESSAGE_SCHEMA)
        if endpoint.glob:
            reader = reader.option("pathGlobFilter", endpoint.glob)
        if stream and endpoint.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(endpoint.files_per_trigger))
        df = reader.parquet(endpoint.path)
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
    if since is not None:
        df = df.where(F.col("timestamp") >= F.lit(since))
    return df


def _message_columns(messages: DataFrame) -> DataFrame:
    return messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def write_messages(
    messages: DataFrame,
    endpoint: Endpoint,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Appends keyed messages (columns key, value) to a topic.

    A streaming DataFrame starts a query that records its progress in
    ``checkpoint`` and is returned; a batch DataFrame is written at once.
    Keys and values keep their bytes exactly; null and empty stay as they are.
    """
    out = _message_columns(messages)
    if isinstance(endpoint, KafkaTopic):
        if out.isStreaming:
            w = out.writeStream.format("kafka").options(**endpoint.writer_options())
            w = w.option("checkpointLocation", checkpoint).outputMode("append")
            return (w.trigger(**trigger) if trigger else w).start()
        out.write.format("kafka").options(**endpoint.writer_options()).save()
        return None
    if out.isStreaming:
        w = out.writeStream.format("parquet").option("path", endpoint.path)
        w = w.option("checkpointLocation", checkpoint).outputMode("append")
        return (w.trigger(**trigger) if trigger else w).start()
    out.write.mode("append").parquet(endpoint.path)
    return None


def post_messages(posts: DataFrame) -> DataFrame:
    """Posts as unkeyed messages whose value is the UTF-8 JSON of the five fields."""
    value = serialize_record(*[F.col(c) for c in POST_FIELDS])
    return posts.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def publish_posts(posts: DataFrame, endpoint: Endpoint, checkpoint: str | None = None, trigger: dict | None = None):
    """Publishes a table or stream of posts to the input topic."""
    return write_messages(post_messages(posts), endpoint, checkpoint, trigger)


def decode_scored(messages: DataFrame) -> DataFrame:
    """Scored posts decoded from output-topic messages; unreadable values give nulls."""
    record = parse_scored(decode_payload("value"))
    return messages.select(
        "partition", "offset", F.col("timestamp").alias("broker_ts"), "key",
        *[record[c].alias(c) for c in (*POST_FIELDS, "sentiment_score")],
    )


def read_scored(spark: SparkSession, endpoint: Endpoint, start=LATEST, stream: bool = True) -> DataFrame:
    """Subscribes to the scored topic and decodes its messages."""
    return decode_scored(read_messages(spark, endpoint, start, stream))


def message_key(key: Column) -> Column:
    """A message key decoded as UTF-8."""
    return decode_payload(key)
