"""Shaping messages and posts: parse, score, key, default.

Every operator here is a projection, so it keeps one row out per row in, adds
no shuffle, and works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.payload import decode_payload, parse_post, serialize_record
from textpulse.functions.report import label_sentiment, score4
from textpulse.schemas import POST_FIELDS


def parse_messages(messages: DataFrame) -> DataFrame:
    """Input messages with their post fields parsed and flattened.

    Keeps the message position (partition, offset), the broker time as
    ``broker_ts`` and the raw value; nothing is rejected, and an unreadable
    value gives five null fields.
    """
    post = parse_post(decode_payload("value"))
    return messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_ts"),
        "key",
        "value",
        *[post[c].alias(c) for c in POST_FIELDS],
    )


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Gives a batch DataFrame at least one partition per core.

    Parsing, tokenizing and scoring are CPU-bound; a source read as a handful
    of large splits (a file with one row group, say) would otherwise keep most
    cores idle. Inputs that already have enough partitions are left alone, so
    large inputs are not reshuffled.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def with_sentiment(df: DataFrame, scorer, text: str = "text", name: str = "sentiment_score") -> DataFrame:
    """Appends the text's sentiment score, keeping every row and column."""
    return scorer.add_score(df, text, name)


def with_label(df: DataFrame, score: str = "sentiment_score", name: str = "label") -> DataFrame:
    """Appends the 4-decimal score as ``s`` and its sentiment label."""
    return df.withColumn("s", score4(score)).withColumn(name, label_sentiment(score))


def to_messages(df: DataFrame, key: str = "id") -> DataFrame:
    """Output messages: the key column as a string, the row as a JSON object."""
    return df.select(F.col(key).cast("string").alias("key"), serialize_record(*[F.col(c) for c in df.columns]).alias("value"))


def fill_defaults(scored: DataFrame) -> DataFrame:
    """Display defaults: missing score 0.0, user 'unknown', text ''."""
    return scored.withColumns(
        {
            "sentiment_score": F.coalesce(F.col("sentiment_score"), F.lit(0.0).cast("float")),
            "user": F.coalesce(F.col("user"), F.lit("unknown")),
            "text": F.coalesce(F.col("text"), F.lit("")),
        }
    )


def epoch_seconds(ts: Column, without_zone: bool = False) -> Column:
    """A timestamp as epoch seconds with its microseconds as the fraction.

    A timestamp without time zone is read as UTC wall time.
    """
    if without_zone:
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        micros = F.timestamp_diff("MICROSECOND", epoch, ts)
    else:
        micros = F.unix_micros(ts)
    return micros / F.lit(1_000_000.0)


def to_posts(df: DataFrame, id: str, user: str, text: str, platform: str, ts: str | None = None) -> DataFrame:
    """Shapes any table into post records; without ``ts`` the time is now."""
    if ts:
        ntz = df.schema[ts].dataType.typeName() == "timestamp_ntz"
        when = epoch_seconds(F.col(ts), without_zone=ntz)
    else:
        when = epoch_seconds(F.current_timestamp())
    return df.select(
        F.col(id).cast("string").alias("id"),
        F.col(user).cast("string").alias("user"),
        F.col(text).cast("string").alias("text"),
        F.col(platform).cast("string").alias("platform"),
        when.cast("double").alias("timestamp"),
    )


# Platform names as producers are meant to write them.
PLATFORMS = ("Android", "iPhone", "Web", "API")


def clean_posts(posts: DataFrame) -> DataFrame:
    """One clean row per post id from a table of posts.

    Users are trimmed (an empty user stays empty), platforms matching a known
    name in any case or with surrounding spaces take that name, other
    platforms are kept trimmed. For each id the row with the latest timestamp
    wins (null timestamps last, then by text, null last), which also removes
    exact repeats and earlier edits. ``versions`` counts the id's distinct rows.
    """
    from textpulse.operators.lexicon import WHITE_SPACE, normalize_token

    trimmed_platform = F.btrim(F.col("platform"), F.lit(WHITE_SPACE))
    canon = F.coalesce(
        *[F.when(normalize_token("platform") == p.lower(), F.lit(p)) for p in PLATFORMS], trimmed_platform
    )
    rows = posts.select(
        "id",
        F.btrim(F.col("user"), F.lit(WHITE_SPACE)).alias("user"),
        "text",
        canon.alias("platform"),
        "timestamp",
    ).distinct()
    order = F.struct(
        F.col("timestamp").isNull().alias("a"), (-F.col("timestamp")).alias("b"),
        F.col("text").isNull().alias("c"), F.col("text").alias("d"),
    )
    return rows.groupBy("id").agg(
        F.min_by(F.struct("user", "text", "platform", "timestamp"), order).alias("_r"), F.count(F.lit(1)).alias("versions")
    ).select("id", "_r.*", "versions")
