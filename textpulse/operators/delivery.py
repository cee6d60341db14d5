"""Checks on message delivery: validation, duplicates, lateness, gaps, reconciliation.

All of these are grouped aggregations or equi-joins on message keys, so hot
keys are combined map-side and no group is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.payload import decode_payload, json_object, json_type
from textpulse.functions.report import score4
from textpulse.schemas import POST_FIELDS, STRING_FIELDS

OK, UNREADABLE, MISTYPED, MISSING_ID = "ok", "unreadable", "mistyped", "missing_id"
_NUMERIC = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def validation_reason(obj: Column, types: dict[str, Column], parsed_id: Column) -> Column:
    """Why a message fails the post schema, or 'ok'.

    ``obj`` is the payload as a JSON object map (null when unreadable) and
    ``types`` the JSON type name of each post field (null when absent).
    unreadable: not a JSON object; mistyped: a present string field holding
    something other than a string or null, or a present timestamp that is not
    a number or null; missing_id: no id after parsing. The first that applies
    wins. Extra or differently-cased keys are not reasons.
    """
    string_bad = [types[f].isNotNull() & ~types[f].isin("STRING", "VOID") for f in STRING_FIELDS]
    ts = types["timestamp"]
    ts_bad = ts.isNotNull() & (ts != "VOID") & ~F.regexp(ts, F.lit(_NUMERIC))
    mistyped = F.lit(False)
    for cond in [*string_bad, ts_bad]:
        mistyped = mistyped | cond
    return (
        F.when(obj.isNull(), F.lit(UNREADABLE))
        .when(mistyped, F.lit(MISTYPED))
        .when(parsed_id.isNull(), F.lit(MISSING_ID))
        .otherwise(F.lit(OK))
    )


def validate_messages(parsed: DataFrame) -> DataFrame:
    """Parsed messages with ``payload`` and the validation ``reason``.

    The JSON object and its field types are separate columns first, so each
    payload is parsed once however many checks read it.
    """
    with_obj = parsed.withColumn("payload", decode_payload("value")).withColumn("_obj", json_object(F.col("payload")))
    typed = with_obj.withColumns({f"_t_{f}": json_type(F.col("_obj")[f]) for f in POST_FIELDS})
    types = {f: F.col(f"_t_{f}") for f in POST_FIELDS}
    reason = validation_reason(F.col("_obj"), types, F.col("id"))
    return typed.withColumn("reason", reason).drop("_obj", *[f"_t_{f}" for f in POST_FIELDS])


def outcome_counts(validated: DataFrame) -> DataFrame:
    """Messages per validation outcome and their share of all messages."""
    counts = validated.groupBy(F.col("reason").alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))
    # At most four outcome rows, so a global window is a single tiny partition.
    total = F.sum("messages").over(Window.partitionBy())
    return counts.withColumn("share", F.col("messages") / total)


def outcomes_by(validated: DataFrame, key: str, score: str = "sentiment_score") -> DataFrame:
    """Per value of ``key`` (null is one too): messages, how many had each validation outcome, and their mean score."""
    return validated.groupBy(key).agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("reason") == outcome).alias(outcome) for outcome in (OK, UNREADABLE, MISTYPED, MISSING_ID)],
        F.avg(score4(score)).alias("mean_score"),
    )


def unknown_keys(messages: DataFrame, known: tuple[str, ...] = POST_FIELDS) -> DataFrame:
    """JSON keys outside the post schema: messages using each, first and last seen."""
    obj = json_object(decode_payload("value"))
    keys = messages.select(F.col("timestamp").alias("broker_ts"), F.explode(F.map_keys(obj)).alias("key_name"))
    return (
        keys.where(~F.col("key_name").isin(*known))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen"))
    )


def first_message_per_id(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One post per id from its earliest message by (broker time, partition, offset).

    ``keep`` may name ``broker_ts``, the time of that message.
    """
    first = F.min(F.struct("broker_ts", "partition", "offset", *[F.col(c) for c in POST_FIELDS if c != "id"]))
    return (
        parsed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(first.alias("_m"), F.count(F.lit(1)).alias("copies"))
        .select("id", *[F.col(f"_m.{c}").alias(c) for c in POST_FIELDS if c != "id"], "_m.partition", "_m.offset", "copies", *[f"_m.{c}" for c in keep])
    )


def latest_message_per_id(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per id from its latest message by (broker time, partition, offset)."""
    last = F.max(F.struct("broker_ts", "partition", "offset", *[F.col(c) for c in (*POST_FIELDS, *extra) if c != "id"]))
    return (
        parsed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(last.alias("_m"))
        .select("id", "_m.*")
    )


def duplicate_ids(parsed: DataFrame) -> DataFrame:
    """Ids seen in two or more messages, with the number of distinct payloads."""
    return (
        parsed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("broker_ts").alias("first_at"),
            F.max("broker_ts").alias("last_at"),
        )
        .where(F.col("copies") >= 2)
    )


def broker_seconds(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c) / F.lit(1_000_000.0)


def late_posts(parsed: DataFrame, late_after: float = 3600.0, future_after: float = 60.0) -> DataFrame:
    """Messages whose post time is far behind ('late') or ahead ('future') of broker time."""
    ts = F.col("timestamp")
    finite = ts.isNotNull() & ~F.isnan(ts) & (F.abs(ts) != float("inf"))
    lag = broker_seconds("broker_ts") - ts
    kind = F.when(lag > late_after, "late").when(lag < -future_after, "future")
    return (
        parsed.where(finite)
        .select("partition", "offset", "id", lag.alias("lag_seconds"), kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def offset_gaps(messages: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Runs of missing offsets between each partition's smallest and largest offset.

    Offsets are split into fixed-size buckets: gaps inside a bucket come from a
    window over that bucket only (at most ``bucket_size`` rows), gaps between
    buckets from a window over one summary row per bucket. A single busy
    partition therefore never lands in one task.
    """
    rows = messages.select("partition", "offset").withColumn("_bucket", F.floor(F.col("offset") / bucket_size))
    inner_w = Window.partitionBy("partition", "_bucket").orderBy("offset")
    inner = (
        rows.withColumn("_prev", F.lag("offset").over(inner_w))
        .where(F.col("offset") - F.col("_prev") > 1)
        .select("partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    buckets = rows.groupBy("partition", "_bucket").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    outer_w = Window.partitionBy("partition").orderBy("_bucket")
    outer = (
        buckets.withColumn("_prev_hi", F.lag("_hi").over(outer_w))
        .where(F.col("_lo") - F.col("_prev_hi") > 1)
        .select("partition", (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(outer).withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def reconcile(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Ids whose input message count differs from their output message count.

    ``inputs`` has a column ``id``, ``outputs`` a column ``id`` (the decoded
    key). Status is 'missing' without outputs, 'orphan' without inputs, else
    'mismatch'.
    """
    i = inputs.groupBy("id").agg(F.count(F.lit(1)).alias("in_count"))
    o = outputs.groupBy("id").agg(F.count(F.lit(1)).alias("out_count"))
    both = i.join(o, "id", "full_outer").select(
        "id",
        F.coalesce("in_count", F.lit(0)).alias("in_count"),
        F.coalesce("out_count", F.lit(0)).alias("out_count"),
    )
    status = F.when(F.col("out_count") == 0, "missing").when(F.col("in_count") == 0, "orphan").otherwise("mismatch")
    return both.where(F.col("in_count") != F.col("out_count")).withColumn("status", status)


def compact(messages: DataFrame) -> DataFrame:
    """The latest message per (partition, key), as log compaction keeps it."""
    keyed = messages.where(F.col("key").isNotNull()).select(
        "partition", decode_payload("key").alias("key"), "offset", "value"
    )
    return (
        keyed.groupBy("partition", "key")
        .agg(F.max(F.struct("offset", "value")).alias("_m"))
        .select("partition", "key", F.col("_m.offset").alias("offset"), decode_payload(F.col("_m.value")).alias("value"))
    )


def first_arrival(df: DataFrame, id_col: Column, ts: str, name: str) -> DataFrame:
    """Earliest broker time per id."""
    return df.select(id_col.alias("id"), F.col(ts).alias("_ts")).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("_ts").alias(name)
    )


def latency_ms(start: str | Column, end: str | Column) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(1000.0)


def backlog(answers: DataFrame) -> DataFrame:
    """Per minute, the posts that arrived, those that were answered, and those still waiting at its end.

    ``answers`` has a row per post with ``in_at`` and ``out_at`` (null if never answered). An answer
    from before the arrival counts at the arrival. Minutes without posts have rows too. The running
    sum is taken within each day and then over the days, so no task holds more than one row per day or
    the minutes of one day.
    """
    minute = [F.date_trunc("minute", c) for c in (F.col("in_at"), F.greatest("in_at", "out_at"))]
    answered = F.when(F.col("out_at").isNotNull(), F.struct(minute[1].alias("minute"), F.lit(0).alias("came"), F.lit(1).alias("went")))
    arrived = F.struct(minute[0].alias("minute"), F.lit(1).alias("came"), F.lit(0).alias("went"))
    events = answers.select(F.inline(F.array_compact(F.array(arrived, answered))))
    counts = events.groupBy("minute").agg(F.sum("came").alias("arrived"), F.sum("went").alias("answered"))

    span = counts.agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    days = span.where("first is not null").select("*", F.explode(F.expr("sequence(date_trunc('day', first), last, interval 1 day)")).alias("day"))
    minutes = days.select("day", F.explode(F.expr("sequence(greatest(day, first), least(day + interval 1439 minutes, last), interval 1 minute)")).alias("minute"))
    filled = minutes.join(counts, "minute", "left").select("day", "minute", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("arrived", "answered")])

    change = F.col("arrived") - F.col("answered")
    per_day = filled.groupBy("day").agg(F.sum(change).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    before = per_day.select("day", F.coalesce(earlier, F.lit(0)).alias("_before"))
    so_far = F.sum(change).over(Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0))
    return filled.withColumn("_so_far", so_far).join(before, "day").select("minute", "arrived", "answered", (F.col("_before") + F.col("_so_far")).alias("waiting"))


def throughput(messages: DataFrame, unit: str = "minute") -> DataFrame:
    """Messages and value bytes per topic and time unit."""
    return messages.groupBy("topic", F.date_trunc(unit, "timestamp").alias(unit)).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("bytes"),
    )
