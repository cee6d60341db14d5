"""Stream operators that remember: running counts, window sums, dedup, joins.

Window sums and joined messages are kept in batch logs beside the checkpoint, so late rows still
count; other state is bounded by watermarks and kept in the checkpoint. A restarted query
continues with what it had.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from textpulse.operators.batchlog import BatchLog
from textpulse.schemas import POST_FIELDS


def add_partial_sums(
    stream: DataFrame, partial: Callable[[DataFrame], DataFrame], log: BatchLog, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Adds the sums that ``partial`` makes of each micro-batch to ``log``.

    The query holds no state between batches, so a row counts however late or out of order it
    arrives. ``partial`` returns one row per key of the batch, with sums that can be added up.
    """

    def add(batch: DataFrame, number: int) -> None:
        log.append(partial(batch), number)

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with the totals of all other columns."""
    totals = [F.sum(c).alias(c) for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*totals)


def running_counts(
    spark: SparkSession, stream: DataFrame, keys: list[str], changelog: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps message counts per key in checkpointed state.

    Each trigger emits the keys whose count changed (update mode) into its own
    ``batch_id=N`` folder of ``changelog``; a retried batch overwrites its
    folder, so the changelog is exact.
    """
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("posts"))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(changelog, f"batch_id={batch_id}"))

    w = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w.trigger(availableNow=True)).start()


def latest_counts(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """The current count per key from a changelog of updated counts."""
    log = spark.read.parquet(changelog)
    return log.groupBy(*keys).agg(F.max_by("posts", "batch_id").alias("posts"))


def drop_retries(stream: DataFrame, window_minutes: int = 10, buckets: int = 256) -> DataFrame:
    """Drops repeats of a post id within ``window_minutes`` of a kept message.

    Per id, messages are taken in (broker time, partition, offset) order and
    one is dropped when the last kept message with that id is at most the
    window earlier. Messages without an id are all kept.

    Ids are hashed into ``buckets`` groups, so each Python call handles many
    ids at once. A bucket's state maps id to its last kept time; entries the
    watermark on broker time has passed by the window can no longer drop
    anything and are evicted, and an idle bucket's state times out.
    """
    window_us = window_minutes * 60 * 1_000_000
    cols = ["partition", "offset", "broker_ts", *POST_FIELDS]
    keyed = (
        stream.where(F.col("id").isNotNull())
        .select(*cols, F.unix_micros("broker_ts").alias("_us"), F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("_bucket"))
        .withWatermark("broker_ts", f"{window_minutes} minutes")
    )
    out_schema = "id string, user string, text string, platform string, timestamp double"
    fields = list(POST_FIELDS)

    def keep_first(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last = dict(zip(state.get[0], state.get[1])) if state.exists else {}
        frames = [b for b in batches if len(b)]
        if frames:
            rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
            rows = rows.sort_values(["_us", "partition", "offset"], kind="stable")
            keep = []
            for pid, us in zip(rows["id"].tolist(), rows["_us"].tolist()):
                prev = last.get(pid)
                if prev is None or us - prev > window_us:
                    keep.append(True)
                    last[pid] = us
                else:
                    keep.append(False)
            yield rows.loc[keep, fields]
        horizon = state.getCurrentWatermarkMs() * 1000 - window_us
        last = {k: v for k, v in last.items() if v >= horizon}
        if not last:
            if state.exists:
                state.remove()
            return
        state.update((list(last.keys()), [int(v) for v in last.values()]))
        newest = max(last.values())
        state.setTimeoutTimestamp(max(newest // 1000 + window_us // 1000, state.getCurrentWatermarkMs() + 1))

    deduped = keyed.groupBy("_bucket").applyInPandasWithState(
        keep_first, out_schema, "ids array<string>, lasts array<bigint>", "append", GroupStateTimeout.EventTimeTimeout
    )
    no_id = stream.where(F.col("id").isNull()).select(*POST_FIELDS)
    return deduped.unionByName(no_id)


#: An input or output message by the id of its post.
ARRIVALS = "id string, answer boolean, partition int, offset long, at timestamp"
PAIRS = "in_partition int, in_offset long, out_partition int, out_offset long, id string, latency_ms double"


def _pairs(asked: DataFrame, answered: DataFrame, within: str) -> DataFrame:
    i, o = asked.where("not answer").alias("i"), answered.where("answer").alias("o")
    latest = F.col("i.at") + F.expr(f"INTERVAL {within}")
    joined = i.join(o, (F.col("i.id") == F.col("o.id")) & F.col("o.at").between(F.col("i.at"), latest))
    return joined.select(
        F.col("i.partition").alias("in_partition"),
        F.col("i.offset").alias("in_offset"),
        F.col("o.partition").alias("out_partition"),
        F.col("o.offset").alias("out_offset"),
        F.col("i.id").alias("id"),
        ((F.unix_micros("o.at") - F.unix_micros("i.at")) / F.lit(1000.0)).alias("latency_ms"),
    )


def add_latency_pairs(
    arrivals: DataFrame, seen: BatchLog, pairs: BatchLog, checkpoint: str, within: str = "1 hour", trigger: dict | None = None
) -> StreamingQuery:
    """Pairs of input and output messages of one post, the output at most ``within`` after the input.

    ``arrivals`` is one stream of both topics (:data:`ARRIVALS`), kept in ``seen``. Each micro-batch is joined
    with itself and with the earlier messages within reach of its own times, so every pair is
    found once, by the batch that brings its second message, in whatever order they arrive.
    """

    def add(batch: DataFrame, number: int) -> None:
        seen.append(batch, number)
        # Read back, so that the topics are parsed once for all the steps below.
        earlier = seen.read(before=number)
        batch = seen.read_batch(number)
        first, last = batch.agg(F.min("at"), F.max("at")).first()
        if first is not None:
            reach = F.expr(f"INTERVAL {within}")
            earlier = earlier.where(F.col("at").between(F.lit(first) - reach, F.lit(last) + reach))
        both = earlier.union(batch)
        pairs.append(_pairs(batch, both, within).union(_pairs(earlier, batch, within)), number)

    writer = arrivals.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
