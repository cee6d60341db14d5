"""Per-key sequences that stay balanced when one key holds much of the data.

A window partitioned by user sends all of a user's rows to one task. Instead,
rows are globally sorted by (key, order...) - a range-partitioned sort that
splits even a single hot key across many tasks - and numbered consecutively.
Neighbouring rows of a key then sit at neighbouring numbers, and look-backs
become equi-joins on that number or bounded windows over fixed-size blocks
of numbers, which hash evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.session import checkpoint_root, run_folder


def _part_offsets(df: DataFrame, value: Column) -> DataFrame:
    """Per sorted partition, the sum of ``value`` over all earlier partitions.

    One row per partition, so the global window here is tiny.
    """
    return (
        df.groupBy("_part")
        .agg(F.sum(value).alias("_n"))
        .withColumn("_start", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .select("_part", F.coalesce("_start", F.lit(0)).alias("_start"))
    )


def number_rows(df: DataFrame, order: list[Column], name: str = "seq", keep_part: bool = False) -> DataFrame:
    """Adds a consecutive 0-based row number in the global order ``order``.

    The sorted rows are numbered within each task, per-task counts are summed
    into starting offsets (one small row per task) and added back. The sorted
    result is checkpointed first so both uses see identical partitions. The rows
    are saved before the sort, which reads its input twice to find its ranges.
    """
    checkpoint_root(df.sparkSession)
    saved = run_folder(df.sparkSession, "sequences")
    df.write.parquet(saved)
    df = df.sparkSession.read.schema(df.schema).parquet(saved)
    sorted_df = df.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}
    )
    sorted_df = sorted_df.checkpoint(eager=True)
    starts = _part_offsets(sorted_df, F.lit(1))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    out = sorted_df.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + local).drop("_mono", "_start")
    return out if keep_part else out.drop("_part")


def rolling_mean(df: DataFrame, key: str, order: list[Column], value: str, size: int, block: int = 100_000) -> DataFrame:
    """Mean of ``value`` over each row and the key's previous ``size - 1`` rows.

    Rows are numbered in global (key, order) order and cut into blocks of
    ``block`` consecutive numbers. The last ``size - 1`` rows of every block
    are copied into the next block as look-back only, so an ordinary bounded
    window per (key, block) sees every row's full window. Each window
    partition holds at most ``block + size - 1`` rows, however many rows one
    key has, and the shuffle carries each row once plus a thin halo.
    """
    if size - 1 > block:
        raise ValueError("block must be at least size - 1")
    numbered = number_rows(df, [F.col(key), *order])
    home = numbered.withColumns({"_block": F.floor(F.col("seq") / block), "_halo": F.lit(False)})
    halo = numbered.where(F.col("seq") % block >= block - (size - 1)).withColumns(
        {"_block": F.floor(F.col("seq") / block) + 1, "_halo": F.lit(True)}
    )
    w = Window.partitionBy(key, "_block").orderBy("seq").rowsBetween(-(size - 1), 0)
    both = home.unionByName(halo)
    return (
        both.withColumns({"n": F.count(F.lit(1)).over(w).cast("int"), "rolling_mean": F.avg(value).over(w)})
        .where(~F.col("_halo"))
        .drop("_block", "_halo", "seq")
    )


def sessions(
    df: DataFrame, key: str, ts: str, order: list[Column], value: str, gap_seconds: int, block: int = 1_000_000
) -> DataFrame:
    """Sessions of each key: maximal runs of rows less than ``gap_seconds`` apart.

    A gap of exactly ``gap_seconds`` starts a new session. Rows are numbered in
    global (key, time) order and cut into blocks of ``block`` numbers; each
    block also receives the last row of the block before it. One window pass
    per block finds each row's predecessor (a session starts at a new key or
    after the gap) and counts starts so far; adding the starts of all earlier
    blocks (one small row per block) gives every row a global session number.
    Every window partition holds at most ``block + 1`` rows however many rows
    one key has, and the per-session aggregation combines map-side.

    Returns (key, session_start, session_end, posts, mean) with session_end the
    last time plus the gap.
    """
    numbered = number_rows(df.select(key, ts, value, *order), [F.col(key), F.col(ts), *order])
    blk = F.floor(F.col("seq") / block)
    home = numbered.withColumns({"_block": blk, "_halo": F.lit(False)})
    halo = numbered.where(F.col("seq") % block == block - 1).withColumns({"_block": blk + 1, "_halo": F.lit(True)})
    by_seq = Window.partitionBy("_block").orderBy("seq")
    gap_us = F.lit(gap_seconds * 1_000_000)
    begins = (
        F.lag(key).over(by_seq).isNull()
        | (F.lag(key).over(by_seq) != F.col(key))
        | (F.unix_micros(ts) - F.unix_micros(F.lag(ts).over(by_seq)) >= gap_us)
    )
    flagged = home.unionByName(halo).withColumn("_begins", begins.cast("long")).where(~F.col("_halo"))
    running = F.sum("_begins").over(by_seq.rowsBetween(Window.unboundedPreceding, 0))
    # One row per block, so the global window over blocks is small.
    offsets = (
        flagged.groupBy("_block")
        .agg(F.sum("_begins").alias("_n"))
        .withColumn("_start", F.sum("_n").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)))
        .select("_block", F.coalesce("_start", F.lit(0)).alias("_start"))
    )
    sessioned = (
        flagged.withColumn("_local", running)
        .join(F.broadcast(offsets), "_block")
        .withColumn("_session", F.col("_start") + F.col("_local"))
    )
    return sessioned.groupBy(key, "_session").agg(
        F.min(ts).alias("session_start"),
        (F.max(ts) + F.make_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.count(F.lit(1)).alias("posts"),
        F.avg(value).alias("mean"),
    ).drop("_session")
