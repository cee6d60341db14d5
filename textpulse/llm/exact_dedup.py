"""Exact duplicates by distributed most-significant-byte-first partitioning.

Documents are split into groups by their first bytes, those groups by the next bytes,
and so on. A document leaves as soon as it is alone in its group; documents that
reach their end together are equal. No digest decides what is equal.

Equal texts within one Arrow batch are first put together by the same splitting, so
a text with very many copies enters the shuffles once per batch.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.storage import Workspace, texts_of
from textpulse.sources.tables import read_table

#: Bytes of the first split, and how many times as many each later split takes.
FIRST_BYTES, GROWTH = 64, 16


def _lowered(column: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(column, ""))


def equal_groups(texts: list[bytes]) -> list[list[int]]:
    """Positions of equal texts, found by splitting on successive bytes; every position is in one group."""
    done, open_groups = [], [(list(range(len(texts))), 0, FIRST_BYTES)]
    while open_groups:
        rows, start, width = open_groups.pop()
        parts = defaultdict(list)
        for row in rows:
            parts[texts[row][start : start + width]].append(row)
        for digit, part in parts.items():
            if len(part) == 1 or len(digit) < width:
                done.append(part)
            else:
                open_groups.append((part, start + width, GROWTH * width))
    return done


def _first_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        texts = _lowered(batch.column("text")).cast(pa.binary()).to_pylist()
        leader = [0] * len(ids)
        for group in equal_groups(texts):
            first = max(ids[row] for row in group)
            for row in group:
                leader[row] = first
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(leader, pa.int64()),
                pa.array([t[:FIRST_BYTES] for t in texts], pa.binary()),
                pa.array([len(t) > FIRST_BYTES for t in texts], pa.bool_()),
                pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
            ],
            ["doc_id", "leader", "digit", "more", "sha256"],
        )


def _lower_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digits = pa.array([digit.lower() for digit in batch.column("digit").to_pylist()], pa.binary())  # A-Z only, in bytes
        yield batch.set_column(batch.schema.get_field_index("digit"), "digit", digits)


def _split(rows: DataFrame, *digits: str) -> DataFrame:
    """Rows (``id``, ``more``) whose digits another document has too: ``id``, the new ``part``, and ``more``."""
    keys = [*digits, "more"]
    parts = rows.groupBy(*keys).agg(F.min("id").alias("next_part"), F.max("id").alias("_last")).where("next_part < _last")
    return rows.join(parts.drop("_last"), keys).select("id", F.col("next_part").alias("part"), "more").distinct()


def _next_digits(docs: DataFrame, open_ids: DataFrame, start: int, width: int) -> DataFrame:
    """The ``width`` bytes from ``start`` on of the texts of ``open_ids``; only these bytes are shuffled."""
    cut = docs.select("doc_id", F.substring(F.col("text").cast("binary"), start + 1, width + 1).alias("text"))
    return (
        texts_of(cut, open_ids.select("id", "part"), "id")
        .select("id", "part", F.substring("text", 1, width).alias("digit"), (F.length("text") > width).alias("more"))
        .mapInArrow(_lower_digits, "id long, part long, digit binary, more boolean")
    )


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal apart from the case of A-Z.

    ``docs`` needs ``doc_id`` and ``text``; null counts as an empty text. Returns a row per
    document row: ``doc_id``, ``keep_id`` (the largest doc_id of the group), ``group_size``
    and ``sha256`` (of the lower-cased text, for reference only). A repeated row counts as
    a copy; rows that share a doc_id must have the same text.
    """
    work = Workspace(docs.sparkSession, "exact-copies")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    members = work.save(docs.mapInArrow(_first_split, "doc_id long, leader long, digit binary, more boolean, sha256 binary"))

    split = work.save(_split(members.where("doc_id = leader").select(F.col("leader").alias("id"), "digit", "more"), "digit"))
    groups = split.where("not more")
    start, width = FIRST_BYTES, GROWTH * FIRST_BYTES
    while not (open_ids := split.where("more")).isEmpty():
        split = work.save(_split(_next_digits(docs, open_ids, start, width), "part", "digit"))
        groups = groups.union(split.where("not more"))
        start, width = start + width, GROWTH * width

    # A group with very many copies has one leader per batch, so its rows are joined by leader and not by group.
    leaders = members.groupBy("leader").agg(F.count("*").alias("n"))
    leaders = leaders.join(groups, leaders.leader == groups.id, "left").select("leader", F.coalesce("part", "leader").alias("group"), "n")
    sizes = leaders.groupBy("group").agg(F.max("leader").alias("keep_id"), F.sum("n").alias("group_size"))
    found = leaders.join(sizes, "group").select("leader", "keep_id", "group_size")
    return members.join(found, "leader").select("doc_id", "keep_id", "group_size", "sha256")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, the copy that stays and the size of its group."""
    return find_exact_copies(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
