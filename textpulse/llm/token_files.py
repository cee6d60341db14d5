"""Compressed files of token ids.

Blocks of ids are coded by a range coder whose probabilities adapt as it goes. The last
one and the last two ids each predict the next (orders 1 and 2); an id that neither
foresaw is coded by its order-0 frequency among the ids of its row, which are stored once
per row. How far each prediction is trusted is learned for how sure it is and over all,
and the two are mixed. Every block starts afresh and has a checksum, so each can be
decoded, and damage found, on its own. Blocks of one row are coded side by side, one
numpy lane each.

A file row holds whole documents in ascending order of their ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.llm.storage import Workspace
from textpulse.llm.tokens import shared_encoder, tokenizer_file
from textpulse.sources.tables import read_table

BLOCK_IDS = 1024
#: Ids after which a file row ends with the document at hand.
ROW_IDS = 4_000_000

_SLOTS = 2048  # predictions that a block remembers per order
_SURE = 4  # levels of sureness of each prediction, a power of two
_RATE = 5
_SHARE_BITS, _ID_BITS = 16, 20  # precision of the shares of the predictions and of the ids
_LEAST = np.int64(1 << 44)  # width of an interval before each id; below it, another word is moved

_ROW = (
    "part int, number int, doc_ids array<long>, lengths array<long>, n_ids long, "
    "counts array<int>, blocks array<binary>, checksums array<long>"
)


class _Model:
    """The adaptive state of all lanes: what each context was followed by, and how often each order was right.

    A step's symbol is 0 if the last two ids foresaw the id, 1 if only the last one did, else 2.
    Tables hold the lanes side by side, as many lanes look up the same frequent contexts.
    """

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        # Each guess times _SURE plus its level of sureness, so that one look into these large tables finds both.
        self.seen = np.full((2, _SLOTS * lanes), -_SURE, np.int32)
        self.found = np.zeros((2, lanes), np.int32)
        # Where the shares of symbol 0 and of symbols 0 and 1 end, of 65536; both ends lie in 64 bits to be looked up at once.
        start = np.array([1 << 14, 1 << 15], np.int32)
        self.overall = np.tile(start, (lanes, 1))
        self.by_sureness = np.full(_SURE * _SURE * lanes, start.view(np.int64)[0])
        # Where the two ends move after each symbol; every symbol keeps a share.
        self.towards = np.array([[65472, 65504], [32, 65504], [32, 64]], np.int32).view(np.int64)[:, 0]
        self.previous, self.one_before = np.zeros((2, lanes), np.uint16)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Guesses by two ids and by one, and where the shares of the first two symbols end."""
        both = (self.previous * np.uint16(40503) + self.one_before * np.uint16(10007)) >> 3
        lanes = np.int64(len(self.lane))
        self.at = [(slot & (_SLOTS - 1)) * lanes + self.lane for slot in (both, self.previous)]
        for seen, at, found in zip(self.seen, self.at, self.found):
            seen.take(at, out=found, mode="clip")
        levels = self.found & (_SURE - 1)
        self.context = (levels[0] * _SURE + levels[1]) * lanes + self.lane
        self.own = self.by_sureness.take(self.context).view(np.int32).reshape(-1, 2)
        return self.found >> _SURE.bit_length() - 1, ((3 * self.own + self.overall) >> 2).T

    def update(self, ids: np.ndarray, symbols: np.ndarray) -> None:
        towards = self.towards.take(symbols).view(np.int32).reshape(-1, 2)
        self.by_sureness[self.context] = (self.own + ((towards - self.own) >> _RATE)).view(np.int64)[:, 0]
        self.overall += (towards - self.overall) >> _RATE
        unsure = ids * np.int32(_SURE)
        level = (self.found - unsure).view(np.uint32)  # of a right guess; otherwise _SURE or more
        new = unsure + np.minimum(level + 1, _SURE - 1).view(np.int32) * (level < _SURE)
        for seen, at, guess in zip(self.seen, self.at, new):
            seen[at] = guess
        self.one_before, self.previous = self.previous, ids.astype(np.uint16)


class _Frequencies:
    """Order-0 shares of the ids of a row: in proportion to their counts, and never empty."""

    def __init__(self, counts: np.ndarray):
        self.present = np.flatnonzero(counts)
        so_far = np.concatenate([[0], np.cumsum(counts[self.present], dtype=np.int64)])
        ends = so_far * ((1 << _ID_BITS) - len(self.present)) // so_far[-1] + np.arange(len(so_far))
        self.begin, self.size = np.zeros((2, len(counts)), np.int64)
        self.begin[self.present], self.size[self.present] = ends[:-1], np.diff(ends)


def encode_blocks(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[list[bytes], list[int], np.ndarray]:
    """Coded blocks of about ``block_ids`` ids (under 65536), their checksums, and how often each id occurs."""
    if not len(ids):
        return [], [], np.zeros(0, np.int64)
    lanes = -(-len(ids) // block_ids)
    steps = -(-len(ids) // lanes)
    lanes = -(-len(ids) // steps)
    grid = np.zeros(lanes * steps, np.int32)
    grid[: len(ids)] = ids
    counts = np.bincount(grid)
    order_0 = _Frequencies(counts)
    grid = grid.reshape(lanes, steps)
    model = _Model(lanes)
    # Each lane's interval; what has left it are words of 16 bits, and above them what later steps carried over.
    low, width = np.zeros(lanes, np.int64), np.full(lanes, 1 << 48)
    words = np.zeros((lanes, 3 * steps + 1), np.uint32)
    at = np.arange(lanes) * words.shape[1]
    for now in np.ascontiguousarray(grid.T):
        (by_two, by_one), (end_0, end_1) = model.predict()
        other = by_two != now
        new = other & (by_one != now)
        part = width >> _SHARE_BITS
        end_0, end_1 = part * end_0, part * end_1
        begin = np.where(new, end_1, end_0 * other)
        low += begin
        width = np.where(new, part << _SHARE_BITS, np.where(other, end_1, end_0)) - begin
        part = (width >> _ID_BITS) * new
        low += part * order_0.begin.take(now)
        width = np.where(new, part * order_0.size.take(now), width)
        short = np.flatnonzero(width < _LEAST)
        while len(short):
            full, wider = low[short], width[short] << 16
            words.reshape(-1)[at[short]] = full >> 32
            low[short], width[short] = (full & 0xFFFFFFFF) << 16, wider
            at[short] += 1
            short = short[wider < _LEAST]
        model.update(now, other.view(np.int8) + new.view(np.int8))
    words.reshape(-1)[at] = (low + 0xFFFFFFFF) >> 32
    used = at % words.shape[1] + 1
    words = words[:, : used.max()]
    while (carried := words[:, 1:] >> 16).any():
        words[:, 1:] &= 0xFFFF
        words[:, :-1] += carried
    blocks = [row[:n].tobytes() for row, n in zip(words.astype("<u2"), used)]
    return blocks, [zlib.crc32(row) for row in grid.astype("<u2")], counts


def decode_blocks(blocks: list[bytes], checksums: list[int], counts: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of :func:`encode_blocks`; raises ValueError if a block is damaged."""
    if not blocks:
        return np.zeros(0, np.int64)
    lanes = len(blocks)
    steps = -(-n_ids // lanes)
    order_0 = _Frequencies(np.asarray(counts))
    id_at = np.repeat(order_0.present.astype(np.uint16), order_0.size[order_0.present])
    words = np.zeros((lanes, max(map(len, blocks)) // 2 + 3), np.uint16)
    for row, block in zip(words, blocks):
        row[: len(block) // 2] = np.frombuffer(block, "<u2")
    # Where the code lies in each lane's interval. Damaged code may lie outside; looking up with "clip" allows for that.
    code, width = words[:, :3] @ np.array([1 << 32, 1 << 16, 1]), np.full(lanes, 1 << 48)
    at = np.arange(lanes) * words.shape[1] + 3
    model = _Model(lanes)
    grid = np.zeros((steps, lanes), np.int32)
    for now in grid:
        (by_two, by_one), (end_0, end_1) = model.predict()
        part = width >> _SHARE_BITS
        end_0, end_1 = part * end_0, part * end_1
        other, new = code >= end_0, code >= end_1
        begin = np.where(new, end_1, end_0 * other)
        code -= begin
        width = np.where(new, part << _SHARE_BITS, np.where(other, end_1, end_0)) - begin
        part = width >> _ID_BITS
        found = id_at.take((code.view(np.uint64) // part.view(np.uint64)).view(np.int64), mode="clip")
        now[:] = np.where(new, found, np.where(other, by_one, by_two))
        part *= new
        code -= part * order_0.begin.take(found)
        width = np.where(new, part * order_0.size.take(found), width)
        short = np.flatnonzero(width < _LEAST)
        while len(short):
            wider = width[short] << 16
            code[short] = code[short] << 16 | words.reshape(-1).take(at[short], mode="clip")
            width[short] = wider
            at[short] += 1
            short = short[wider < _LEAST]
        model.update(now, other.view(np.int8) + new.view(np.int8))
    grid = np.ascontiguousarray(grid.T)
    for i, (row, check) in enumerate(zip(grid.astype("<u2"), checksums)):
        if zlib.crc32(row) != check:
            raise ValueError(f"block {i} is damaged")
    return grid.reshape(-1)[:n_ids]


def _encode_rows(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = shared_encoder(tokenizer_json), end_id.to_bytes(4, "little")
    part, number = TaskContext.get().partitionId(), 0
    doc_ids: list[int] = []
    texts: list[bytes] = []
    size = 0

    def row() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), np.uint32)
        blocks, checksums, counts = encode_blocks(ids)
        values = {
            "part": pa.array([part], pa.int32()),
            "number": pa.array([number], pa.int32()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
            "n_ids": pa.array([len(ids)], pa.int64()),
            "counts": pa.array([counts], pa.list_(pa.int32())),
            "blocks": pa.array([blocks], pa.list_(pa.binary())),
            "checksums": pa.array([checksums], pa.list_(pa.int64())),
        }
        return pa.RecordBatch.from_arrays(list(values.values()), list(values))

    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            some = batch.slice(first, 500)
            encoded = encoder.encode(t or "" for t in some.column("text").to_pylist())
            for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoded):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= ROW_IDS:
                    yield row()
                    number, size, doc_ids, texts = number + 1, 0, [], []
    if doc_ids:
        yield row()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the ids to ``path`` in ascending order of doc_id.

    ``end_id`` follows each document; a null text has only that. The tokenizer's ids must be
    below 65536. Repeated rows are written each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    docs.mapInArrow(lambda b: _encode_rows(b, shared.value, end_id), _ROW).write.parquet(path)


def _decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_blocks(row["blocks"], row["checksums"], row["counts"], row["n_ids"]).astype(np.uint32)
            ends = np.cumsum(row["lengths"])
            begins = ends - row["lengths"]
            for k in range(0, len(ends), 2_000):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"][k : k + 2_000], pa.int64()),
                        pa.array(row["start"] + begins[k : k + 2_000]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(begins[k : k + 2_000], ends[k : k + 2_000])], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit) per document."""
    rows = spark.read.schema(_ROW).parquet(path)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per file
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("before"))
    sizes = rows.select("part", "number", F.coalesce(F.sum("n_ids").over(earlier.partitionBy("part").orderBy("number")), F.lit(0)).alias("inside"))
    starts = sizes.join(F.broadcast(parts), "part").select("part", "number", (F.col("before") + F.col("inside")).alias("start"))
    return rows.join(F.broadcast(starts), ["part", "number"]).mapInArrow(_decode_rows, "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token files and reports what the files hold of each."""
    path = f"{Workspace(spark, 'token-files').folder}/ids"
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file(), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
