"""Packing of tokenized documents into training sequences of one length.

Each task keeps a fixed number of open windows. A document longer than a window first
fills whole windows; its rest goes where it leaves the least room. When it fits nowhere,
the fullest window takes as much of it as it can hold and is emitted. The windows that
are still open at a task's end are few; they are packed together in a second step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.storage import Workspace
from textpulse.llm.tokens import shared_encoder, tokenizer_file
from textpulse.sources.tables import read_table

LENGTH = 1024
OPEN_WINDOWS = 64
#: Tasks whose open windows one task of the second step packs together.
MERGED_TASKS = 64

_COLUMNS = ["doc_id", "start", "ids", "doc_tokens", "sequence", "offset", "closed"]
_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence long, offset long, closed boolean"
_KINDS = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]


@dataclass
class Piece:
    """Consecutive token ids of one document, four bytes each."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[: 4 * at], self.doc_tokens),
            Piece(self.doc_id, self.start + at, self.ids[4 * at :], self.doc_tokens),
        )


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece)


class Packer:
    """Places pieces online into at most ``open_windows`` windows of ``length`` tokens."""

    def __init__(self, length: int, open_windows: int):
        self.length, self.open_windows = length, open_windows
        self.open: list[Window] = []

    def add(self, piece: Piece) -> Iterator[Window]:
        """Place one piece; yields the windows that this fills."""
        while len(piece) >= self.length:
            head, piece = piece.cut(self.length)
            yield Window([head], self.length)
        if not len(piece):
            return
        best = max((w for w in self.open if w.used + len(piece) <= self.length), key=lambda w: w.used, default=None)
        if best is None and len(self.open) < self.open_windows:
            best = Window()
            self.open.append(best)
        if best is None:
            best = max(self.open, key=lambda w: w.used)
            head, piece = piece.cut(self.length - best.used)
            best.add(head)
            self.open.remove(best)
            yield best
            best = Window()
            self.open.append(best)
        best.add(piece)
        if best.used == self.length:
            self.open.remove(best)
            yield best


def _rows(windows: Iterable[tuple[Window, bool]], task: int) -> Iterator[pa.RecordBatch]:
    """Windows as rows, a row per piece; sequence numbers are unique over tasks."""
    rows: list[tuple] = []
    for number, (window, closed) in enumerate(windows):
        offset = 0
        for p in window.pieces:
            rows.append((p.doc_id, p.start, p.ids, p.doc_tokens, (task << 33) + number, offset, closed))
            offset += len(p)
        if len(rows) >= 5_000:
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), _KINDS)], _COLUMNS)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), _KINDS)], _COLUMNS)


def _task() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _pack_texts(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, length: int, open_windows: int) -> Iterator[pa.RecordBatch]:
    encoder, packer, end = shared_encoder(tokenizer_json), Packer(length, open_windows), end_id.to_bytes(4, "little")

    def windows() -> Iterator[tuple[Window, bool]]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = encoder.encode(t or "" for t in part.column("text").to_pylist())
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), texts):
                    ids += end
                    for window in packer.add(Piece(doc_id, 0, ids, len(ids) // 4)):
                        yield window, True
        for window in packer.open:
            yield window, False

    return _rows(windows(), _task())


def _pack_rest(batches: Iterator[pa.RecordBatch], length: int, open_windows: int) -> Iterator[pa.RecordBatch]:
    packer = Packer(length, open_windows)

    def windows() -> Iterator[tuple[Window, bool]]:
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in _COLUMNS[:4])):
                for window in packer.add(Piece(*row)):
                    yield window, True
        for window in packer.open:
            yield window, True

    return _rows(windows(), _task())


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int = 0, length: int = LENGTH, open_windows: int = OPEN_WINDOWS
) -> DataFrame:
    """Token ids of all documents in sequences of at most ``length``.

    ``docs`` needs ``doc_id`` and ``text``; a null text has only the end id. Returns a row per
    piece: ``doc_id``, ``start`` (ids of its document before it), ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens`` (ids of the document with ``end_id``),
    ``sequence_id`` and ``offset`` (ids before it in the sequence). Each id is in exactly one
    piece. Only the last windows of the second step can be shorter than ``length``. A repeated
    row is packed as a document of its own, and so is one without a ``doc_id``; its pieces have none.
    """
    work = Workspace(docs.sparkSession, "packing")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    first = work.save(docs.mapInArrow(lambda b: _pack_texts(b, shared.value, end_id, length, open_windows), _SCHEMA))
    task = F.shiftright("sequence", 33)
    rest = first.where("not closed")
    tasks = (first.agg(F.max(task)).first()[0] or 0) + 1
    rest = rest.repartition(-(-tasks // MERGED_TASKS), F.floor(task / MERGED_TASKS))
    merged = work.save(rest.mapInArrow(lambda b: _pack_rest(b, length, open_windows), _SCHEMA))
    columns = ["doc_id", "start", "ids", "doc_tokens", "offset"]
    return first.where("closed").select(*columns, (F.col("sequence") * 2).alias("sequence_id")).unionByName(
        merged.select(*columns, (F.col("sequence") * 2 + 1).alias("sequence_id"))
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file()).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
