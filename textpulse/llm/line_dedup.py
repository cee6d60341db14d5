"""Removal of lines that many documents repeat.

Hashes of the long lines are sorted over all tasks by hash, then by document from the
largest id. Each task streams over its range: the first document of a hash keeps its
lines, the others lose them once enough documents are known to share it. Range bounds
may cut through a hash with very many documents, so the rows of the first and the last
hash of a range stay undecided until a small table of totals settles them.

Texts don't move for this; the result is a compressed bitmap of kept lines per document.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from textpulse.llm.storage import Workspace, free_name
from textpulse.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCS = 5

_SPACES = " \t\n\x0b\x0c\r"
_LINES = "doc_id long, n_lines long, lines array<struct<hash:binary,positions:binary>>"
_OCCURRENCES = "hash binary, doc_id long, positions binary, docs long, undecided boolean"


def _line_hashes(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Per document the number of lines, and the hash and positions of each distinct long line."""
    for batch in batches:
        counts, lines = [], []
        for body in batch.column("text").to_pylist():
            own: dict[bytes, list[int]] = {}
            parts = (body or "").split("\n")
            for position, line in enumerate(parts):
                if len(line) >= min_chars and len(key := line.strip(_SPACES)) >= min_chars:
                    digest = hashlib.blake2b(key.encode().lower(), digest_size=16).digest()
                    own.setdefault(digest, []).append(position)
            counts.append(len(parts))
            lines.append([{"hash": h, "positions": array("i", p).tobytes()} for h, p in own.items()])
        kind = pa.list_(pa.struct([("hash", pa.binary()), ("positions", pa.binary())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(lines, kind)], ["doc_id", "n_lines", "lines"]
        )


def decide(rows: Iterable[tuple[bytes, int, bytes]], min_docs: int) -> Iterator[tuple[bytes, int, bytes, int, bool]]:
    """The lines to drop in one sorted range of (hash, doc_id, positions), and those left undecided.

    The fourth value is the number of documents that an undecided row stands for. At
    most ``min_docs`` rows are held at a time.
    """
    current, previous, top, docs, first, held = None, None, None, 0, True, []
    for key, doc_id, positions in rows:
        if key != current:
            first = current is None
            current, previous, top, docs, held = key, None, doc_id, 0, []
        is_new = doc_id != previous
        previous = doc_id
        docs += is_new
        if first:
            yield key, doc_id, positions, int(is_new), True
        elif doc_id == top or docs < min_docs:
            held.append((doc_id, positions, int(is_new)))
        else:
            yield from ((key, d, p, 0, False) for d, p, _ in held if d != top)
            held = []
            yield key, doc_id, positions, 0, False
    if current is not None and not first:
        if docs < min_docs:
            yield from ((current, d, p, n, True) for d, p, n in held)
        else:
            yield current, top, b"", docs, True


def _decide_batches(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("hash", "doc_id", "positions"))))
    kinds = (pa.binary(), pa.int64(), pa.binary(), pa.int64(), pa.bool_())
    out: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = [pa.array(list(c), kind) for c, kind in zip(zip(*out), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "positions", "docs", "undecided"])

    for row in decide(rows, min_docs):
        out.append(row)
        if len(out) == 50_000:
            yield flush()
            out = []
    if out:
        yield flush()


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dropped, keep = [], []
        for n, positions in zip(batch.column("n_lines").to_pylist(), batch.column("positions").to_pylist()):
            bits = np.ones(n, bool)
            bits[np.frombuffer(b"".join(positions or ()), np.int32)] = False
            dropped.append(n - int(bits.sum()))
            keep.append(zlib.compress(np.packbits(bits).tobytes(), 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_lines"), pa.array(dropped, pa.int64()), pa.array(keep, pa.binary())],
            ["doc_id", "n_lines", "n_dropped", "keep"],
        )


def find_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Which lines each document keeps.

    ``docs`` needs ``doc_id`` and ``text``. Lines end at a line feed and are compared without
    white space at their ends and without regard to the case of A-Z. A line of at least
    ``min_chars`` characters in at least ``min_docs`` documents stays only in the document
    with the largest doc_id. Shorter lines always stay.

    Returns a row per document: ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep``, a
    zlib-compressed bitmap with a bit per line, highest bit first. A null or empty text is
    one empty line. Repeated rows are one document.
    """
    work = Workspace(docs.sparkSession, "repeated-lines")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    lines = work.save(docs.mapInArrow(lambda batches: _line_hashes(batches, min_chars), _LINES))
    found = (
        lines.select("doc_id", F.inline("lines"))
        .repartitionByRange("hash", F.desc("doc_id"))
        .sortWithinPartitions("hash", F.desc("doc_id"))
        .select("hash", "doc_id", "positions")
        .mapInArrow(lambda batches: _decide_batches(batches, min_docs), _OCCURRENCES)
    )
    found = work.save(found)
    undecided = found.where("undecided")
    # At most the first and the last hash of each range are here.
    totals = undecided.groupBy("hash").agg(F.sum("docs").alias("n"), F.max("doc_id").alias("top")).where(F.col("n") >= min_docs)
    late = undecided.join(F.broadcast(totals), "hash").where("doc_id < top")
    dropped = found.where("not undecided").select("doc_id", "positions").union(late.select("doc_id", "positions"))
    dropped = dropped.groupBy("doc_id").agg(F.collect_list("positions").alias("positions"))
    per_doc = lines.groupBy("doc_id").agg(F.max("n_lines").alias("n_lines")).join(dropped, "doc_id", "left")
    return per_doc.mapInArrow(_bitmaps, "doc_id long, n_lines long, n_dropped long, keep binary")


@F.arrow_udf(StringType())
def _kept_text(body: pa.Array, n_dropped: pa.Array, keep: pa.Array) -> pa.Array:
    out = body.to_pylist()
    for i, (n, bitmap) in enumerate(zip(n_dropped.to_pylist(), keep.to_pylist())):
        if n:
            parts = out[i].split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(parts))
            out[i] = "\n".join(part for part, bit in zip(parts, bits.tolist()) if bit)
    return pa.array(out, pa.string())


def keep_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``docs`` with the text that ``lines`` (see :func:`find_repeated_lines`) keeps; rows and other columns stay."""
    names = {c: free_name(docs, f"_{c}") for c in ("doc_id", "n_dropped", "keep")}
    lines = lines.where("n_dropped > 0").select(*(F.col(c).alias(name) for c, name in names.items()))
    joined = docs.join(lines, docs["doc_id"] == F.col(names["doc_id"]), "left")
    return joined.withColumn("text", _kept_text(docs["text"], F.col(names["n_dropped"]), F.col(names["keep"]))).select(*docs.columns)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's lines, those lost to other documents, and a digest of the text that stays."""
    docs = read_table(spark, sf_dir, "documents")
    lines = Workspace(spark, "kept-lines").save(find_repeated_lines(docs))
    kept = keep_lines(docs.select("doc_id", "text"), lines)
    kept = kept.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
    return lines.join(kept, "doc_id").select("doc_id", "n_lines", "n_dropped", "kept_sha256")
