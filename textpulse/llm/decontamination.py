"""Find and remove passages of benchmark items in training texts.

The distinct word windows of the items are broadcast as a hash set. Each document
is scanned once; a window whose hash is in the set counts only if its words are
equal too. Items beyond the size that one broadcast may have are scanned for in
several passes, each of which adds its hits to those of the passes before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm import text
from textpulse.llm.storage import Workspace, share, shared, without
from textpulse.sources.tables import read_table

WINDOW = 10
#: Characters of item text whose windows are held in one broadcast.
BROADCAST_CHARS = 8_000_000

SPAN = "struct<first_word:int,last_word:int,first_char:int,last_char:int>"
HITS = f"doc_id long, text string, n_words long, spans array<{SPAN}>, items array<long>"


class WindowIndex:
    """The distinct windows of some items: by length and hash, their words and the items that hold them."""

    def __init__(self, items: list[tuple[int, str]], width: int):
        self.by_length: dict[int, dict[int, dict[bytes, set[int]]]] = {}
        for item_id, passage in items:
            for _, data, offsets in text.chunks(pa.array([passage])):
                found = text.words(data, offsets, text.ALPHANUMERIC)
                n = len(found.start)
                size = min(n, width)
                if not n:
                    continue
                for i, h in enumerate(text.windows(found.hashes(), size).tolist()):
                    same_hash = self.by_length.setdefault(size, {}).setdefault(h, {})
                    same_hash.setdefault(found.text(i, i + size), set()).add(item_id)
        self.sorted = {size: np.sort(np.fromiter(w, np.uint64, len(w))) for size, w in self.by_length.items()}
        self.filters = {size: self._filter(keys) for size, keys in self.sorted.items()}

    @staticmethod
    def _filter(keys: np.ndarray) -> np.ndarray:
        present = np.zeros(1 << 20, bool)
        present[keys >> np.uint64(44)] = True
        return present

    def find(self, found: text.Words) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, length, items) of every window that occurs, by length and then in order."""
        hashes = found.hashes()
        for size, keys in self.sorted.items():
            seen = text.windows(hashes, size)
            at = np.flatnonzero(self.filters[size][seen >> np.uint64(44)])
            at = at[np.isin(seen[at], keys)]
            at = at[found.doc[at] == found.doc[at + size - 1]]
            for i in at.tolist():
                items = self.by_length[size][int(seen[i])].get(found.text(i, i + size))
                if items:
                    yield i, size, items


def _scan(index: WindowIndex, batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Adds what ``index`` finds in each text to the row's ``spans`` and ``items``; the ``last`` pass leaves out the text."""
    for batch in batches:
        rows = []
        spans_before, items_before = (batch.column(c).to_pylist() for c in ("spans", "items"))
        for first, data, offsets in text.chunks(batch.column("text")):
            found = text.words(data, offsets, text.ALPHANUMERIC)
            hits = [(i, size, hit) for i, size, hit in index.find(found)]
            items: dict[int, set[int]] = {}
            for doc in range(len(offsets) - 1):
                if items_before[first + doc]:
                    items[doc] = set(items_before[first + doc])
                    start = int(found.first[doc])
                    hits += [(start + s["first_word"], s["last_word"] - s["first_word"], ()) for s in spans_before[first + doc]]
            runs: dict[int, list[list[int]]] = {}
            for i, size, hit in sorted(hits, key=lambda x: x[:2]):
                doc = int(found.doc[i])
                items.setdefault(doc, set()).update(hit)
                own = runs.setdefault(doc, [])
                if own and i <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], i + size)
                else:
                    own.append([i, i + size])
            for doc, n in enumerate(np.diff(found.first).tolist()):
                spans = []
                if doc in runs:
                    raw = data[offsets[doc] : offsets[doc + 1]]
                    chars = np.cumsum((raw & 0xC0) != 0x80)  # characters up to and with each byte
                    for i, j in runs[doc]:
                        a, b = int(found.start[i] - offsets[doc]), int(found.end[j - 1] - offsets[doc])
                        spans.append((i - int(found.first[doc]), j - int(found.first[doc]), int(chars[a]) - 1, int(chars[b - 1])))
                rows.append((n, spans, sorted(items.get(doc, ()))))
        names = ("first_word", "last_word", "first_char", "last_char")
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.nulls(batch.num_rows, pa.string()) if last else batch.column("text").cast(pa.string()),
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([[dict(zip(names, s)) for s in r[1]] for r in rows], pa.list_(pa.struct([(n, pa.int32()) for n in names]))),
                pa.array([r[2] for r in rows], pa.list_(pa.int64())),
            ],
            ["doc_id", "text", "n_words", "spans", "items"],
        )


def find_benchmark_passages(docs: DataFrame, items: DataFrame, width: int = WINDOW, broadcast_chars: int = BROADCAST_CHARS) -> DataFrame:
    """Where documents repeat windows of ``width`` words of benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``.
    Words are runs of letters, digits and characters beyond ASCII, compared
    without regard to the case of A-Z. An item of fewer words is one window; items
    without an id or words have none.

    Returns a row per document row: ``doc_id``, ``n_words``, ``spans`` (word and character
    ranges that are covered, ends exclusive, apart and in order) and ``items`` (ids of
    the items found). Null and empty texts have no words and no spans.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(1, math.ceil(chars / broadcast_chars))
    none = [F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"), F.expr("cast(array() as array<long>)").alias("items")]
    rows, work = docs.select("doc_id", "text", *none), Workspace(spark, "benchmark-passages")
    for k in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == k)
        index = share(docs, WindowIndex([(r[0], r[1]) for r in own.collect()], width))
        last = k == groups - 1
        rows = rows.mapInArrow(lambda batches, index=index, last=last: _scan(shared(index), batches, last), HITS)
        if not last:
            rows = work.save(rows)  # so that only one group's windows are in memory
    return rows.drop("text")


def hit_words(spans) -> F.Column:
    """Number of words that the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.last_word - s.first_word)


def remove_contaminated(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a benchmark item was found; rows and columns else as they are."""
    return without(docs, found.where(F.size("items") > 0))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats ten-word windows of benchmark items."""
    found = find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        hit_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
