"""The best documents for each of many word queries, with exact scores.

Only the counts of query terms are taken from the texts. They are searched in blocks of
documents. In a block, each query gives every document a mask of the terms it holds.
Documents with one mask form a group that can score no more than the best document of
the block does on each of these terms. The groups are scored from the highest such limit
down, until no further one can enter the best results found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.llm import text
from textpulse.llm.storage import Workspace, share, shared
from textpulse.sources.tables import read_table

#: Results per query.
BEST = 10
#: Documents that are searched together.
BLOCK = 16_384
#: Characters of query text that one pass over the documents looks for.
QUERY_CHARS = 8_000_000


@dataclass
class Queries:
    """Queries as numbers of terms, and the hashes by which the terms are found in texts."""

    ids: list[int]
    terms: list[np.ndarray]  # distinct terms of each query
    repeats: list[np.ndarray]  # how often the query holds each
    hashes: np.ndarray  # in order; a term's number is its place here

    @classmethod
    def read(cls, rows: list[tuple[int, str]]) -> Queries:
        """Rows that share an id are one query of all their texts."""
        found: dict[int, Counter] = {}
        for query_id, passage in rows:
            terms = found.setdefault(query_id, Counter())
            for _, data, offsets in text.chunks(pa.array([passage])):
                terms.update(text.words(data, offsets, text.ALPHANUMERIC).hashes().tolist())
        found = {query_id: terms for query_id, terms in sorted(found.items()) if terms}
        hashes = np.array(sorted(set().union(*found.values())), np.uint64)
        return cls(
            list(found),
            [np.searchsorted(hashes, np.array(list(terms), np.uint64)) for terms in found.values()],
            [np.array(list(terms.values()), np.int64) for terms in found.values()],
            hashes,
        )


def _count_terms(batches: Iterator[pa.RecordBatch], hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The number of terms of each document, and its counts of the terms in ``hashes``."""
    for batch in text.slices(batches, "text"):
        ids = batch.column("doc_id").to_pylist()
        for first, data, offsets in text.chunks(batch.column("text")):
            words = text.words(data, offsets, text.ALPHANUMERIC)
            seen = words.hashes()
            term = np.minimum(np.searchsorted(hashes, seen), len(hashes) - 1) if len(hashes) else np.zeros(len(seen), np.int64)
            known = hashes[term] == seen if len(hashes) else np.zeros(len(seen), bool)
            doc, term, count = text.count_pairs(words.doc[known], term[known])
            edges = np.searchsorted(doc, np.arange(len(offsets)))
            term, count = term.astype(np.uint32), count.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[first : first + len(offsets) - 1], pa.int64()),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array([term[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                    pa.array([count[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                ],
                ["doc_id", "n_terms", "terms", "counts"],
            )


def _joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).astype(np.int64)


def _holders(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each term."""
    total = np.zeros(terms, np.int64)
    for batch in batches:
        total += np.bincount(_joined(batch.column("terms")), minlength=terms)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held], pa.int64())], ["term", "holders"])


@dataclass
class Collection:
    """What a score needs to know of all documents."""

    documents: int  # that have a term
    terms: int  # of all of them, with repeats
    weights: np.ndarray  # of each query term


def term_weight(documents: int, holders: int) -> int:
    """Rare terms weigh more: a thousand times the logarithm of the odds against holding the term, rounded down."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Block:
    """Term counts of some documents, ordered by term, and what each count adds to a score."""

    def __init__(self, collection: Collection, doc_ids: np.ndarray, n_terms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        self.doc_ids = doc_ids
        doc = np.repeat(np.arange(len(doc_ids)), sizes)
        length = 25 + 75 * n_terms * collection.documents // max(collection.terms, 1)
        order = np.argsort(terms, kind="stable")
        self.doc, counts, terms = doc[order], counts[order], terms[order]
        self.value = collection.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[self.doc]))
        self.edges = np.searchsorted(terms, np.arange(len(collection.weights) + 1))

    def holders(self, term: int) -> slice:
        return slice(self.edges[term], self.edges[term + 1])

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: int, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``best`` of ``found`` and this block's documents, as (-score, doc_id) in order."""
        spans = [self.holders(t) for t in terms.tolist()]
        spans = [(span, r) for span, r in zip(spans, repeats.tolist()) if span.stop > span.start and self.value[span].any()]
        if not spans:
            return found
        # Masks of 63 terms at a time; documents that differ in any of them get different groups.
        group = np.zeros(len(self.doc_ids), np.int64)
        for first in range(0, len(spans), 63):
            mask = np.zeros(len(group), np.int64)
            for bit, (span, _) in enumerate(spans[first : first + 63]):
                mask[self.doc[span]] |= 1 << bit
            if first:
                mask = np.unique(mask, return_inverse=True)[1]
                group = group * (int(mask.max()) + 1) + mask
            else:
                group = mask
            _, example, group = np.unique(group, return_index=True, return_inverse=True)
        limit = np.zeros(len(example), np.int64)
        place = np.full(len(self.doc_ids), -1)
        place[example] = np.arange(len(example))
        for span, r in spans:
            holding = place[self.doc[span]]
            limit[holding[holding >= 0]] += r * int(self.value[span].max())

        by_limit = np.argsort(-limit, kind="stable")
        rank = np.empty(len(limit), np.int64)
        rank[by_limit] = np.arange(len(limit))
        docs = np.argsort(rank[group], kind="stable")
        limits = limit[group[docs]]
        start, step = 0, 4 * best
        while start < len(docs):
            least = -found[-1][0] if len(found) == best else 1
            end = min(start + step, int(np.searchsorted(-limits, -least, "right")))
            if end <= start:
                break
            part = np.sort(docs[start:end])
            score = np.zeros(len(part), np.int64)
            for span, r in spans:
                holders = self.doc[span]
                at = np.minimum(np.searchsorted(holders, part), len(holders) - 1)
                score += np.where(holders[at] == part, r * self.value[span][at], 0)
            hits = np.flatnonzero(score >= least)
            found = sorted(found + list(zip((-score[hits]).tolist(), self.doc_ids[part[hits]].tolist())))[:best]
            start, step = end, 2 * step
        return found


def _blocks(batches: Iterator[pa.RecordBatch], collection: Collection, size: int) -> Iterator[Block]:
    waiting: list[pa.RecordBatch] = []

    def block() -> Block:
        table = pa.Table.from_batches(waiting).combine_chunks()
        sizes = np.array([len(t) // 4 for t in table.column("terms").to_pylist()], np.int64)
        doc_ids, n_terms = (table.column(c).to_numpy() for c in ("doc_id", "n_terms"))
        return Block(collection, doc_ids, n_terms, sizes, _joined(table.column("terms")), _joined(table.column("counts")))

    for batch in batches:
        for first in range(0, batch.num_rows, size):
            part = batch.slice(first, size)
            if waiting and sum(b.num_rows for b in waiting) + part.num_rows > size:
                yield block()
                waiting = []
            waiting.append(part)
    if waiting:
        yield block()


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, collection: Collection, best: int, size: int) -> Iterator[pa.RecordBatch]:
    found: list[list[tuple[int, int]]] = [[] for _ in queries.ids]
    for block in _blocks(batches, collection, size):
        found = [block.search(t, r, best, f) for t, r, f in zip(queries.terms, queries.repeats, found)]
    rows = [(query, doc_id, -score) for query, hits in zip(queries.ids, found) for score, doc_id in hits]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["item_id", "doc_id", "score"])


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, query_chars: int = QUERY_CHARS, block: int = BLOCK) -> DataFrame:
    """The ``best`` documents for each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and ``text``. Terms are runs of
    letters, digits and characters beyond ASCII, compared without regard to the case of A-Z.
    A term adds more the rarer it is in the collection and the more often it stands in the
    document, less so in long documents, and as often as the query repeats it. Only scores
    above 0 count; equal ones go by ``doc_id``.

    Null and empty texts have no terms. Rows without an id are left out. A repeated document row
    is ranked as a document of its own; a repeated query row counts once, and different texts of
    one ``item_id`` are one query. All queries are looked for in every document, in as many
    passes as their text needs at ``query_chars`` characters each.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "ranked-search")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    queries = queries.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, math.ceil((queries.agg(F.sum(F.length("text"))).first()[0] or 0) / query_chars))
    results = None
    for k in range(passes):
        own = Queries.read([tuple(r) for r in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()])
        found = _rank(docs, own, work, best, block)
        results = found if results is None else results.union(found)
    return results


def _rank(docs: DataFrame, queries: Queries, work: Workspace, best: int, block: int) -> DataFrame:
    terms, hashes = len(queries.hashes), share(docs, queries.hashes)
    counts = work.save(
        docs.mapInArrow(lambda batches: _count_terms(batches, shared(hashes)), "doc_id long, n_terms long, terms binary, counts binary")
    )
    documents, all_terms = counts.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = counts.select("terms").mapInArrow(lambda batches: _holders(batches, terms), "term long, holders long")
    weights = np.zeros(terms, np.int64)
    for term, n in holders.groupBy("term").agg(F.sum("holders")).collect():  # at most one row for each query term
        weights[term] = term_weight(documents, n)

    plan = share(docs, (queries, Collection(documents, all_terms, weights)))
    found = counts.mapInArrow(lambda batches: _search(batches, *shared(plan), best, block), "item_id long, doc_id long, score long")
    # Each task returns its best few; they are merged in two steps, as there may be very many tasks.
    found = found.withColumn("part", F.spark_partition_id() % 64)
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
