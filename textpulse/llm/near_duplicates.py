"""Near-duplicate documents by an exact Jaccard join over word shingles.

The universe of shingles is cut into segments by hash. Two sets that are similar enough
differ in so few shingles that at least one segment must agree, or differ by one shingle
where the plan allows for that. How many segments there are, and how many of them also
index their one-deletion neighbourhoods, is chosen for each band of set sizes by the
rows this writes and the false matches it lets through.

Many sets share an index key by chance only. A small bitmap of each set, with the parity of its
shingles' hashes, tells how many shingles two sets differ by at least, which rules out most such
pairs. Each set of a key is compared with one of them first, another one for each key; this
joins most copies. Only keys whose sets are still apart are compared in full. So chance matches
never add up to groups that grow with the corpus. In what is left the similarities are counted
exactly, large groups in pairs of blocks. Only the links that join something new go on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm import text
from textpulse.llm.components import connected_components
from textpulse.llm.storage import Workspace, texts_of, without
from textpulse.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
#: Ratio of the largest to the smallest set size of a band.
BAND = 1.3
#: Sets that share half their shingles with a given one without being its duplicates, for the plan's costs.
HALF_SIMILAR = 30
#: Shingles whose sets are compared in one block.
BLOCK_SHINGLES = 1_500_000
#: Bytes of text whose shingles or index keys a task holds at a time.
KEYED_BYTES = 4 << 20
#: Share of the documents that makes a shingle frequent, and the slots by whose counts that is told.
FREQUENT, SLOTS = 0.002, 1 << 17


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; fewer words than ``width`` make one shingle."""
    for _, data, offsets in text.chunks(column):
        found = text.words(data, offsets, text.NONSPACE)
        hashes = found.hashes()
        shingles = text.windows(hashes, width)
        inside = found.doc[: len(shingles)] == found.doc[width - 1 :][: len(shingles)]
        rows, values = text.unique_by(found.doc[: len(shingles)][inside], shingles[inside])
        starts = np.searchsorted(rows, np.arange(len(offsets)))
        for i, n in enumerate(np.diff(found.first).tolist()):
            if 0 < n < width:
                yield text.windows(hashes[found.first[i] : found.first[i + 1]], n)
            else:
                yield values[starts[i] : starts[i + 1]]


@lru_cache(maxsize=None)
def plan(band: int, similarity: int) -> tuple[int, int, int, int]:
    """Segments that must agree, segments that may differ by one, empty segments allowed for, differences covered.

    For pairs whose larger set has a size in ``band``.
    """
    largest = math.floor(BAND ** (band + 1) + 1e-9)
    typical = max(1.0, BAND ** (band + 0.5))
    differences = 2 * largest * (100 - similarity) // (100 + similarity)
    best = None
    for loose in sorted({0, 1, 2, 4, 8, (differences + 1) // 4, (differences + 2) // 2}):
        strict = max(0, differences + 1 - 2 * loose)
        segments = strict + loose
        expected_empty = segments * math.exp(-typical / segments)
        spare = 0 if segments < 4 else math.ceil(expected_empty + 5 * math.sqrt(expected_empty))
        each = typical / (segments + spare)
        cost = strict + spare + loose * (each + 1)
        cost += HALF_SIMILAR * ((strict + spare) * 0.5**each + loose * (each + 1) * 0.5 ** max(each - 1, 0))
        if best is None or cost < best[0]:
            best = (cost, strict, loose, spare)
    return best[1], best[2], best[3], differences


def _bands(size: int, similarity: int) -> range:
    """The bands of the sets that one of this size can be the smaller partner of, its own first."""
    own = math.floor(math.log(size) / math.log(BAND) + 1e-9)
    return range(own, math.floor(math.log(100 * size / similarity) / math.log(BAND) + 1e-9) + 1)


def index_keys(shingles: np.ndarray, frequent: np.ndarray, similarity: int) -> np.ndarray:
    """Keys of which two similar sets share at least one.

    ``frequent`` tells for each slot whether its shingles are. Where all segments must agree, those are left out; that only lowers the
    number of differences. Sets that this leaves with too many empty segments are indexed by
    all their shingles as well.
    """
    rare = shingles[~frequent[_slots(shingles)]]
    keys = []
    for band in _bands(len(shingles), similarity):
        complete = False
        if not plan(band, similarity)[1]:
            found, complete = _band_keys(rare, band, similarity, False)
            keys.append(found)
        if not complete:
            keys.append(_band_keys(shingles, band, similarity, True)[0])
    return text.distinct(np.concatenate(keys))


def _band_keys(shingles: np.ndarray, band: int, similarity: int, last: bool) -> tuple[np.ndarray, bool]:
    """Keys of the segments in one band, and whether they suffice.

    Segments that both sets leave empty agree without meaning; the plan's spare segments
    make up for some. With more of them than that, the empty ones get keys too if this is
    the ``last`` way to find the set, the one by all its shingles.
    """
    strict, loose, spare, _ = plan(band, similarity)
    segments = strict + spare + loose
    mixed = text.mix(shingles * np.uint64(0xC2B2AE3D27D4EB4F))
    segment = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    # The sum of its members' hashes stands for a segment's content.
    order = np.argsort(segment, kind="stable")
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed[order], dtype=np.uint64)])
    size = np.bincount(segment, minlength=segments)
    ends = np.cumsum(size)
    content = total[ends] - total[ends - size]
    is_loose = np.arange(segments) >= segments - loose
    complete = bool((size[~is_loose] == 0).sum() <= spare)
    used = (size > 0) | is_loose if complete or not last else np.ones(segments, bool)
    name = text.mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32) + np.uint64((1 + last) << 48))
    keys = [text.mix(content[used] + name[used])]
    if loose:
        may_differ = is_loose[segment]
        keys.append(text.mix(content[segment[may_differ]] - mixed[may_differ] + name[segment[may_differ]]))
    return np.concatenate(keys), complete


def _set_id(shingles: np.ndarray) -> int:
    """A 63-bit hash of a whole set."""
    return int(text.mix(np.array([text.mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)]))[0] >> np.uint64(1))


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """For each slot of a table, whether an odd number of shingles falls there; more slots for larger sets.

    Each shingle that two sets don't share changes one slot, so they differ by at least as many
    shingles as their bitmaps do by bits. With three slots for four shingles, unrelated sets still
    differ by far more bits than similar ones may, and each pair carries two bitmaps.
    """
    bits = 1 << min(15, max(6, math.ceil(math.log2(0.75 * max(len(shingles), 1)))))
    slots = (text.mix(shingles + np.uint64(0x632BE59BD9B4E019)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=bits) & 1, bitorder="little").tobytes()


def possible_links(ids: list[int], sizes: list[int], bitmaps: list[bytes], similarity: int) -> list[tuple[int, int]]:
    """Links that connect all sets which may be similar by size and bitmap, as few as that takes."""
    label, size, links = np.arange(len(ids)), np.array(sizes, np.int64), []
    width = np.array([len(b) for b in bitmaps])
    tables = {w: np.frombuffer(b"".join(b for b in bitmaps if len(b) == w), np.uint64).reshape(-1, w // 8) for w in set(width.tolist())}
    for w, table in tables.items():
        own = np.flatnonzero(width == w)
        others, held = [own], [table]
        for wide in (x for x in tables if w < x <= w * 200 / similarity):
            # The parts of a larger bitmap, one over the other, are the smaller one.
            others.append(np.flatnonzero(width == wide))
            held.append(np.bitwise_xor.reduce(tables[wide].reshape(-1, wide // w, w // 8), axis=1))
        others, held = np.concatenate(others), np.concatenate(held)
        for k, i in enumerate(own.tolist()):
            later = others[k + 1 :]
            both = (size[i] + size[later]) * (100 - similarity)
            near = np.flatnonzero((label[later] != label[i]) & (np.abs(size[later] - size[i]) * (100 + similarity) <= both))
            if not len(near):
                continue
            apart = np.bitwise_count(held[k + 1 :][near] ^ table[k]).sum(1, dtype=np.int64)
            for j in later[near[apart * (100 + similarity) <= both[near]]].tolist():
                if label[j] != label[i]:
                    label[label == label[j]] = label[i]
                    links.append((ids[i], ids[j]))
    return links


def _sift(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Links within each group that the bitmaps leave possible; rows come sorted by group."""
    columns = ["group", "part", "i", "j", "set_id", "n", "bitmap"]
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    for _, members in groupby(rows, key=lambda row: row[:4]):
        _, _, _, _, ids, sizes, bitmaps = zip(*members)
        links = possible_links(ids, sizes, bitmaps, similarity) if len(ids) > 1 else []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _documents(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches, "text", KEYED_BYTES):
        sets = list(shingle_sets(batch.column("text"), width))
        ids = [_set_id(s) if len(s) else None for s in sets]
        bitmaps = [parity_bitmap(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()), pa.array(bitmaps, pa.binary())],
            ["doc_id", "n_shingles", "set_id", "bitmap"],
        )


def _keys(batches: Iterator[pa.RecordBatch], width: int, similarity: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each set with its index keys; copies within a batch only once."""
    # A document has hundreds of keys, so the rows of a batch are taken in parts.
    for batch in text.slices(batches, "text", KEYED_BYTES):
        seen: set[int] = set()
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for shingles in shingle_sets(batch.column("text"), width):
            if len(shingles) and (own := _set_id(shingles)) not in seen:
                seen.add(own)
                keys.append(index_keys(shingles, frequent, similarity))
                owners.append(np.full(len(keys[-1]), own))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))], ["key", "set_id"])


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct rows whose key more than one set has; rows come sorted by key and set."""
    last_key, last_owner, done = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        # The last row waits for the next batch, unless it is known to be shared.
        key = np.concatenate([last_key, batch.column("key").to_numpy()])
        owner = np.concatenate([last_owner, batch.column("set_id").to_numpy()])
        if not len(key):
            continue
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
        key, owner = key[new], owner[new]
        shared = np.zeros(len(key), bool)
        shared[1:] = key[1:] == key[:-1]
        shared[:-1] |= shared[1:]
        last_done = bool(shared[-1]) or (done and len(key) == 1)
        shared[0] &= not done
        last_key, last_owner, done = key[-1:], owner[-1:], last_done
        yield pa.RecordBatch.from_arrays([pa.array(key[shared]), pa.array(owner[shared])], ["key", "set_id"])


def _possible_pairs(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """The pairs that sizes and bitmaps leave possible."""
    for batch in batches:
        n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
        bitmaps = [batch.column(c) for c in ("bitmap_a", "bitmap_b")]
        widths = [pc.binary_length(b).to_numpy().astype(np.int64) // 8 for b in bitmaps]
        apart = np.abs(n_a - n_b)
        for both in np.unique(widths[0] << 32 | widths[1]).tolist():
            rows = np.flatnonzero((widths[0] << 32 | widths[1]) == both)
            least = min(both >> 32, both & 0xFFFFFFFF)
            # The parts of a larger bitmap, one over the other, are the smaller one.
            tables = [np.frombuffer(b"".join(b.take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), -1, least) for b in bitmaps]
            a, b = (np.bitwise_xor.reduce(t, axis=1) for t in tables)
            apart[rows] = np.maximum(apart[rows], np.bitwise_count(a ^ b).sum(1, dtype=np.int64))
        near = pa.array(apart * (100 + similarity) <= (n_a + n_b) * (100 - similarity))
        yield batch.select(["a", "b"]).filter(near)


def similar_links(ids: list[int], sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that similarity connects, as few as that takes."""
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders = owner[order]
    starts = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    at = np.concatenate([[0], np.cumsum(sizes)])
    links, groups = [], len(ids)
    for i in range(len(ids)):
        if groups == 1:
            break
        own = shingle[at[i] : at[i + 1]]
        first, count = starts[own], starts[own + 1] - starts[own]
        total = int(count.sum())
        if total == len(own):
            continue
        positions = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(total)
        common = np.bincount(holders[positions], minlength=len(ids))
        near = np.flatnonzero(100 * common >= similarity * (sizes[i] + sizes - common))
        for j in near.tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                groups -= 1
                links.append((ids[i], ids[j]))
    return links


def _verify(batches: Iterator[pa.RecordBatch], width: int, similarity: int) -> Iterator[pa.RecordBatch]:
    """Compares the sets of each group; rows come sorted by group."""
    group, ids, sets = None, [], []
    for batch in batches:
        links: list[tuple[int, int]] = []
        names = list(zip(*(batch.column(c).to_pylist() for c in ("group", "part", "i", "j"))))
        for name, own, shingles in zip(names, batch.column("set_id").to_pylist(), shingle_sets(batch.column("text"), width)):
            if name != group:
                links += similar_links(ids, sets, similarity) if len(ids) > 1 else []
                group, ids, sets = name, [], []
            ids.append(own)
            sets.append(shingles)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
    links = similar_links(ids, sets, similarity) if len(ids) > 1 else []
    yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def frequent_slots(docs: DataFrame, width: int) -> np.ndarray:
    """For each slot, whether it holds a shingle that is frequent among all ``docs``.

    A slot with many more shingles than the average one does. The few rare shingles there count as
    frequent too; any choice gives the same groups, a good one saves false matches.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in text.slices(batches, "text", KEYED_BYTES):
            shingles = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"), width)])
            total += np.bincount(_slots(shingles), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    found = docs.select("text").mapInArrow(counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SLOTS, np.int64)
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    return total - total.mean() >= max(5, FREQUENT * docs.count())


def first_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of each set of a key with one of them, which varies from key to key."""
    leader = shared.groupBy("key").agg(F.min_by("set_id", F.xxhash64("key", "set_id")).alias("leader"))
    pairs = shared.join(leader, "key").where("set_id != leader")
    return pairs.select(F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")).distinct()


def undecided_keys(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose key has sets that :func:`first_pairs` didn't compare and ``joined`` doesn't connect.

    Of keys with the same sets, one stays.
    """
    placed = shared.join(joined, shared["set_id"] == joined["node"], "left")
    component = F.coalesce("component", "set_id")
    content = [F.bit_xor(F.xxhash64("set_id", F.lit(seed))).alias(f"content_{seed}") for seed in (1, 2)]
    keys = placed.groupBy("key").agg(F.count("*").alias("sets"), F.min(component).alias("low"), F.max(component).alias("high"), *content)
    keys = keys.where("sets > 2 and low < high").groupBy("sets", "content_1", "content_2").agg(F.min("key").alias("key"))
    return shared.join(keys.select("key"), "key")


def _blocks(active: DataFrame, similarity: int) -> DataFrame:
    """Cuts components (``component``, ``set_id``, ``first_doc``, ``n``) into parts, and parts into blocks of bounded size.

    Similar sets differ in size by a limited ratio. In a component of more than one block, a
    part therefore holds two neighbouring steps of that ratio, and each set is in two parts.
    """

    def blocks(n: Column) -> Column:
        return F.ceil(F.sum(n) / BLOCK_SHINGLES).cast("int")

    step = math.log(1.001 * 100 / similarity)
    large = active.groupBy("component").agg((blocks(F.col("n")) > 1).alias("large"))
    size = F.floor(F.log(F.col("n")) / step).cast("int")
    part = F.when(F.col("large"), F.array(size, size + 1)).otherwise(F.array(F.lit(-1)))
    parts = active.join(large, "component").withColumn("part", F.explode(part)).drop("large")
    counts = parts.groupBy("component", "part").agg(blocks(F.col("n")).alias("blocks"))
    return parts.join(counts, ["component", "part"]).withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))


def _meetings(placed: DataFrame, *columns: str) -> DataFrame:
    """Each set once for every pair of blocks that it is compared in, those of a pair together."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pair = [F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")]
    rows = placed.select("component", "part", "set_id", *columns, "block", other)
    rows = rows.select(F.col("component").alias("group"), "part", *pair, "set_id", *columns)
    return rows.repartition("group", "part", "i", "j").sortWithinPartitions("group", "part", "i", "j")


def find_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``similarity`` per cent.

    ``docs`` needs ``doc_id`` and ``text``. A document's set holds its distinct shingles of
    ``width`` words; words end at white space and the case of A-Z doesn't count. A document
    with fewer words has one shingle, one without words none and is linked with nothing.

    Returns a row per document row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id that links lead to. Sets are told apart by 63-bit hashes.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    members = work.save(docs.mapInArrow(lambda b: _documents(b, width), "doc_id long, n_shingles long, set_id long, bitmap binary"))
    sets = members.where("set_id is not null").groupBy("set_id")
    sets = work.save(sets.agg(F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("n"), F.any_value("bitmap").alias("bitmap")))

    frequent = spark.sparkContext.broadcast(frequent_slots(docs, width))
    keys = docs.select("text").mapInArrow(lambda b: _keys(b, width, similarity, frequent.value), "key long, set_id long")
    shared = work.save(keys.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(shared_keys, "key long, set_id long"))
    pairs = first_pairs(shared)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("bitmap").alias(f"bitmap_{side}")), side)
    possible = work.save(pairs.mapInArrow(lambda b: _possible_pairs(b, similarity), "a long, b long"))
    undecided = undecided_keys(shared, connected_components(possible, work)).withColumnRenamed("key", "component")
    undecided = work.save(undecided.join(sets, "set_id"))
    late = _meetings(_blocks(undecided, similarity), "n", "bitmap").mapInArrow(lambda b: _sift(b, similarity), "a long, b long")
    groups = connected_components(possible.union(late), work)

    active = work.save(groups.join(sets, F.col("node") == F.col("set_id")).select("component", "set_id", "first_doc", "n"))
    placed = work.save(_blocks(active, similarity))
    links = _meetings(texts_of(docs, placed, "first_doc"), "text").mapInArrow(lambda b: _verify(b, width, similarity), "a long, b long")
    joined = connected_components(links, work)

    members = members.join(joined, members.set_id == joined.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    first = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` with only the document of each group that names it; rows and columns else as they are."""
    return without(docs, groups.where("doc_id != component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), width=3, similarity=90)
