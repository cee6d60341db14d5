"""Classes for every word of a corpus, by exchange over the whole vocabulary.

In each round the counts of every word by class of its left and right neighbours are
summed, and each word moves to the class that most raises the likelihood of the class
bigrams, all others staying where they are. That needs only the small table of class
bigrams. Rounds end when few words move or the likelihood no longer rises.

Classes of the most frequent words are broadcast to the tasks that read the texts; those
of all other neighbours are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm import text
from textpulse.llm.storage import Workspace

#: Tokens of one stored block, and words whose neighbours one step sums at a time.
BLOCK_TOKENS, BUCKET_WORDS = 2_000_000, 20_000
#: Rounds end when at most this share of all tokens is of words that move.
FEW = 0.01

_BLOCK = "words binary, tokens binary"
_SUMS = "bucket int, words binary, sizes binary, slots binary, n binary"
_FAR = "word long, side int, neighbour long, n long"
_MOVES = "word long, class int, next int, tables binary"


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in schema.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words in a block's own list, from 1; 0 ends each text."""

    def block(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes = np.concatenate([p[0] for p in parts])
        words = text.distinct(hashes)
        tokens = np.zeros(sum(len(p[1]) for p in parts), np.int32)
        tokens[np.concatenate([p[1] for p in parts])] = np.searchsorted(words, hashes) + 1
        return _batch(_BLOCK, [[words.tobytes()], [tokens.tobytes()]])

    parts, size = [], 0
    for batch in batches:
        for _, data, offsets in text.chunks(batch.column("text")):
            found = text.words(data, offsets, text.NONSPACE)
            inside = np.ones(len(found.start) + len(offsets) - 1, bool)
            inside[found.first[1:] + np.arange(len(offsets) - 1)] = False
            parts.append((found.hashes(), inside))
            size += len(inside)
            if size >= BLOCK_TOKENS:
                yield block(parts)
                parts, size = [], 0
    if parts:
        yield block(parts)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of each block, its tokens and the token before each."""
    for batch in batches:
        for words, tokens in zip(batch.column("words"), batch.column("tokens")):
            tokens = np.frombuffer(tokens.as_buffer(), np.int32)
            yield np.frombuffer(words.as_buffer(), np.uint64), tokens, np.concatenate([np.zeros(1, np.int32), tokens[:-1]])


def look_up(keys: np.ndarray, values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The value of each word by ascending ``keys``, -1 for words that are not among them."""
    if not len(keys):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return np.where(keys[at] == words, values[at], -1).astype(np.int64)


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def _far_neighbours(batches: Iterator[pa.RecordBatch], near: np.ndarray, classes: int) -> Iterator[pa.RecordBatch]:
    """Neighbours whose classes are not broadcast, per word; ``side`` is the first slot of that side's classes."""
    for words, tokens, before in _read(batches):
        far = np.concatenate([[False], look_up(near, np.zeros(len(near), np.int8), words) < 0])
        hashes = np.concatenate([np.zeros(1, np.uint64), words]).view(np.int64)
        for side, word, neighbour in ((0, tokens, before), (classes, before, tokens)):
            keep = far[neighbour] & (word > 0) & (word != neighbour)
            pairs, n = _tally(word[keep].astype(np.int64) * len(hashes) + neighbour[keep])
            yield _batch(_FAR, [hashes[pairs // len(hashes)], np.full(len(n), side, np.int32), hashes[pairs % len(hashes)], n])


def _packed(words: np.ndarray, slots: np.ndarray, n: np.ndarray, bits: int) -> pa.RecordBatch:
    """Counts per word and slot, ordered by word, as a row per range of words."""
    first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.zeros(0, np.int64)
    ends = np.append(first, len(words))
    own, sizes = words[first], np.diff(ends).astype(np.uint32)
    slots, n = slots.astype(np.uint16), n.astype(np.uint32)
    bucket = (own >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(own), np.int32)
    numbers = np.unique(bucket)
    cuts = np.append(np.searchsorted(bucket, numbers), len(own))
    rows = [(own[a:b], sizes[a:b], slots[ends[a] : ends[b]], n[ends[a] : ends[b]]) for a, b in zip(cuts, cuts[1:])]
    columns = [pa.array([row[k].tobytes() for row in rows], pa.binary()) for k in range(4)]
    return _batch(_SUMS, [numbers, *columns])


def _near_sums(batches: Iterator[pa.RecordBatch], near: np.ndarray, near_class: np.ndarray, classes: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of words by broadcast classes of their neighbours: left, right, and a slot for the word itself."""
    slots = 2 * classes + 1
    for words, tokens, before in _read(batches):
        # Half the memory for the keys of tokens, unless a block has very many words.
        size = np.int32 if (len(words) + 1) * slots < 1 << 31 else np.int64
        tokens, before = tokens.astype(size, copy=False), before.astype(size, copy=False)
        of = np.concatenate([[0], look_up(near, near_class, words)]).astype(size)
        same = (tokens == before) & (tokens > 0)
        left, right = of[before], of[tokens]
        keys, n = _tally(
            np.concatenate(
                [
                    (tokens * slots + left)[(tokens > 0) & (left >= 0) & ~same],
                    (before * slots + classes + right)[(before > 0) & (right >= 0) & ~same],
                    tokens[same] * slots + 2 * classes,
                ]
            )
        )
        yield _packed(words[keys // slots - 1], keys % slots, n, bits)


def _row_sums(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, slots, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("word", "slot", "n"))
        order = np.argsort(words.view(np.uint64), kind="stable")
        yield _packed(words.view(np.uint64)[order], slots[order], n[order], bits)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def likelihood(between: np.ndarray) -> float:
    """The log likelihood of class bigrams and of words in their classes, but for a constant."""
    return float(_xlogx(between).sum() - _xlogx(between.sum(0)).sum() - _xlogx(between.sum(1)).sum())


def best_classes(context: np.ndarray, of: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The best class of each word, from its counts by slot, its class and the class bigrams."""
    classes = len(between)
    cells = np.concatenate([between, between.T, np.diag(between)[None]])  # by slot and class of the word
    word, slot = np.nonzero(context)
    n = context[word, slot]
    # What a count adds to a cell depends on slot and count alone, and most counts are alike.
    kinds, back = np.unique(slot * (1 << 40) + n.astype(np.int64), return_inverse=True)
    base, more = cells[kinds >> 40], (kinds & ((1 << 40) - 1)).astype(float)[:, None]
    added, kept = _xlogx(base + more) - _xlogx(base), _xlogx(base) - _xlogx(np.maximum(base - more, 0))
    # Sums the first count of every word, then the second of those that have one, and so on.
    sizes = np.bincount(word, minlength=len(of))
    order = np.argsort(-sizes, kind="stable")
    first, gain = (np.cumsum(sizes) - sizes)[order], np.zeros((len(of), classes))
    for k in range(sizes.max(initial=0)):
        some = np.count_nonzero(sizes > k)
        gain[:some] += added.take(back[first[:some] + k], axis=0)
    gain[order] = gain.copy()
    own = np.bincount(word, (kept - added)[back, of[word]], len(of))
    total = (context[:, :classes].sum(1) + context[:, -1])[:, None]
    for size in (between.sum(0), between.sum(1)):
        gain -= _xlogx(size + total) - _xlogx(size)
        own += (_xlogx(size + total) - 2 * _xlogx(size) + _xlogx(np.maximum(size - total, 0)))[np.arange(len(of)), of]
    gain[np.arange(len(of)), of] += own + 1e-9
    gain[:, 0] = -np.inf
    return np.argmax(gain, 1)


def _tables(of: np.ndarray, slot: np.ndarray, n: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Class bigrams by words as the first and as the second of each pair, from counts by class of the word and slot."""
    slots = 3 * classes + 1
    sums = np.bincount(of * slots + slot, n, classes * slots).reshape(classes, slots)
    itself = np.diag(sums[:, 2 * classes])
    return sums[:, classes : 2 * classes] + itself, sums[:, :classes].T + itself


def _moves(batches: Iterator[pa.RecordBatch], between: np.ndarray, turn: int) -> Iterator[pa.RecordBatch]:
    classes = len(between)
    slots = 3 * classes + 1
    buckets: dict[int, list[list[np.ndarray]]] = {}
    for batch in batches:
        for bucket, *data in zip(*(batch.column(c).to_pylist() for c in ("bucket", "words", "sizes", "slots", "n"))):
            buckets.setdefault(bucket, []).append([np.frombuffer(d, k) for d, k in zip(data, (np.uint64, np.uint32, np.uint16, np.uint32))])
    tables, moved = np.zeros((4, classes, classes)), 0.0
    for rows in buckets.values():
        found, sizes, slot, n = (np.concatenate(c) for c in zip(*rows))
        words = text.distinct(found)
        word = np.repeat(np.searchsorted(words, found), sizes)
        sums = np.bincount(word * slots + slot, n, len(words) * slots).reshape(len(words), slots)
        context, of = sums[:, : 2 * classes + 1], np.argmax(sums[:, 2 * classes + 1 :], 1)
        # Half of the words at a time, so that neighbours do not keep changing places.
        turns, to = words % np.uint64(2) == turn % 2, of.copy()
        to[turns] = best_classes(context[turns], of[turns], between)
        tables += [*_tables(of[word], slot, n, classes), *_tables(to[word], slot, n, classes)]
        moved += context[to != of][:, [*range(classes), -1]].sum()
        yield _batch(_MOVES, [words.view(np.int64), of.astype(np.int32), to.astype(np.int32), pa.nulls(len(of), pa.binary())])
    if buckets:
        yield _batch(_MOVES, [pa.array([None], pa.int64()), *[pa.array([None], pa.int32())] * 2, [np.append(tables, moved).tobytes()]])


def exchange_words(
    docs: DataFrame, start: DataFrame, near: DataFrame, between: np.ndarray, distinct: int, work: Workspace, rounds: int = 12
) -> tuple[DataFrame, np.ndarray]:
    """``word`` and ``class`` of all words of ``docs``, and the class bigrams.

    ``start`` has the classes to begin with and ``between`` their bigrams; class 0 is that of
    the ends of texts alone. ``near`` has the words whose classes are broadcast.
    """
    spark, classes = docs.sparkSession, len(between)
    bits = max(0, int(np.ceil(np.log2(max(1, distinct) / BUCKET_WORDS))))
    blocks = work.save(docs.select("text").mapInArrow(_blocks, _BLOCK))
    near_words = np.sort(near.select("word").toArrow()["word"].to_numpy().view(np.uint64))
    shared_words = spark.sparkContext.broadcast(near_words)
    far = work.save(blocks.mapInArrow(lambda b: _far_neighbours(b, shared_words.value, classes), _FAR))
    ends, best = between[0, 0], (start, between)
    expected, now = between, start
    for turn in range(rounds):
        rows = now.join(near, "word", "left_semi").select("word", "class").toArrow()
        order = np.argsort(rows["word"].to_numpy().view(np.uint64))
        near_class = spark.sparkContext.broadcast(rows["class"].to_numpy()[order].astype(np.int16))
        table = spark.sparkContext.broadcast(expected)
        sums = blocks.mapInArrow(lambda b: _near_sums(b, shared_words.value, near_class.value, classes, bits), _SUMS)
        joined = far.join(now.select(F.col("word").alias("neighbour"), "class"), "neighbour")
        rest = joined.select("word", (F.col("side") + F.col("class")).alias("slot"), "n")
        rest = rest.unionByName(now.select("word", (F.col("class") + 2 * classes + 1).alias("slot"), F.lit(1).cast("long").alias("n")))
        sums = sums.unionByName(rest.mapInArrow(lambda b: _row_sums(b, bits), _SUMS))
        moves = work.save(sums.repartition(1 << bits, "bucket").mapInArrow(lambda b: _moves(b, table.value, turn), _MOVES))
        found = sum((np.frombuffer(r.tables) for r in moves.where("word is null").select("tables").collect()), np.zeros(4 * classes**2 + 1))
        first, second, next_first, next_second = found[:-1].reshape(4, classes, classes)
        exact, expected = first.copy(), (next_first + next_second) / 2
        for whole, by_second in ((exact, second), (expected, next_second)):
            whole[0] = by_second[0]
            whole[0, 0] = ends
        expected[1:, 0] = next_first[1:, 0]
        moves = moves.where("word is not null")
        now = moves.select("word", F.col("next").alias("class"))
        if turn and likelihood(exact) <= likelihood(best[1]):
            break
        best = moves.select("word", "class"), exact
        if turn and found[-1] <= FEW * exact.sum():
            break
    return best
