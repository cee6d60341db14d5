"""Perplexity under a class-based bigram model.

Exchange clustering assigns word units to classes: each unit moves to the class that
most raises the likelihood of the class bigrams, until few still move. It begins with
frequent words as units of their own and all others in the unit of their last two bytes;
from there every word moves by its own neighbours. A text's probability is the product of
class transitions and of word emissions from the classes.

The counts and classes of all words stay in a table that grows with the corpus. Only those
of the most frequent words, a fixed number, are broadcast; the rest are joined. A word that
the corpus does not have takes the class that its last two bytes began with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.llm import text
from textpulse.llm.labelled import held_out
from textpulse.llm.storage import Workspace, share, shared
from textpulse.llm.word_classes import exchange_words, look_up
from textpulse.sources.tables import read_table

CLASSES = 48
WORD_UNITS, ENDING_UNITS = 1000, 500
#: Words whose counts and classes are broadcast, 14 bytes each.
BROADCAST_WORDS = 1_500_000
#: Added to each word's count, and once per class for all unknown words.
EXTRA = 0.5

_MERGE_AT = 2_000_000


def _endings(found: text.Words) -> np.ndarray:
    """The last two bytes of each word as a number."""
    last = found.data[found.end - 1].astype(np.int64)
    before = np.where(found.end - found.start > 1, found.data[np.maximum(found.end - 2, 0)], 0)
    return last << 8 | before


def _counted(keys: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Sums (key, value, count) arrays per key, within bounded memory; a key can come out more than once."""

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        key, value, count = (np.concatenate(c) for c in zip(*parts))
        key, at, back = text.grouped(key)
        return key, value[at], np.bincount(back, count, len(key)).astype(np.int64)

    parts: list[tuple[np.ndarray, ...]] = []
    for part in keys:
        parts.append(part)
        if sum(len(p[0]) for p in parts) > _MERGE_AT:
            parts = [merged(parts)]
            if len(parts[0][0]) > _MERGE_AT // 2:
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in parts[0]], names)
                parts = []
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in merged(parts)], names)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for _, data, offsets in text.chunks(batch.column("text")):
                found = text.words(data, offsets, text.NONSPACE)
                words, at, back = text.grouped(found.hashes())
                yield words, _endings(found)[at], np.bincount(back, minlength=len(words))

    return _counted(parts(), ["word", "ending", "n"])


@dataclass
class Units:
    """The unit of each word: 0 for the end of a text, 1 for other words, then frequent words and endings."""

    words: np.ndarray  # hashes, ascending
    word_unit: np.ndarray
    ending_unit: np.ndarray  # by ending

    @property
    def size(self) -> int:
        return 2 + len(self.words) + int((self.ending_unit > 1).sum())

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return self.ending_unit[endings]
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.word_unit[at], self.ending_unit[endings])


def _sequences(found: text.Words, units: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Units of all tokens with an end after each document, and the positions of the ends."""
    ends = found.first[1:] + np.arange(docs)
    tokens = np.zeros(len(units) + docs, np.int64)
    inside = np.ones(len(tokens), bool)
    inside[ends] = False
    tokens[inside] = units
    return tokens, ends


def _bigrams(batches: Iterator[pa.RecordBatch], units: Units) -> Iterator[pa.RecordBatch]:
    def parts() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for _, data, offsets in text.chunks(batch.column("text")):
                found = text.words(data, offsets, text.NONSPACE)
                tokens, _ = _sequences(found, units.of(found.hashes(), _endings(found)), len(offsets) - 1)
                pairs = np.concatenate([[0], tokens[:-1]]) * units.size + tokens
                pairs, count = np.unique(pairs, return_counts=True)
                yield pairs, pairs, count

    return _counted(parts(), ["pair", "same", "n"])


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_clusters(bigrams: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """The class of each unit. Unit 0 stays alone in class 0; others start dealt out by frequency."""
    units = len(bigrams)
    frequency = bigrams.sum(0)
    of = np.zeros(units, np.int64)
    if classes < 2 or units < 2:
        return of
    order = 1 + np.argsort(-frequency[1:], kind="stable")
    of[order] = 1 + np.arange(units - 1) % (classes - 1)
    member = np.zeros((units, classes))
    member[np.arange(units), of] = 1
    after, before = bigrams @ member, bigrams.T @ member  # of each unit, by class of the neighbour
    between = member.T @ after
    total_row, total_column = between.sum(1), between.sum(0)
    for _ in range(sweeps):
        moved = 0
        for u in order:
            a, own = of[u], bigrams[u, u]
            right, left = after[u].copy(), before[u].copy()
            right[a] -= own
            left[a] -= own
            between[a] -= right
            between[:, a] -= left
            between[a, a] -= own
            total_row[a] -= right.sum() + own
            total_column[a] -= left.sum() + own
            # The gain of joining each class: its row, its column and their crossing change.
            diagonal = np.diag(between)
            gain = (_xlogx(between + right) - _xlogx(between)).sum(1) + (_xlogx(between.T + left) - _xlogx(between.T)).sum(1)
            gain += _xlogx(diagonal + right + left + own) - _xlogx(diagonal + right) - _xlogx(diagonal + left) + _xlogx(diagonal)
            gain -= _xlogx(total_row + right.sum() + own) - _xlogx(total_row)
            gain -= _xlogx(total_column + left.sum() + own) - _xlogx(total_column)
            gain[0] = -np.inf
            b = int(np.argmax(gain))
            if gain[b] <= gain[a] + 1e-9:
                b = a
            between[b] += right
            between[:, b] += left
            between[b, b] += own
            total_row[b] += right.sum() + own
            total_column[b] += left.sum() + own
            if a != b:
                of[u] = b
                after[:, a] -= bigrams[:, u]
                after[:, b] += bigrams[:, u]
                before[:, a] -= bigrams[u]
                before[:, b] += bigrams[u]
                moved += 1
        if moved <= units // 500:
            break
    return of


@dataclass
class ClassModel:
    """What scoring needs of a corpus, and the table of all its word counts."""

    units: Units
    unit_class: np.ndarray
    transition: np.ndarray  # log10 probability of a class after a class
    class_tokens: np.ndarray  # log10 of what a word's count is divided by, per class
    words: np.ndarray  # most frequent, hashes in order
    counts: np.ndarray
    word_class: np.ndarray
    end_count: int
    tokens: int
    distinct: int


def _first_classes(batches: Iterator[pa.RecordBatch], units: Units, unit_class: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        of = unit_class[units.of(batch.column("word").to_numpy().view(np.uint64), batch.column("ending").to_numpy())]
        yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(of.astype(np.int32))], ["word", "class"])


def fit_class_model(docs: DataFrame, classes: int = CLASSES, broadcast_words: int = BROADCAST_WORDS) -> tuple[ClassModel, DataFrame]:
    """The model of the texts of ``docs``, and ``word`` (a 64-bit hash) with its count ``n`` and ``class`` for all words.

    Words end at white space and are compared without regard to the case of A-Z. Each
    text ends with a token of its own.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "class-model")
    docs = docs.select("text")
    counts = docs.mapInArrow(_word_counts, "word long, ending long, n long").groupBy("word")
    counts = work.save(counts.agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))
    ends = docs.count()
    by_count = counts.orderBy(F.desc("n"), "word")
    frequent = by_count.limit(broadcast_words).select("word", "n").toArrow()
    words, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()

    top = np.sort(words[np.argsort(-n, kind="stable")[:WORD_UNITS]])
    own = F.broadcast(spark.createDataFrame([(int(w),) for w in top.view(np.int64)], "word long"))
    by_ending = counts.join(own, "word", "left_anti").groupBy("ending").agg(F.sum("n").alias("n"))
    endings = [r.ending for r in by_ending.orderBy(F.desc("n"), "ending").limit(ENDING_UNITS).collect()]
    ending_unit = np.ones(1 << 16, np.int64)
    ending_unit[endings] = 2 + len(top) + np.arange(len(endings))
    units = Units(top, 2 + np.arange(len(top)), ending_unit)

    units_for_tasks = share(docs, units)
    pairs = docs.mapInArrow(lambda b: _bigrams(b, shared(units_for_tasks)), "pair long, same long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    bigrams = np.zeros(units.size**2)
    bigrams[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    bigrams = bigrams.reshape(units.size, units.size)
    unit_class = exchange_clusters(bigrams, classes)

    member = np.zeros((units.size, classes))
    member[np.arange(units.size), unit_class] = 1
    between = member.T @ bigrams @ member
    total = counts.agg(F.sum("n"), F.count("*")).first()
    start = counts.select("word", "ending").mapInArrow(lambda b: _first_classes(b, shared(units_for_tasks), unit_class), "word long, class int")
    least = int(n.min()) if len(n) else 0
    last = int(words[n == least].view(np.int64).max()) if len(n) else 0
    near = counts.where((F.col("n") > least) | ((F.col("n") == least) & (F.col("word") <= last))).select("word")
    word_classes, between = exchange_words(docs, work.save(start), near, between, total[1], work)

    by_class = (between.sum(0) + EXTRA) / (between.sum() + EXTRA * classes)
    transition = np.log10((between + by_class) / (between.sum(1, keepdims=True) + 1))
    distinct = np.zeros(classes)
    for r in word_classes.groupBy("class").agg(F.count("*").alias("words")).collect():
        distinct[r["class"]] = r.words
    class_tokens = np.log10(between.sum(0) + EXTRA * (distinct + 1))
    class_tokens[0] = np.log10(ends + EXTRA)

    known = work.save(counts.select("word", "n").join(word_classes, "word"))
    frequent = known.join(near, "word", "left_semi").toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    n, of = frequent["n"].to_numpy()[order].astype(np.int32), frequent["class"].to_numpy()[order].astype(np.int16)
    model = ClassModel(units, unit_class, transition, class_tokens, words[order], n, of, ends, (total[0] or 0) + ends, total[1] + (ends > 0))
    return model, known


_SCORES = "row long, doc_id long, n_tokens long, n_known long, counts double, classes double, rare array<struct<word:long,place:int,first:int,before:int,after:int>>"


def _scores(batches: Iterator[pa.RecordBatch], model: ClassModel) -> Iterator[pa.RecordBatch]:
    """Per document the parts of its score that need no join, and its words beyond the broadcast counts.

    Those come with their place, the class to take if the corpus does not have them, and the
    classes of both neighbours, -1 for a neighbour of the same kind.
    """
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        out: list[list[np.ndarray]] = [[], [], [], []]
        rare: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(5)]
        rare_docs = np.zeros(batch.num_rows + 1, np.int64)
        for first, data, offsets in text.chunks(batch.column("text")):
            docs = len(offsets) - 1
            found = text.words(data, offsets, text.NONSPACE)
            hashes, at, back = text.grouped(found.hashes())
            count = look_up(model.words, model.counts, hashes)
            known = count > 0
            tokens, ends = _sequences(found, np.where(known, look_up(model.words, model.word_class, hashes), -1)[back], docs)
            before = np.concatenate([[0], tokens[:-1]])
            each = np.where((before < 0) | (tokens < 0), 0, model.transition[before, tokens] - model.class_tokens[tokens])
            owner = np.repeat(np.arange(docs), np.diff(np.concatenate([[0], ends + 1])))
            logs = np.where(known, np.log10(np.maximum(count, 0) + EXTRA), 0)
            out[0].append(np.diff(found.first) + 1)
            out[1].append(np.bincount(found.doc, known[back], docs) + (model.end_count > 0))
            out[2].append(np.bincount(found.doc, logs[back], docs) + np.log10(model.end_count + EXTRA))
            out[3].append(np.bincount(owner, each, docs))
            place = np.flatnonzero(tokens < 0)
            beyond = ~known[back]
            first_class = model.unit_class[model.units.of(hashes, _endings(found)[at])][back][beyond]
            for column, values in zip(rare, (hashes[back][beyond].view(np.int64), place, first_class, before[place], tokens[place + 1])):
                column.append(values)
            rare_docs[first + 1 : first + docs + 1] += np.bincount(found.doc[beyond], minlength=docs)
        n_tokens, n_known, counts, classes = (np.concatenate(c) if c else np.zeros(0) for c in out)
        structs = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(c), pa.int32() if k else pa.int64()) for k, c in enumerate(rare)], ["word", "place", "first", "before", "after"]
        )
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(row + np.arange(batch.num_rows)),
                batch.column("doc_id"),
                pa.array(n_tokens.astype(np.int64)),
                pa.array(n_known.astype(np.int64)),
                pa.array(counts.astype(float)),
                pa.array(classes.astype(float)),
                pa.ListArray.from_arrays(pa.array(np.cumsum(rare_docs).astype(np.int32)), structs),
            ],
            ["row", "doc_id", "n_tokens", "n_known", "counts", "classes", "rare"],
        )
        row += batch.num_rows


def score_texts(docs: DataFrame, model: ClassModel, word_counts: DataFrame) -> DataFrame:
    """The log10 probability of each text, and its perplexity per token.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in fitting),
    ``unigram_score`` (by word counts alone), ``score`` and ``perplexity``. A null text has only
    its end. There is a row per document row, repeated ones included.
    """
    fitted = share(docs, model)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    parts = Workspace(docs.sparkSession, "text-scores").save(docs.mapInArrow(lambda b: _scores(b, shared(fitted)), _SCORES))
    rare = parts.select("row", F.inline("rare")).join(word_counts, "word", "left").withColumn("class", F.coalesce("class", "first"))
    steps = F.lit((model.transition - model.class_tokens).reshape(-1))
    size = len(model.transition)
    earlier = F.lag("class").over(Window.partitionBy("row").orderBy("place"))
    rare = rare.withColumn("before", F.when(F.col("before") < 0, earlier).otherwise(F.col("before")))
    onward = F.when(F.col("after") < 0, 0.0).otherwise(F.get(steps, F.col("class") * size + F.col("after")))
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + EXTRA)).alias("rare_counts"),
        F.sum(F.get(steps, F.col("before") * size + F.col("class")) + onward).alias("rare_classes"),
    )
    counts = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    score = counts + F.col("classes") + F.coalesce("rare_classes", F.lit(0.0))
    return parts.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (counts - F.col("n_tokens") * float(np.log10(model.tokens + EXTRA * (model.distinct + 1)))).alias("unigram_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )


def text_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of each document under a model of those that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    kept_back = held_out(F.col("doc_id"), 5, 1)
    model, word_counts = fit_class_model(docs.where(~kept_back))
    return score_texts(docs, model, word_counts).select(
        "doc_id",
        kept_back.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )
