"""Toxicity by a linear classifier over character n-grams scaled with naive Bayes log-count ratios.

Byte n-grams of the lower-cased text are hashed into a fixed table. From labelled
documents, each gets the log ratio of its document frequencies in the two classes. A
logistic regression is fitted on presence features of that size, so an n-gram counts by
how telling it is and by how well it works with the others. Many labelled documents are dealt
into parts; each part's regression is fitted in a task of its own, and the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from textpulse.llm import text
from textpulse.llm.labelled import held_out, training_texts
from textpulse.llm.storage import share, shared
from textpulse.llm.workers import of_this_stage
from textpulse.sources.tables import read_table

SIZES = (4, 5, 6)
TABLE_BITS = 20
#: N-grams that the classifier uses: those that tell most, by ratio and frequency. Fewer than 65536.
FEATURES = 20_000
#: Labelled documents that one regression is fitted on.
PART_ROWS = 20_000
#: Filled cells of the training table that are worked on at a time.
BLOCK_CELLS = 1 << 19
#: Documents of a class that must hold an n-gram before it can be a feature.
MIN_DOCS = 3
TOXIC_SCORE = 0.7


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first byte, table slot) of the n-grams of each size that lie within one document."""
    data = text.LOWER[data]
    data = np.where(text.NONSPACE[data] == 0, np.uint8(32), data)
    rolling = data.astype(np.uint64)
    for size in range(2, max(SIZES) + 1):
        if len(data) < size:
            return
        rolling = rolling[:-1] | (data[size - 1 :].astype(np.uint64) << np.uint64(8 * (size - 1)))
        if size in SIZES:
            inside = np.ones(len(rolling), bool)
            for k in range(1, size):
                crossing = offsets[1:-1] - k
                inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
            at = np.flatnonzero(inside)
            slots = (text.mix(rolling[at] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
            yield at, slots


def _present(column: pa.Array, features: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row, value) for chunks: each document's distinct table slots.

    ``features`` maps slots to features from 1; slots that map to 0 are left out.
    """
    for first, data, offsets in text.chunks(column, 1 << 18):
        rows, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at, slots in _ngrams(data, offsets):
            if features is not None:
                slots = features[slots]
                used = np.flatnonzero(slots)
                at, slots = at[used], slots[used]
            rows.append(np.searchsorted(offsets, at, "right") - 1)
            values.append(slots.astype(np.int64))
        pairs = text.distinct(np.concatenate(rows) << 32 | np.concatenate(values))
        yield first, len(offsets) - 1, pairs >> 32, pairs & 0xFFFFFFFF


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    of_this_stage()  # frees what earlier stages kept
    counts = np.zeros((2, 1 << TABLE_BITS), np.int64)
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for first, _, rows, slots in _present(batch.column("text")):
            own = labels[first + rows]
            for label in (0, 1):
                counts[label] += np.bincount(slots[own == label], minlength=1 << TABLE_BITS)
    used = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["slot", "clean", "toxic"])


def _feature_rows(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [b""] * batch.num_rows
        for first, n, rows, values in _present(batch.column("text"), features):
            ends = np.searchsorted(rows, np.arange(n + 1))
            for i in range(n):
                found[first + i] = values[ends[i] : ends[i + 1]].astype(np.uint16).tobytes()
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "features"])


def _blocks(features: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, row within the block, feature) of the filled cells, for rows with about ``BLOCK_CELLS`` of them."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    first = 0
    while first < len(lengths):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_CELLS, "right")) - 1)
        yield slice(first, last), np.repeat(np.arange(last - first), lengths[first:last]), features[ends[first] : ends[last]]
        first = last


def fit_logistic(features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, labels: np.ndarray, decay: float = 1e-5, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a regularised logistic regression on presence features of given sizes.

    ``features`` names the filled cells row by row, ``lengths`` how many each row has. Both
    classes weigh the same in all. Accelerated gradient descent, a block of rows at a time,
    so that memory beyond ``features`` doesn't grow with them.
    """
    n = len(labels)
    weight = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))

    def products(values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each row's features."""
        out = np.zeros(n)
        for rows, row, feature in _blocks(features, lengths):
            out[rows] = np.bincount(row, values[feature], minlength=rows.stop - rows.start)
        return out

    rate = min(1.0, 80.0 / (products(sizes**2).max(initial=1.0) + 1))
    w, b = np.zeros(len(sizes)), 0.0
    ahead_w, ahead_b, momentum = w, b, 1.0
    loss_before = np.inf
    for _ in range(steps):
        z = products(ahead_w * sizes) + ahead_b
        p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
        loss = weight @ (np.logaddexp(0, z) - labels * z) + decay / 2 * ahead_w @ ahead_w
        if loss > loss_before:  # too fast: start again from the last point with half the rate
            rate, ahead_w, ahead_b, momentum, loss_before = rate / 2, w, b, 1.0, np.inf
            continue
        loss_before = loss
        error = (p - labels) * weight
        gradient = decay * ahead_w
        for rows, row, feature in _blocks(features, lengths):
            gradient += np.bincount(feature, error[rows][row], minlength=len(sizes)) * sizes
        next_w, next_b = ahead_w - rate * gradient, ahead_b - rate * error.sum()
        next_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        push = (momentum - 1) / next_momentum
        ahead_w, ahead_b = next_w + push * (next_w - w), next_b + push * (next_b - b)
        w, b, momentum = next_w, next_b, next_momentum
    return w, float(b)


def _fit_part(rows: pa.Table, sizes: np.ndarray) -> pa.Table:
    """The weight of each feature, with the bias as that of feature 0, and how many documents the part's smaller class has."""
    filled = np.frombuffer(b"".join(rows["features"].to_pylist()), np.uint16)
    labels = rows["label"].to_numpy().astype(float)
    weights, bias = fit_logistic(filled, pc.binary_length(rows["features"]).to_numpy() // 2, sizes, labels)
    least = min(labels.sum(), (1 - labels).sum())
    return pa.table({"feature": np.arange(len(sizes)), "weight": [bias, *weights[1:]], "least": np.full(len(sizes), least)})


class ToxicityModel:
    """Weights by feature, and the table that maps n-gram slots to features."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        out = np.zeros(len(column))
        for first, n, rows, values in _present(column, self.features):
            out[first : first + n] = np.bincount(rows, self.weights[values], minlength=n)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -40, 40)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all labelled documents.

    Without labels of both classes nothing tells texts apart, and each scores one half.
    """
    texts = training_texts(docs, labels, rows=None)
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    features = np.zeros(1 << TABLE_BITS, np.int32)
    if not toxic or not clean:
        return ToxicityModel(features, np.zeros(1), 0.0)
    counts = texts.mapInArrow(_slot_counts, "slot long, clean long, toxic long").groupBy("slot")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    found_in = F.col("toxic") / toxic + F.col("clean") / clean
    counts = counts.where(F.greatest("clean", "toxic") >= MIN_DOCS).select("slot", ratio.alias("ratio"), found_in.alias("share"))
    best = counts.orderBy(F.desc(F.abs("ratio") * F.sqrt("share")), "slot").limit(FEATURES).collect()
    features[[r.slot for r in best]] = np.arange(1, len(best) + 1)
    ratios = np.array([0.0, *(r.ratio for r in best)])
    slots = docs.sparkSession.sparkContext.broadcast(features)
    found = texts.mapInArrow(lambda b: _feature_rows(b, slots.value), "label int, features binary")
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(math.ceil((toxic + clean) / PART_ROWS)))
    fitted = found.withColumn("part", part).groupBy("part").applyInArrow(lambda rows: _fit_part(rows, ratios), "feature long, weight double, least double")
    # A part tells the classes apart as well as its smaller class is known; one without it hardly counts.
    trust = F.greatest("least", F.lit(1e-9))
    mean = fitted.groupBy("feature").agg((F.sum(F.col("weight") * trust) / F.sum(trust)).alias("weight")).orderBy("feature").toArrow()
    weights = mean["weight"].to_numpy()
    return ToxicityModel(features, weights * ratios, float(weights[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) per document row; a null text scores as an empty one."""
    model = share(docs, model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fitted.score(batch.column("text")))], ["doc_id", "score"])

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(scores, "doc_id long, score double")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of each document, learned from the labels that are not held out."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    kept_back = held_out(F.col("doc_id"), 3, 1)
    model = fit_toxicity(docs, labels.where(~kept_back).select("doc_id", F.col("toxic").alias("label")))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", kept_back.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE) -> DataFrame:
    """``docs`` without those that score at least ``threshold``; rows and columns else as they are."""
    model = share(docs, model)

    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared(model)
        for column in columns:
            yield pa.array(fitted.score(column))

    scores.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.where(F.arrow_udf(scores, DoubleType())(docs["text"]) < threshold)
