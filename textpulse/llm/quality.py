"""Text quality by a regularised quadratic discriminant over document statistics.

Each class of labelled documents is a Gaussian over the transformed statistics. Its
covariance is shrunk towards that of both classes and towards its own diagonal, so it
stays well conditioned when a class is small. A text's score comes from the difference
of the two log densities, with Mahalanobis distances by the stored Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm import text
from textpulse.llm.labelled import held_out, training_texts
from textpulse.llm.storage import share, shared
from textpulse.sources.tables import read_table

GOOD_SCORE = 0.7
POOLED, DIAGONAL = 0.02, 0.02


def _byte_class(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_BYTE_CLASSES = {
    "capitals": _byte_class(bytes(range(65, 91))),
    "digits": _byte_class(b"0123456789"),
    "sentence_marks": _byte_class(b".,;:?"),
    "symbols": _byte_class(bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:?'-")),
    "line_feeds": _byte_class(b"\n"),
    "beyond_ascii": _byte_class(bytes(range(128, 256))),
}

#: Words, without any repeat, that are thought added to each text, so that a few words say little about repetition.
SMOOTHING = 30

STATISTICS = (*_BYTE_CLASSES, "words", "word_length", "distinct_words", "distinct_triples", "repeats_previous", "most_common")


def document_statistics(column: pa.Array) -> np.ndarray:
    """A row of transformed statistics per text: logs of lengths, square roots of shares."""
    out = np.zeros((len(column), len(STATISTICS)))
    for first, data, offsets in text.chunks(column):
        n = len(offsets) - 1
        size = np.maximum(np.diff(offsets), 1)
        found = text.words(data, offsets, text.NONSPACE)
        hashes, count = found.hashes(), np.diff(found.first)
        words = np.maximum(count, 1)
        columns = []
        for members in _BYTE_CLASSES.values():
            total = np.concatenate([[0], np.cumsum(members[data])])
            columns.append(np.sqrt((total[offsets[1:]] - total[offsets[:-1]]) / size))
        columns.append(np.log1p(count))
        columns.append(np.log1p(np.bincount(found.doc, found.end - found.start, n) / words))
        order = np.lexsort((hashes, found.doc))
        changed = np.ones(len(order), bool)
        changed[1:] = (found.doc[order][1:] != found.doc[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
        starts = np.flatnonzero(changed)
        runs = np.diff(np.append(starts, len(order)))
        owner = found.doc[order][starts]
        columns.append(np.sqrt((np.bincount(owner, minlength=n) + SMOOTHING) / (count + SMOOTHING)))
        triples = text.windows(hashes, 3)
        inside = found.doc[: len(triples)] == found.doc[2 : 2 + len(triples)]
        rows, _ = text.unique_by(found.doc[: len(triples)][inside], triples[inside])
        columns.append(np.sqrt((np.bincount(rows, minlength=n) + SMOOTHING) / (np.maximum(count - 2, 0) + SMOOTHING)))
        same = (hashes[1:] == hashes[:-1]) & (found.doc[1:] == found.doc[:-1])
        columns.append(np.sqrt(np.bincount(found.doc[1:][same], minlength=n) / (count + SMOOTHING)))
        top = np.zeros(n)
        np.maximum.at(top, owner, runs)
        columns.append(np.sqrt(top / (count + SMOOTHING)))
        out[first : first + n] = np.stack(columns, 1)
    return out


class QualityModel:
    """Two Gaussians with their Cholesky factors, and the share of each class."""

    def __init__(self, statistics: np.ndarray, labels: np.ndarray):
        self.shift, self.scale = statistics.mean(0), statistics.std(0) + 1e-3
        x = (statistics - self.shift) / self.scale
        spread = [x[labels == k] - x[labels == k].mean(0) for k in (0, 1)]
        pooled = sum(s.T @ s for s in spread) / len(x)
        self.means, self.factors, self.offsets = [], [], []
        for k, s in enumerate(spread):
            own = s.T @ s / len(s)
            trust = len(s) / (len(s) + 2 * x.shape[1])  # a small class leans on the pooled covariance
            own = trust * ((1 - POOLED) * own + POOLED * pooled) + (1 - trust) * pooled
            own = (1 - DIAGONAL) * own + DIAGONAL * np.diag(np.diag(own)) + 1e-3 * np.eye(x.shape[1])
            factor = np.linalg.cholesky(own)
            self.means.append(x[labels == k].mean(0))
            self.factors.append(np.linalg.inv(factor))
            self.offsets.append(np.log(len(s) / len(x)) - np.log(np.diag(factor)).sum())

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        x = (statistics - self.shift) / self.scale
        density = [o - 0.5 * np.square((x - m) @ f.T).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -40, 40)))


class ConstantModel:
    """Stands in when the labels have only one class or none."""

    def __init__(self, share: float):
        self.share = share

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.full(len(statistics), self.share)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | ConstantModel:
    """Fit on a bounded number of labelled documents (see :func:`training_texts`).

    With fewer than two documents of either class, every text scores the share of label 1.
    """

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = document_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], ["label", "row"])

    found = training_texts(docs, labels).mapInArrow(statistics, "label int, row array<double>").collect()
    known = np.array([r.label for r in found], int)
    if min(np.bincount(known, minlength=2)) < 2:
        return ConstantModel((known.sum() + 0.5) / (len(known) + 1))
    return QualityModel(np.array([r.row for r in found]), known)


def score_quality(docs: DataFrame, model: QualityModel | ConstantModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) per document row; a null text scores as an empty one."""
    model = share(docs, model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared(model)
        for batch in batches:
            found = fitted.score(document_statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(scores, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of each document, learned from the labels that are not held out."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    kept_back = held_out(F.col("doc_id"), 4, 2)
    model = fit_quality(docs, labels.where(~kept_back).select("doc_id", F.col("quality").alias("label")))
    scores = score_quality(docs, model)
    return scores.select("doc_id", kept_back.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
