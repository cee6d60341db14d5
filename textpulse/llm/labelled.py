"""Labelled documents for fitting a classifier, and the split that holds some out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.storage import has_bit

#: Most labelled documents that a classifier is fitted on.
TRAINING_ROWS = 20_000
#: Bits of each bitmap of labels that is sent to all executors: 8 MB.
LABEL_BITS = 1 << 26


def held_out(doc_id: Column, modulus: int, remainder: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus == remainder


def _with_labels(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) joined with ``chosen`` (``labelled_id``, ``label``), without a shuffle of most texts.

    Labels travel as bitmaps of fixed size, by a hash of the id. Where several ids have one hash, their
    texts are joined by id. That happens to more of them the more ids there are, but the result is the same.
    """

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(LABEL_BITS)) + 1

    docs = docs.where("doc_id is not null")
    ids = docs.select(F.col("doc_id").cast("string").alias("id"), F.lit(None).cast("int").alias("label"))
    ids = ids.unionByName(chosen.select(F.col("labelled_id").cast("string").alias("id"), "label"))
    slots = ids.groupBy(slot("id").alias("slot")).agg((F.min("id") != F.max("id")).alias("several"), F.max("label").alias("label"))
    place = F.bitmap_bit_position("slot")
    bitmaps = slots.where("label is not null").groupBy(F.bitmap_bucket_number("slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.when(F.col("several"), place)).alias("_several"),
        F.bitmap_construct_agg(F.when(~F.col("several") & (F.col("label") == 0), place)).alias("_zero"),
        F.bitmap_construct_agg(F.when(~F.col("several") & (F.col("label") == 1), place)).alias("_one"),
    )
    named = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot("doc_id")) == F.col("_bucket"))
    several, zero, one = (has_bit(F.col(c), F.bitmap_bit_position(slot("doc_id"))) for c in ("_several", "_zero", "_one"))
    alone = named.where(zero | one).select("text", one.cast("int").alias("label"))
    return alone.unionByName(named.where(several).select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id")).select("text", "label"))


def training_texts(docs: DataFrame, labels: DataFrame, rows: int | None = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of all labelled documents, or of at most ``rows``, picked by a hash of the id.

    ``labels`` needs ``doc_id`` and ``label``; rows where either is null, or whose label is
    neither 0 nor 1, are left out. A document labelled more than once takes its largest label.
    """
    chosen = (
        labels.where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumnRenamed("doc_id", "labelled_id")
    )
    if rows is None:
        joined = _with_labels(docs.select("doc_id", "text"), chosen)
    else:
        chosen = chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
        joined = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    return joined.select(F.coalesce("text", F.lit("")).alias("text"), "label")
