"""Intermediate tables that outlive the executors that wrote them."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.session import run_folder


class Workspace:
    """A fresh folder under the shared checkpoint folder for one run of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it as read back, so that later steps neither repeat it nor depend on it."""
        self.saved += 1
        path = f"{self.folder}/{self.saved:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def share(df: DataFrame, value: Any) -> Broadcast:
    """``value`` for all tasks over ``df``, with its classes, which workers may be unable to import."""
    return df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))


def shared(value: Broadcast) -> Any:
    """In a task, what :func:`share` was given."""
    return pickle.loads(value.value)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """``docs`` without the documents whose ``doc_id`` is in ``doc_ids``; all columns stay, whatever their names."""
    key = free_name(docs, "_left_out")
    return docs.join(doc_ids.select(doc_ids["doc_id"].alias(key)), docs["doc_id"] == F.col(key), "left_anti")


def has_bit(bitmap: Column, position: Column) -> Column:
    """Whether a bitmap made by ``bitmap_construct_agg`` has the bit at ``position``."""
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(position, 3).cast("int") + 1, 1)), 16, 10).cast("int")
    return F.expr("1").bitwiseAND(F.call_function("shiftright", byte, (position % 8).cast("int"))) == 1


#: Bits of the filter that :func:`texts_of` sends to all executors: 8 MB.
FILTER_BITS = 1 << 26


def texts_of(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) joined with the rows of ``ids`` whose ``key`` is the ``doc_id``.

    A bitmap of fixed size keeps most other texts out of the shuffle. With more ids than
    bits it keeps out less, but the result is the same.
    """

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS)) + 1

    bitmaps = ids.groupBy(F.bitmap_bucket_number(slot(key)).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot(key))).alias("_bits")
    )
    may_match = has_bit(F.col("_bits"), F.bitmap_bit_position(slot("doc_id")))
    named = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot("doc_id")) == F.col("_bucket")).where(may_match)
    return named.select("doc_id", "text").join(ids, F.col("doc_id") == F.col(key))
