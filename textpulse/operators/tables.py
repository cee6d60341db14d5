"""Writing result tables: day-partitioned exports and keyed merges.

Both write plain parquet folders. A merge adds a folder with its own rows next to
the previous ones, so readers never see a half-written table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators.batchlog import BatchLog
from textpulse.schemas import POST_FIELDS


def export_by_day(rows: DataFrame, path: str, day: str = "day") -> None:
    """Writes rows under ``path/day=YYYY-MM-DD``, replacing only the days present.

    Rows are range-partitioned by day first, so each task writes few day
    folders and a busy day is still split across tasks.
    """
    spread = rows.repartitionByRange(day, "partition", "offset") if "offset" in rows.columns else rows
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def modified_at(spark: SparkSession, path: str) -> int | None:
    """When ``path`` last changed, in milliseconds, or None if it doesn't exist."""
    if not path_exists(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).getModificationTime()


def append_new(rows: DataFrame, path: str, key: list[str]) -> None:
    """Appends the rows whose ``key`` the table at ``path`` lacks, so that running it again adds nothing.

    ``rows`` must not repeat a key. Keys are compared with nulls being equal.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        there = spark.read.schema(rows.schema).parquet(path).select(*[F.col(k).alias(f"_there_{k}") for k in key])
        same = [F.col(k).eqNullSafe(F.col(f"_there_{k}")) for k in key]
        rows = rows.join(there, reduce(Column.__and__, same), "left_anti")
    rows.write.mode("append").parquet(path)


#: Rows of a keyed score table, with the message that each comes from.
SCORES = "id string, user string, text string, platform string, timestamp double, sentiment_score float, updated_at timestamp, src_partition int, src_offset long"


def _latest(rows: DataFrame) -> DataFrame:
    """For each id, the row of its latest message by broker time, partition and offset."""
    order = ["updated_at", "src_partition", "src_offset"]
    rest = [c for c in rows.columns if c not in ("id", *order)]
    return rows.groupBy("id").agg(F.max(F.struct(*order, *rest)).alias("_m")).select("id", "_m.*").select(*rows.columns)


class ScoreTable:
    """Scored posts keyed by id, of which the latest message counts.

    A merge writes only the rows of its batch; readers merge them with what was there. Merging a
    batch again changes nothing. ``compact`` keeps reading fast when many batches have come.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchLog(spark, path, SCORES)

    def merge(self, batch: DataFrame, number: int | None = None) -> None:
        """Adds parsed, scored messages (with broker_ts, partition and offset); a stream gives its batch ``number``."""
        origin = [F.col("broker_ts").alias("updated_at"), F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset")]
        self.log.append(_latest(batch.where("id is not null").select(*POST_FIELDS, "sentiment_score", *origin)), number)

    def read(self) -> DataFrame:
        return _latest(self.log.read())

    def compact(self) -> None:
        self.log.compact(_latest)
