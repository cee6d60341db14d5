"""Resolution of "not modified" web captures to the response they stand for.

A revisit record says that a page had not changed since an earlier capture. It takes the
latest earlier full response of its canonical address, if that one's validators agree.
Captures are sorted over all tasks by address and time, so an address with very many
captures spreads over several tasks; the last response of each task's range is carried
on to the next ranges in a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.llm.storage import Workspace

#: Headers that a "not modified" answer may update; all others stay as in the full response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, default port and fragment, its host in lower case.

    A final slash of the path goes too; one that ends a query stays, as it belongs to a value.
    """
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    rest = F.regexp_replace(rest, "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(rest, r"^[^/?]*", ""), r"^([^?]*)/$", "$1"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Each capture with the full response that holds its content.

    ``captures`` needs ``record_id`` (unique), ``url``, ``captured_at`` (timestamp), ``kind``
    (``response`` or ``revisit``) and ``headers`` (map of lower-case names to values).

    Returns a row per capture: ``record_id``, ``url_key``, ``captured_at``, ``kind``, ``content_id`` (the
    record whose body to use), ``status`` and ``headers``. Responses stand for themselves
    (``full``). A revisit is ``resolved``; ``mismatch`` if its etag or last-modified differs from that
    of the latest earlier response; or ``missing`` if there is none, or its address or time is
    null. Only resolved revisits have merged headers. At the same time, a response comes
    before a revisit, and the larger record_id is the later one.
    """
    work = Workspace(captures.sparkSession, "revisits")
    is_full = F.col("kind") == "response"
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "kind", "headers")
    rows = work.save(rows.withColumn("late", (~F.coalesce(is_full, F.lit(False))).cast("int")))
    order = ["url_key", "captured_at", "late", "record_id"]
    rows = work.save(rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id()))

    usable = is_full & F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    full = F.when(usable, F.struct(F.col("record_id").alias("id"), F.col("headers").alias("headers")))
    in_block = Window.partitionBy("block", "url_key").orderBy("captured_at", "late", "record_id")
    rows = rows.withColumn("before", F.last(full, ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, -1)))

    # An address goes on in the next range only if it is the last of its own: one row per range.
    last_url = rows.groupBy("block").agg(F.max("url_key").alias("url_key"))
    ends = rows.where(usable).join(F.broadcast(last_url), ["block", "url_key"]).groupBy("block", "url_key")
    ends = ends.agg(F.max_by(full, F.struct("captured_at", "record_id")).alias("carried"))
    ends = ends.select(F.col("block").alias("from_block"), F.col("url_key").alias("from_url"), "carried")
    first_url = rows.groupBy("block").agg(F.min("url_key").alias("from_url"))
    carried = (
        first_url.join(ends, "from_url")
        .where("from_block < block")
        .groupBy("block", F.col("from_url").alias("url_key"))
        .agg(F.max_by("carried", "from_block").alias("carried"))
    )
    rows = rows.join(F.broadcast(carried), ["block", "url_key"], "left")

    source = F.coalesce("before", "carried")

    def agrees(name: str) -> Column:
        own, other = F.col("headers")[name], F.col("source.headers")[name]
        return own.isNull() | other.isNull() | (F.regexp_replace(own, "^W/", "") == F.regexp_replace(other, "^W/", ""))

    rows = rows.withColumn("source", F.when(F.col("captured_at").isNotNull(), source))
    status = (
        F.when(is_full, "full")
        .when(F.col("source").isNull(), "missing")
        .when(agrees("etag") & agrees("last-modified"), "resolved")
        .otherwise("mismatch")
    )
    rows = rows.withColumn("status", status)
    updates = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, v: k.isin(*UPDATED_HEADERS) & v.isNotNull())
    old = F.map_filter(F.coalesce("source.headers", F.create_map().cast("map<string,string>")), lambda k, v: ~F.array_contains(F.map_keys(updates), k))
    return rows.select(
        "record_id",
        "url_key",
        "captured_at",
        "kind",
        F.when(is_full, F.col("record_id")).when(F.col("status") == "resolved", F.col("source.id")).alias("content_id"),
        "status",
        F.when(F.col("status") == "resolved", F.map_concat(old, updates)).otherwise(F.col("headers")).alias("headers"),
    )
