"""The report stream: one readable line per scored message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textpulse.functions.report import scored_report_line
from textpulse.operators.records import fill_defaults
from textpulse.sources.topics import Endpoint, read_scored

# Lines are separated by the ASCII record separator, because post text may
# itself contain newlines.
LINE_SEPARATOR = "\u001e"


def report_lines(scored: DataFrame) -> DataFrame:
    """Scored posts to report lines, after display defaults."""
    d = fill_defaults(scored)
    return d.select(scored_report_line("sentiment_score", "user", "text").alias("line"))


def write_report(
    spark: SparkSession, source: Endpoint, path: str, checkpoint: str, trigger: dict | None = None, start="latest", console: bool = False
) -> StreamingQuery:
    """Continuously appends a report line per scored message to a text folder
    (or prints them with ``console=True``)."""
    lines = report_lines(read_scored(spark, source, start=start, stream=True))
    if console:
        w = lines.writeStream.format("console").option("truncate", "false")
    else:
        w = lines.writeStream.format("text").option("path", path).option("lineSep", LINE_SEPARATOR)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    return (w.trigger(**trigger) if trigger else w).start()


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", LINE_SEPARATOR).text(path).select(F.col("value").alias("line"))
