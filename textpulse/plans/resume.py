"""Resume scenario for the scoring stream.

The input topic is staged into a topic folder in two parts, as if messages
arrived over time: first the messages received before the split, then the
rest. The library's pipeline runs three times on one checkpoint and sink.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.plans.context import Tables
from textpulse.session import run_folder
from textpulse.sources.topics import EARLIEST, FolderTopic
from textpulse.streaming.pipeline import await_completion, read_topic_folder, resume_pipeline, run_pipeline

SPLIT = datetime(2026, 5, 16, tzinfo=timezone.utc)


def resume_post_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    run = run_folder(spark, "resume_post_stream")
    topic = FolderTopic(os.path.join(run, "input"))
    sink = FolderTopic(os.path.join(run, "output"))
    checkpoint = os.path.join(run, "checkpoint")
    messages = t.table("post_messages")
    early = messages.where(F.col("timestamp") < F.lit(SPLIT))
    late = messages.where(F.col("timestamp") >= F.lit(SPLIT))
    trigger = {"availableNow": True}
    cores = spark.sparkContext.defaultParallelism

    early.write.mode("append").parquet(topic.path)
    await_completion(run_pipeline(spark, FolderTopic(topic.path, glob="*.parquet"), sink, checkpoint, t.scorer, trigger, EARLIEST, cores))
    late.write.mode("append").parquet(topic.path)
    source = FolderTopic(topic.path, glob="*.parquet")
    await_completion(resume_pipeline(spark, source, sink, checkpoint, t.scorer, trigger, scoring_partitions=cores))
    await_completion(resume_pipeline(spark, source, sink, checkpoint, t.scorer, trigger, scoring_partitions=cores))
    return read_topic_folder(spark, sink.path)
