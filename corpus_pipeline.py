"""From raw documents to packed training sequences.

Each stage reads the documents that the one before kept and returns them in the same
columns; the last returns token sequences. Between stages the documents are written to the
shared checkpoint folder, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.decontamination import find_benchmark_passages, remove_contaminated
from textpulse.llm.line_dedup import find_repeated_lines, keep_lines
from textpulse.llm.near_duplicates import find_near_duplicates, keep_one_of_each
from textpulse.llm.packing import pack_documents
from textpulse.llm.storage import Workspace
from textpulse.llm.tokens import tokenizer_file
from textpulse.llm.toxicity import fit_toxicity, remove_toxic
from textpulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a classifier fitted on the labelled ones finds toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return remove_toxic(docs, fit_toxicity(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes long lines that many documents share out of all but one; ``n_chars`` follows the text."""
    return keep_lines(docs, find_repeated_lines(docs)).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs, find_near_duplicates(docs))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that repeat ten words in a row of a benchmark item."""
    return remove_contaminated(docs, find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of one length."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    work = Workspace(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
