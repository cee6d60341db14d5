"""Jobs that load the lexicon and score texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.report import label_sentiment as label_of, score4
from textpulse.functions.sentiment import Scorer
from textpulse.operators import lexicon as lex
from textpulse.operators.records import spread_over_cores, with_sentiment as add_score
from textpulse.plans.context import Tables
from textpulse.schemas import POST_FIELDS
from textpulse.session import run_folder
from textpulse.sources.topics import decode_scored


def load_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """The normalized lexicon: one mean valence per lower-cased token."""
    return Tables(spark, base_dir).lexicon()


def normalize_modifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree words and negators, one clean row per word."""
    return Tables(spark, base_dir).modifiers()


def lexicon_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon tokens whose spellings carry different valences."""
    return lex.lexicon_conflicts(Tables(spark, base_dir).table("lexicon_entries"))


def lexicon_rating_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon rows that fail a check against their raw ratings."""
    return lex.lexicon_rating_check(Tables(spark, base_dir).table("lexicon_entries"))


def score_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sentiment score of each post text."""
    t = Tables(spark, base_dir)
    posts = t.table("post_records").select("id", "text")
    return add_score(posts, t.scorer)


def with_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed input messages with their sentiment score appended."""
    return Tables(spark, base_dir).scored().select("partition", "offset", *POST_FIELDS, "sentiment_score")


def score_or_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """A never-null score for every input message, whatever its text field holds."""
    t = Tables(spark, base_dir)
    p = spread_over_cores(t.parsed())
    return p.select("partition", "offset", t.scorer.score_or_default("text").alias("sentiment_score"))


def score_post_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores the post table, writes the scored table and reads it back."""
    t = Tables(spark, base_dir)
    scored = add_score(t.table("post_records").select(*POST_FIELDS), t.scorer)
    path = os.path.join(run_folder(spark, "score_post_table"), "scored_posts")
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sentiment score of every shared document, each scored whole."""
    t = Tables(spark, base_dir)
    return add_score(t.table("documents").select("doc_id", "text"), t.scorer).select("doc_id", "sentiment_score")


def score_conversation_turns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sentiment score of every conversation turn."""
    t = Tables(spark, base_dir)
    turns = t.table("conversations").select("conv_id", "turn", "role", "text")
    return add_score(turns, t.scorer).select("conv_id", "turn", "role", "sentiment_score")


def rescore_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored output scores next to a rescoring of the same text with the current scorer."""
    t = Tables(spark, base_dir)
    stored = decode_scored(t.table("scored_messages")).where(F.col("sentiment_score").isNotNull())
    rescored = add_score(stored, t.scorer, name="new")
    return rescored.select(
        "partition",
        "offset",
        "id",
        score4("sentiment_score").alias("stored_score"),
        score4("new").alias("new_score"),
        (label_of("sentiment_score") != label_of("new")).alias("label_changed"),
    )


def rescore_with_trusted_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose label changes when lexicon rows without raw ratings are dropped."""
    t = Tables(spark, base_dir)
    trusted = Scorer(spark, lex.load_lexicon(lex.trusted_entries(t.table("lexicon_entries"))), t.modifiers())
    p = spread_over_cores(t.parsed())
    both = p.select("partition", "offset", t.scorer.score("text").alias("base_score"), trusted.score("text").alias("variant_score"))
    return both.where(label_of("base_score") != label_of("variant_score"))


def score_posts_with_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's score word by word, and with the lexicon's phrases of several words."""
    t = Tables(spark, base_dir)
    scored = t.scored().withColumn("_p", t.scorer.score_phrases("text"))
    return scored.select(
        "partition", "offset", "id", F.col("sentiment_score").alias("word_score"), F.col("_p.score").alias("phrase_score"), F.col("_p.phrases").alias("phrases")
    )
