"""Loading and checking the sentiment lexicon and the modifier words."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.rules import BOOSTER, DAMPENER, NEGATOR

# Unicode white space, as Python's str.isspace defines it, trimmed from both
# ends of tokens and kinds (a character-set trim, linear in the length).
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
# Kinds of modifier word, strongest claim first: a word listed as both a
# negator and a booster acts as a negator.
KIND_PRIORITY = (NEGATOR, BOOSTER, DAMPENER)


def normalize_token(token: str | Column) -> Column:
    """A token trimmed of surrounding white space and lower-cased."""
    c = F.col(token) if isinstance(token, str) else token
    return F.lower(F.btrim(c, F.lit(WHITE_SPACE)))


def read_word_table(spark: SparkSession, path: str | None, kind: str = "lexicon") -> DataFrame:
    """Reads a lexicon (token, valence) or modifier list (token, kind) file.

    ``path`` may be a parquet file or folder, or a tab-separated text file with
    a header; without a path the small bundled default is read. The result
    still needs :func:`load_lexicon` or :func:`normalize_modifiers`.
    """
    schema = "token string, valence double" if kind == "lexicon" else "token string, kind string"
    if path is None:
        name = "lexicon.tsv" if kind == "lexicon" else "modifiers.tsv"
        text = resources.files("textpulse.data").joinpath(name).read_text(encoding="utf-8")
        rows = [line.split("\t") for line in text.splitlines()[1:] if line]
        typed = [(t, float(v)) for t, v in rows] if kind == "lexicon" else [(t, k) for t, k in rows]
        return spark.createDataFrame(typed, schema)
    if path.endswith((".tsv", ".txt", ".csv")):
        sep = "," if path.endswith(".csv") else "\t"
        return spark.read.csv(path, schema=schema, sep=sep, header=True)
    return spark.read.parquet(path)


def load_lexicon(entries: DataFrame) -> DataFrame:
    """One mean valence per normalized token.

    Tokens are trimmed and lower-cased so that case never matters; rows with an
    empty token or a null valence are dropped; repeated rows all count in the
    mean. Raw ratings are ignored.
    """
    return (
        entries.select(normalize_token("token").alias("token"), F.col("valence").cast("double").alias("valence"))
        .where((F.length("token") > 0) & F.col("valence").isNotNull())
        .groupBy("token")
        .agg(F.avg("valence").alias("valence"))
    )


def trusted_entries(entries: DataFrame) -> DataFrame:
    """Lexicon rows that carry raw ratings behind their valence."""
    return entries.where(F.col("ratings").isNotNull() & (F.size("ratings") > 0))


def normalize_modifiers(words: DataFrame) -> DataFrame:
    """One clean row per modifier word: (token, kind), kind a known modifier kind."""
    rank = F.array_position(F.array(*[F.lit(k) for k in KIND_PRIORITY]), F.col("kind"))
    return (
        words.select(normalize_token("token").alias("token"), normalize_token("kind").alias("kind"))
        .where((F.length("token") > 0) & F.col("kind").isin(*KIND_PRIORITY))
        .groupBy("token")
        .agg(F.min(rank).alias("rank"))
        .select("token", F.element_at(F.array(*[F.lit(k) for k in KIND_PRIORITY]), F.col("rank").cast("int")).alias("kind"))
    )


def lexicon_conflicts(entries: DataFrame) -> DataFrame:
    """Normalized tokens whose rows disagree on valence.

    variants counts the distinct raw spellings behind a token, valences lists
    its distinct valences in ascending order, spread is their range.
    """
    rows = entries.select(
        F.col("token").alias("raw"), normalize_token("token").alias("token"), F.col("valence").cast("double").alias("valence")
    ).where(F.col("valence").isNotNull() & (F.length("token") > 0))
    return (
        rows.groupBy("token")
        .agg(
            F.count_distinct("raw").alias("variants"),
            F.array_sort(F.collect_set("valence")).alias("valences"),
            (F.max("valence") - F.min("valence")).alias("spread"),
        )
        .where(F.size("valences") >= 2)
    )


def lexicon_rating_check(entries: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Lexicon rows that fail a check against their raw ratings, with the first issue.

    Issues, in order: no_valence, no_ratings, bad_ratings (not ten values, or a
    null, or a value outside -4..4) and mean_mismatch (valence more than
    ``tolerance`` from the mean rating).
    """
    r = F.col("ratings")
    bad = (F.size(r) != 10) | F.exists(r, lambda x: x.isNull() | (x < -4) | (x > 4))
    mean = F.aggregate(r, F.lit(0.0), lambda acc, x: acc + x.cast("double")) / F.size(r)
    issue = (
        F.when(F.col("valence").isNull(), "no_valence")
        .when(r.isNull() | (F.size(r) == 0), "no_ratings")
        .when(bad, "bad_ratings")
        .when(F.abs(F.col("valence") - mean) > tolerance, "mean_mismatch")
    )
    return entries.select("token", F.col("valence").cast("double").alias("valence"), issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )
