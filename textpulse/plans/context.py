"""Shared access to the tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from textpulse.functions.sentiment import Scorer
from textpulse.operators.lexicon import load_lexicon, normalize_modifiers
from textpulse.operators.records import parse_messages, spread_over_cores, with_sentiment
from textpulse.operators.tables import modified_at
from textpulse.sources.tables import read_table, table_path
from textpulse.sources.topics import FolderTopic


# Tables that grow with the data; they are spread over the cores when read as
# fewer splits than that.
GROWING_TABLES = frozenset(
    {"post_messages", "scored_messages", "post_records", "post_labels", "documents", "conversations", "events"}
)


# Scorers already built in this process, per session and table files. The
# files' modification times are part of the key, so a replaced lexicon is
# loaded again.
_SCORERS: dict = {}


class Tables:
    """The tables of one folder, plus the scorer built from its lexicon.

    Days and hours in these jobs are UTC, so the session time zone is set to
    UTC.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last of repeated keys wins

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.base_dir, name)
        return spread_over_cores(df) if name in GROWING_TABLES else df

    def topic(self, name: str) -> FolderTopic:
        """A table of messages seen as a topic folder (for streaming reads).

        A stream takes no single file as its path, but it does take a pattern, which
        matches the table whether it is a file or a folder of part files.
        """
        return FolderTopic(table_path(self.base_dir, name)[:-1] + "[t]")

    def lexicon(self) -> DataFrame:
        return load_lexicon(self.table("lexicon_entries"))

    def modifiers(self) -> DataFrame:
        return normalize_modifiers(self.table("word_modifiers"))

    @cached_property
    def scorer(self):
        """The scorer with this folder's lexicon, built again when its files change."""
        lex_path = table_path(self.base_dir, "lexicon_entries")
        mod_path = table_path(self.base_dir, "word_modifiers")
        key = (self.spark.sparkContext.applicationId, lex_path, modified_at(self.spark, lex_path), mod_path, modified_at(self.spark, mod_path))
        if key not in _SCORERS:
            _SCORERS[key] = Scorer(self.spark, self.lexicon(), self.modifiers())
        return _SCORERS[key]

    def parsed(self) -> DataFrame:
        """post_messages with parsed post fields (see parse_messages)."""
        return parse_messages(self.table("post_messages"))

    def scored(self, where=None) -> DataFrame:
        """Parsed input messages with their sentiment score.

        ``where`` filters the parsed rows before scoring; the scoring UDF is
        opaque to the optimizer, so filters written after it would score
        rows that are then thrown away.
        """
        parsed = self.parsed()
        if where is not None:
            parsed = parsed.where(where)
        return with_sentiment(parsed, self.scorer)
