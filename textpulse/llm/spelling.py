"""Spelling variants of the words of a corpus: frequent words that are one edit away.

Two words that differ by one letter share the first or the second half of the shorter
one. Words are therefore brought together by their halves, and groups that are still large
by halves of what their words don't share. In a group, each word is compared with the sorted
list of the others: the edit matrix keeps the rows of the letters that one word of the list
shares with the next, and words whose first letters already differ by more than one edit
are skipped together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm import text
from textpulse.llm.storage import Workspace

WORD = re.compile("[a-zA-ZÀ-ÿ]+")
#: Fewest letters and occurrences of a word that can be a variant or have some.
LETTERS, OCCURRENCES = 6, 5
#: How many times as frequent a word's form must be.
FACTOR = 5
#: Words of a group from which on it is split, and the number of counters that find such groups.
GROUP_WORDS, COUNTERS = 2_000, 1 << 20
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 500_000


def _count(batches: Iterator[pa.RecordBatch], letters: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def handed_on() -> pa.RecordBatch:
        words = [word for word in counts if len(word) >= letters]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    for batch in text.slices(batches, "text"):
        for passage in pc.ascii_lower(pc.fill_null(batch.column("text"), "")).to_pylist():
            counts.update(WORD.findall(passage))
        if len(counts) > COUNTED_WORDS:
            yield handed_on()
            counts.clear()
    yield handed_on()


def count_words(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """``word`` and ``n`` for the words with at least ``letters`` letters that occur at least ``occurrences`` times.

    ``docs`` needs ``text``. Words are runs of the letters A-Z, with or without accents; only A-Z
    are lower-cased. A null text has none. Repeated rows count each time.
    """
    counts = docs.select("text").mapInArrow(lambda batches: _count(batches, letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def shared_starts(words: list[str]) -> list[int]:
    """For each word of a sorted list, how many first letters it shares with the one before."""
    out = [0]
    for a, b in zip(words, words[1:]):
        n = 0
        for x, y in zip(a, b):
            if x != y:
                break
            n += 1
        out.append(n)
    return out


def one_edit_away(query: str, words: list[str], starts: list[int], begin: int = 0) -> Iterator[int]:
    """Places from ``begin`` on, in the sorted list ``words``, of the words that are at most one edit from ``query``.

    Row ``i`` of the matrix holds the edits between ``i`` letters of the word and one less, as many and
    one more letters of the query; 2 stands for any number above one.
    """
    size = len(query)
    letters = f"\0{query}\0\0\0"
    rows = [(2, 0, 1)]
    place, depth = begin, 0
    while place < len(words):
        word = words[place]
        del rows[depth + 1 :]
        less, same, more = rows[depth]
        for i in range(depth, len(word)):
            letter = word[i]
            if letters[i] != letter:
                less += 1
            if same < less:
                less = same + 1
            if letters[i + 1] != letter:
                same += 1
            same = min(same, less + 1, more + 1)
            if letters[i + 2] != letter:
                more += 1
            if same < more:
                more = same + 1
            if less > 1 and same > 1 and more > 1:
                # No word that goes on from here can match.
                place = bisect_left(words, word[:i] + chr(ord(letter) + 1), place + 1)
                break
            rows.append((less, same, more))
        else:
            if -1 <= size - len(word) <= 1 and (less, same, more)[size - len(word) + 1] <= 1:
                yield place
            place += 1
        if place < len(words):
            depth = min(starts[place], len(rows) - 1)


def _first_path(a: str, b: str, size: int, path: str) -> bool:
    """Whether two words meet in the group of ``path`` first, which takes the left half wherever it is the same."""
    left = right = 0
    for side in path:
        half = (size - left - right) // 2
        if side == "L":
            left += half
        elif a[left : left + half] == b[left : left + half]:
            return False
        else:
            right += half
    return True


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word and group, how many others are one edit away, and the most frequent of them."""
    columns = ["size", "path", "left", "right", "middle", "n"]
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    out: list[tuple[str, int, int, str]] = []

    def handed_on() -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], ["word", "n_near", "rarity", "nearest"])

    for (size, path, left, right), members in groupby(rows, key=lambda row: row[:4]):
        counts = {row[4]: row[5] for row in members}
        words = sorted(counts)
        shorter = [w for w in words if len(left) + len(w) + len(right) == size]
        longer = [w for w in words if len(left) + len(w) + len(right) > size]
        near: dict[str, list[str]] = {}
        lists = [(shorter, shared_starts(shorter)), (longer, shared_starts(longer))]
        for place, word in enumerate(shorter):
            for (others, starts), begin in zip(lists, (place + 1, 0)):
                for at in one_edit_away(word, others, starts, begin):
                    other = others[at]
                    if _first_path(left + word + right, left + other + right, size, path):
                        near.setdefault(word, []).append(other)
                        near.setdefault(other, []).append(word)
        for word, others in near.items():
            rarity, nearest = min((-counts[o], left + o + right) for o in others)
            out.append((left + word + right, len(others), rarity, nearest))
        if len(out) >= 20_000:
            yield handed_on()
            out = []
    yield handed_on()


def _halved(rows: DataFrame, counters: int) -> DataFrame:
    """Each word twice, with the left and with the right half of its unshared letters now shared."""
    half = F.floor((F.col("size") - F.length("left") - F.length("right")) / 2).cast("int")
    middle, rest = F.length("middle"), F.col("middle")
    to_left = rows.withColumns(
        {"path": F.concat("path", F.lit("L")), "left": F.concat("left", F.substring(rest, F.lit(1), half)), "middle": F.substring(rest, half + 1, middle)}
    )
    to_right = rows.withColumns(
        {"path": F.concat("path", F.lit("R")), "right": F.concat(F.substring(rest, middle - half + 1, middle), "right"), "middle": F.substring(rest, F.lit(1), middle - half)}
    )
    counter = F.pmod(F.xxhash64("size", "path", "left", "right"), F.lit(counters)).cast("int")
    return to_left.union(to_right).withColumn("counter", counter)


def near_words(words: DataFrame, group_words: int = GROUP_WORDS, counters: int = COUNTERS) -> DataFrame:
    """``word``, ``n_near`` (words one edit away) and ``nearest``, the most frequent of them, with its ``nearest_n``.

    ``words`` needs distinct ``word`` of at least two letters and ``n``. Words without such a neighbour are
    missing. Equally frequent neighbours go by code points. Results don't depend on the other arguments.
    """
    work = Workspace(words.sparkSession, "spelling")
    none = F.lit("")
    size = F.explode(F.array(F.length("word"), F.length("word") - 1))  # of the shorter word of a pair
    rows = words.select(size.alias("size"), none.alias("path"), none.alias("left"), none.alias("right"), F.col("word").alias("middle"), "n")
    found = None
    while True:
        rows = work.save(_halved(rows, counters))
        large = rows.groupBy("counter").count().where(F.col("count") > group_words).select("counter")  # at most `counters` rows
        large = F.broadcast(work.save(large))
        divisible = F.col("size") - F.length("left") - F.length("right") > 1
        marked = rows.join(large.withColumn("large", F.lit(True)), "counter", "left").withColumn("again", F.coalesce(F.col("large") & divisible, F.lit(False)))
        small = marked.where("not again").repartition("counter").sortWithinPartitions("size", "path", "left", "right")
        small = work.save(
            small.select("size", "path", "left", "right", "middle", "n").mapInArrow(_compare, "word string, n_near long, rarity long, nearest string")
        )
        found = small if found is None else found.union(small)
        rows = marked.where("again").select("size", "path", "left", "right", "middle", "n")
        if rows.isEmpty():
            break
    best = F.min(F.struct("rarity", "nearest"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.nearest").alias("nearest"), (-F.col("best.rarity")).alias("nearest_n")
    )


def group_variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Each word with the form it is a variant of, and the word that ends the chain of forms.

    ``words`` needs distinct ``word`` and ``n``, as from :func:`count_words`. Returns ``word``, ``n``, ``n_near`` (words
    one edit away), ``form`` (the most frequent of them, if at least ``factor`` times as frequent; else null), ``form_n``
    and ``root`` (the word itself if it has no form). ``factor`` must be above 1.
    """
    if factor <= 1:
        raise ValueError("a form must be more frequent than its variant")
    work = Workspace(words.sparkSession, "spelling")
    words = work.save(words.select("word", "n"))
    has_form = F.col("nearest_n") >= factor * F.col("n")
    rows = work.save(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("nearest")).alias("form"),
            F.when(has_form, F.col("nearest_n")).alias("form_n"),
        )
    )
    # Forms get ever more frequent, so chains are short. Few words share a form, as it has few neighbours.
    level = rows.where("form is null").withColumn("root", F.col("word"))
    result, rest = level, rows.where("form is not null")
    while not rest.isEmpty():
        known = level.select(F.col("word").alias("known"), "root")
        joined = work.save(rest.join(known, F.col("form") == F.col("known"), "left").drop("known"))
        level, rest = joined.where("root is not null"), joined.where("root is null").drop("root")
        result = result.union(level)
    return result
