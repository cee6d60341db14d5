"""Table writers: day-partitioned export and keyed merges."""

import os
import tempfile
from datetime import date, datetime

from textpulse.operators.batchlog import BatchLog
from textpulse.operators.tables import ScoreTable, append_new, export_by_day

from .compare import assert_same_rows

SCHEMA = "partition int, offset bigint, id string, text string, day date"


def test_export_replaces_only_written_days(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "by_day")
    rows = [(0, i, f"p{i}", "old", date(2026, 5, 1 + i % 3)) for i in range(9)]
    export_by_day(spark.createDataFrame(rows, SCHEMA), path)
    rewrite = [(0, 100, "p100", "new", date(2026, 5, 2))]
    export_by_day(spark.createDataFrame(rewrite, SCHEMA), path)
    got = spark.read.schema(SCHEMA).parquet(path).select("partition", "offset", "id", "text", "day").collect()
    want = [r for r in rows if r[4] != date(2026, 5, 2)] + rewrite
    assert_same_rows([tuple(r) for r in got], want)


def _batch(spark, rows):
    return spark.createDataFrame(
        rows,
        "id string, user string, text string, platform string, timestamp double, sentiment_score float, "
        "broker_ts timestamp, partition int, offset bigint",
    )


def test_merge_is_idempotent_and_latest_wins(spark):
    t1, t2 = datetime(2026, 5, 1), datetime(2026, 5, 2)
    first = _batch(spark, [("a", "u", "one", "Web", 1.0, 0.1, t1, 0, 1), ("b", "u", "x", "Web", 1.0, 0.0, t1, 0, 2)])
    second = _batch(spark, [("a", "u", "two", "Web", 2.0, 0.2, t2, 1, 1), ("c", None, None, None, None, 0.0, t2, 1, 2),
                            ("a", "u", "stale", "Web", 0.5, 0.3, t1, 0, 0)])
    def rows(table):
        return sorted(tuple(r) for r in table.read().collect())

    table = ScoreTable(spark, os.path.join(tempfile.mkdtemp(prefix="merge-"), "scores"))
    assert rows(table) == []
    table.merge(first)
    table.merge(second)
    once = rows(table)
    table.merge(second)
    assert rows(table) == once
    table.compact()
    assert rows(table) == once
    table.merge(first)
    assert rows(table) == once
    other = ScoreTable(spark, os.path.join(tempfile.mkdtemp(prefix="merge-"), "scores"))
    other.merge(first.unionByName(second), 7)
    other.merge(first.unionByName(second), 7)  # a stream repeats a batch after a failure
    assert rows(other) == once
    assert {r.id: r.text for r in table.read().collect()} == {"a": "two", "b": "x", "c": None}


def test_a_merge_writes_only_its_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "scores")
    table, t1 = ScoreTable(spark, path), datetime(2026, 5, 1)
    table.merge(_batch(spark, [(f"p{i}", "u", "x", "Web", 1.0, 0.1, t1, 0, i) for i in range(500)]))
    before = set(os.listdir(path))
    table.merge(_batch(spark, [("p1", "u", "y", "Web", 1.0, 0.1, t1, 1, 1)]))
    (new,) = set(os.listdir(path)) - before
    assert spark.read.parquet(os.path.join(path, new)).count() == 1
    assert table.read().count() == 500


def test_cut_short_writes_are_ignored(spark):
    log = BatchLog(spark, os.path.join(tempfile.mkdtemp(prefix="log-"), "sums"), "k string, n long")
    log.append(spark.createDataFrame([("a", 1)], "k string, n long"), 0)
    log.append(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    os.rename(log._folders("batch")[1] + "/_SUCCESS", log._folders("batch")[1] + "/_interrupted")
    assert [tuple(r) for r in log.read().collect()] == [("a", 1)]
    log.append(spark.createDataFrame([("a", 3)], "k string, n long"), 1)
    assert sorted(tuple(r) for r in log.read().collect()) == [("a", 1), ("a", 3)]
    assert [tuple(r) for r in log.read(before=1).collect()] == [("a", 1)]


def test_appending_again_adds_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="new-"), "rows")
    rows = [("a", 1), (None, 2), ("b", 3)]
    for part in (rows[:2], rows, rows):
        append_new(spark.createDataFrame(part, "k string, n long"), path, ["k"])
    assert_same_rows([tuple(r) for r in spark.read.parquet(path).collect()], rows)
