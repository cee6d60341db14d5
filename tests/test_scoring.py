"""The scoring UDF and the JVM tokenizer agree with the Python rules."""

import pytest
from pyspark.sql import functions as F

from textpulse.functions import rules
from textpulse.functions.sentiment import LexiconTooLarge, Scorer
from textpulse.functions.text import lower_tokens, tokens
from textpulse.operators.lexicon import load_lexicon, normalize_modifiers
from textpulse.sources.tables import read_table

from .test_rules import LEXICON, MODIFIERS, PHRASES

ODD_TEXTS = [
    None, "", "   ", " good ", "GOOD good", "isn't  not\tvery\fgood", "😀 :) :-( <3", "x" * 30000 + " good",
    "good " * 5000, "BUT good but bad", "¡good!", "'good'", "...", "a", "Ünïcödé GOOD",
]


@pytest.fixture(scope="module")
def small_scorer(spark):
    lex = spark.createDataFrame(list(LEXICON.items()), "token string, valence double")
    mods = spark.createDataFrame(list(MODIFIERS.items()), "token string, kind string")
    return Scorer(spark, lex, mods)


def test_udf_matches_rules(spark, small_scorer):
    texts = [p for p, _ in PHRASES] + ODD_TEXTS
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(3)
    got = {r.i: r.s for r in df.select("i", small_scorer.score("text").alias("s")).collect()}
    for i, t in enumerate(texts):
        want = rules.score(t, LEXICON, MODIFIERS)
        assert abs(got[i] - want) < 1e-6, (t, got[i], want)


def test_fixture_scores(spark, small_scorer):
    df = spark.createDataFrame([(p, e) for p, e in PHRASES], "text string, expected double")
    for r in df.select("expected", F.round(small_scorer.score("text").cast("double"), 4).alias("s")).collect():
        assert r.s == r.expected


def test_jvm_tokens_match_python(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("text")
    built = spark.createDataFrame([(t,) for t in ODD_TEXTS + [p for p, _ in PHRASES]], "text string")
    rows = docs.unionByName(built).select("text", tokens("text").alias("t"), lower_tokens("text").alias("l")).collect()
    for r in rows:
        expected = rules.tokenize(r.text) if r.text else []
        assert r.t == expected
        assert r.l == [x.lower() for x in expected]


def test_score_or_default_never_null(spark, small_scorer):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    out = df.select(small_scorer.score_or_default("text").alias("s")).collect()
    assert len(out) == len(ODD_TEXTS)
    assert all(r.s is not None and -1 <= r.s <= 1 for r in out)


def test_lexicon_size_is_checked(spark):
    lex = spark.createDataFrame([("good", 1.0), ("bad", -1.0)], "token string, valence double")
    mods = spark.createDataFrame([("very", "booster")], "token string, kind string")
    with pytest.raises(LexiconTooLarge):
        Scorer(spark, lex, mods, max_entries=1)


def test_lexicon_normalization(spark):
    # made-up rows with case, spacing and repeats
    rows = [("Good", 2.0), (" good ", 3.0), ("good", 3.0), ("", 1.0), ("meh", None), ("two words", 1.5)]
    lex = {r.token: r.valence for r in load_lexicon(spark.createDataFrame(rows, "token string, valence double")).collect()}
    assert lex == {"good": pytest.approx(8.0 / 3), "two words": 1.5}
    mods = spark.createDataFrame(
        [("Very", "Booster"), ("very", "negator"), (" kinda", "dampener "), ("x", "other"), ("", "booster")],
        "token string, kind string",
    )
    assert {r.token: r.kind for r in normalize_modifiers(mods).collect()} == {"very": "negator", "kinda": "dampener"}


def test_join_scorer_matches_broadcast_scorer(spark, sf001):
    from textpulse.operators.joinscore import score_by_join
    from textpulse.plans.context import Tables

    t = Tables(spark, sf001)
    posts = t.parsed().select("partition", "offset", "text")
    built = spark.createDataFrame(
        [(-1, i, x) for i, x in enumerate(ODD_TEXTS + [p for p, _ in PHRASES])], "partition int, offset bigint, text string"
    )
    docs = t.table("documents").select(F.lit(-2).alias("partition"), F.col("doc_id").alias("offset"), "text")
    rows = posts.unionByName(built).unionByName(docs)
    by_join = {(r.partition, r.offset): r.s for r in score_by_join(rows, t.lexicon(), t.modifiers(), name="s").collect()}
    by_udf = {(r.partition, r.offset): r.s for r in rows.select("partition", "offset", t.scorer.score("text").alias("s")).collect()}
    assert by_join.keys() == by_udf.keys()
    diffs = [k for k in by_udf if abs(by_join[k] - by_udf[k]) > 1e-6]
    assert not diffs, [(k, by_join[k], by_udf[k]) for k in diffs[:5]]


def test_bundled_default_lexicon(spark):
    from textpulse.operators.lexicon import read_word_table

    lex = load_lexicon(read_word_table(spark, None, "lexicon"))
    mods = normalize_modifiers(read_word_table(spark, None, "modifiers"))
    scorer = Scorer(spark, lex, mods)
    df = spark.createDataFrame([(p, e) for p, e in PHRASES], "text string, expected double")
    for r in df.select("expected", F.round(scorer.score("text").cast("double"), 4).alias("s")).collect():
        assert r.s == r.expected


def test_long_punctuation_runs_tokenize_in_linear_time(spark):
    import time

    # made-up junk text with very long punctuation runs
    texts = ["a" + "!" * 60000 + "b good", "!" * 60000, "good " + "-" * 60000 + "x", ":" + ")" * 50000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    start = time.time()
    got = [r.t for r in df.select(tokens("text").alias("t")).collect()]
    assert time.time() - start < 30
    assert got == [rules.tokenize(t) for t in texts]


def test_guarded_scorer_survives_failing_rows(spark):
    from dataclasses import replace

    import pytest as _pytest

    # settings chosen so that every text with a sentiment word fails to score
    broken = replace(rules.DEFAULT_SETTINGS, alpha=-1e9)
    lex = spark.createDataFrame(list(LEXICON.items()), "token string, valence double")
    mods = spark.createDataFrame(list(MODIFIERS.items()), "token string, kind string")
    scorer = Scorer(spark, lex, mods, settings=broken)
    df = spark.createDataFrame([("good day",), ("plain day",), (None,)], "text string")
    got = [r.s for r in df.select(scorer.score_or_default("text").alias("s")).collect()]
    assert got == [0.0, 0.0, 0.0]
    with _pytest.raises(Exception):
        df.select(scorer.score("text").alias("s")).collect()
