"""Operators checked against brute-force versions on small built rows.

The rows are made up for the tests; one key holds most of them, as a hot
user or a busy partition would.
"""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from textpulse.operators.delivery import offset_gaps
from textpulse.operators.labels import best_threshold, majority, votes
from textpulse.operators.learning import predict_naive_bayes, train_naive_bayes
from textpulse.operators.sequences import number_rows, rolling_mean
from textpulse.operators.summaries import score_histogram, top_per_group
from textpulse.operators.tokens import token_frequency

from .compare import assert_same_rows

T0 = datetime(2026, 5, 1)


def _user_rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if rnd.random() < 0.6 else f"u{rnd.randrange(8)}"
        ts = T0 + timedelta(seconds=rnd.randrange(0, 20000))
        rows.append((rnd.randrange(3), i, user, ts, round(rnd.uniform(-1, 1), 4)))
    return rows


def test_number_rows_is_consecutive(spark):
    df = spark.createDataFrame(_user_rows(), "partition int, offset bigint, user string, broker_ts timestamp, s double")
    got = number_rows(df.repartition(5), [F.col("user"), F.col("broker_ts"), F.col("offset")]).collect()
    expected = sorted(got, key=lambda r: (r.user, r.broker_ts, r.offset))
    assert [r.seq for r in expected] == list(range(len(got)))


def test_rolling_mean_matches_window(spark):
    df = spark.createDataFrame(_user_rows(), "partition int, offset bigint, user string, broker_ts timestamp, s double")
    order = [F.col("broker_ts"), F.col("partition"), F.col("offset")]
    # small blocks, so that many windows reach back across a block edge
    got = rolling_mean(df, "user", order, "s", 10, block=16).select("partition", "offset", "user", "n", "rolling_mean").collect()
    w = Window.partitionBy("user").orderBy(*order).rowsBetween(-9, 0)
    want = df.select("partition", "offset", "user", F.count("s").over(w).cast("int"), F.avg("s").over(w)).collect()
    assert_same_rows(got, want, places=9)


def test_offset_gaps_across_buckets(spark):
    present = [o for o in range(0, 200) if o not in set(range(5, 9)) | {15} | set(range(30, 70)) | {199}]
    rows = [(p, o) for p in (0, 1) for o in present] + [(2, 5)]
    df = spark.createDataFrame(rows, "partition int, offset bigint")
    got = offset_gaps(df, bucket_size=16).collect()
    want = []
    for p in (0, 1):
        offs = sorted(o for q, o in rows if q == p)
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                want.append((p, a + 1, b - 1, b - a - 1))
    assert_same_rows([tuple(r) for r in got], want)


def test_best_threshold_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["positive", "negative", "neutral"]), round(rnd.choice([rnd.uniform(-1, 1), rnd.uniform(-0.1, 0.1), 0.05, 0.3]), 4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "human string, sentiment_score double")
    got = best_threshold(df).first()
    best = None
    for k in range(51):
        t = k / 100
        ok = sum(1 for h, s in rows if (("positive" if s > t else "negative" if s < -t else "neutral") == h))
        if best is None or ok > best[1]:
            best = (t, ok)
    assert (got.threshold, got.posts) == (best[0], len(rows))
    assert math.isclose(got.accuracy, best[1] / len(rows))


def test_majority_with_ties_and_relabels(spark):
    T = datetime(2026, 5, 2)
    rows = [
        ("p1", 1, "Positive", T), ("p1", 2, " positive", T), ("p1", 3, "negative", T),
        ("p2", 1, "positive", T), ("p2", 2, "negative", T),
        ("p3", 1, "negative", T), ("p3", 1, "positive", T + timedelta(hours=1)),
        ("p4", 1, "neutral", T), ("p4", 1, "negative", T), ("p5", 1, "unsure", T), ("p5", 2, None, T),
    ]
    df = spark.createDataFrame(rows, "post_id string, annotator_id bigint, label string, labeled_at timestamp")
    got = {r.post_id: (r.votes, r.majority, r.agreement) for r in majority(votes(df)).collect()}
    assert got == {"p1": (3, "positive", 2 / 3), "p2": (2, None, 0.5), "p3": (1, "positive", 1.0), "p4": (1, "negative", 1.0)}


def test_naive_bayes_matches_hand_computation(spark):
    train = [("good good day", "positive"), ("bad day", "negative"), ("plain day", "neutral"), ("good fun", "positive")]
    df = spark.createDataFrame(train, "text string, human string")
    model, priors = train_naive_bayes(df)
    posts = spark.createDataFrame([("a", "good day"), ("b", None), ("c", "unknown words")], "id string, text string")
    got = {r.id: (r.predicted, r.confidence) for r in predict_naive_bayes(posts, model, priors).collect()}
    counts = defaultdict(Counter)
    for text, c in train:
        counts[c].update(text.split())
    vocab = {w for c in counts.values() for w in c}
    def scores(text):
        out = {}
        for c in ("neutral", "positive", "negative"):
            s = math.log(sum(1 for _, k in train if k == c) / len(train))
            for w in (text or "").split():
                if w in vocab:
                    s += math.log((counts[c][w] + 1) / (sum(counts[c].values()) + len(vocab)))
            out[c] = s
        return out
    for pid, text in (("a", "good day"), ("b", None), ("c", "unknown words")):
        sc = scores(text)
        best = max(sc.values())
        pred = next(c for c in ("neutral", "positive", "negative") if sc[c] == best)
        assert got[pid][0] == pred
        assert math.isclose(got[pid][1], math.exp(best) / sum(math.exp(v) for v in sc.values()))


def test_token_frequency_matches_counter(spark):
    texts = ["Good good, GOOD!", "bad :) good", None, "", "x y zz zz"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.token: (r.occurrences, r.posts) for r in token_frequency(df).collect()}
    from textpulse.functions.rules import tokenize

    occ, posts = Counter(), Counter()
    for t in texts:
        toks = [x.lower() for x in tokenize(t or "")]
        occ.update(toks)
        posts.update(set(toks))
    assert got == {k: (occ[k], posts[k]) for k in occ}


def test_histogram_edges(spark):
    scores = [-1.0, -0.7, -0.6999, 0.0, 0.1, 0.9999, 1.0]
    df = spark.createDataFrame([(s,) for s in scores], "sentiment_score double")
    got = {r.bin: r.posts for r in score_histogram(df).collect()}
    assert len(got) == 20 and sum(got.values()) == len(scores)
    assert got[0] == 1 and got[3] == 2 and got[2] == 0 and got[10] == 1 and got[11] == 1 and got[19] == 2


def test_top_per_group_keeps_order(spark):
    rows = [("d1", i, float(i % 7)) for i in range(50)] + [("d2", 1, 0.5)]
    df = spark.createDataFrame(rows, "day string, offset bigint, v double")
    got = top_per_group(df, "day", [F.desc("v"), F.asc("offset")], 3).collect()
    assert sorted((r.day, r["rank"], r.offset) for r in got) == [("d1", 1, 6), ("d1", 2, 13), ("d1", 3, 20), ("d2", 1, 1)]


def test_sessions_match_brute_force(spark):
    from textpulse.operators.sequences import sessions

    rows = _user_rows(600, seed=11)
    t0 = rows[0][3]
    # made-up gaps of exactly 30 minutes (which split) and of 29 minutes (which do not)
    rows += [(0, 10_000, "edge", t0, 0.1), (0, 10_001, "edge", t0 + timedelta(minutes=30), 0.2),
             (0, 10_002, "edge", t0 + timedelta(minutes=59), 0.3)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, user string, broker_ts timestamp, s double").repartition(4)
    # small blocks, so that many sessions span a block edge
    got = sessions(df, "user", "broker_ts", [F.col("partition"), F.col("offset")], "s", 1800, block=16).collect()
    want, by_user = [], defaultdict(list)
    for p, o, u, ts, v in rows:
        by_user[u].append((ts, p, o, v))
    gap = timedelta(minutes=30)
    for u, items in by_user.items():
        items.sort()
        cur = [items[0]]
        for it in items[1:]:
            if it[0] - cur[-1][0] >= gap:
                want.append((u, cur[0][0], cur[-1][0] + gap, len(cur), sum(x[3] for x in cur) / len(cur)))
                cur = [it]
            else:
                cur.append(it)
        want.append((u, cur[0][0], cur[-1][0] + gap, len(cur), sum(x[3] for x in cur) / len(cur)))
    assert_same_rows([tuple(r) for r in got], want, places=9)
    edge = sorted((r.session_start, r.posts) for r in got if r.user == "edge")
    assert [p for _, p in edge] == [1, 2]


def test_propagation_equals_pairwise_cooccurrence(spark):
    from textpulse.operators.tokens import propagate_valences

    # made-up posts and lexicon
    posts = ["good cake cake", "bad cake", "good good tea", "tea bad", "cake tea good", "xyz", "cake"]
    lex = {"good": 2.0, "bad": -2.0}
    df = spark.createDataFrame([(0, i, t) for i, t in enumerate(posts)], "partition int, offset bigint, text string")
    lexdf = spark.createDataFrame(list(lex.items()), "token string, valence double")
    got = {r.token: (r.valence, r.posts) for r in propagate_valences(df, lexdf, min_posts=1).collect()}
    num, den, support = Counter(), Counter(), Counter()
    for text in posts:
        toks = text.split()
        for u in set(t for t in toks if t not in lex):
            support[u] += 1
            for k in toks:
                if k in lex:
                    num[u] += lex[k]
                    den[u] += 1
    want = {u: (num[u] / den[u], support[u]) for u in support if den[u]}
    assert got.keys() == want.keys()
    for u in want:
        assert math.isclose(got[u][0], want[u][0]) and got[u][1] == want[u][1]


def test_learned_valences_follow_labels(spark):
    from textpulse.operators.learning import token_valences

    rows = [("great day", "positive"), ("great fun", "positive"), ("great", "positive"), ("awful day", "negative"),
            ("awful", "negative"), ("awful fun", "negative"), ("plain day", "neutral")]
    df = spark.createDataFrame(rows, "text string, human string")
    lex = spark.createDataFrame([("great", 3.0)], "token string, valence double")
    got = {r.token: r for r in token_valences(df, lex, min_posts=3).collect()}
    assert set(got) == {"great", "awful", "day"}
    assert got["great"].learned_valence == round(4.0 * 3 / 5, 4) and got["great"].lexicon_valence == 3.0
    assert got["awful"].learned_valence == round(-4.0 * 3 / 5, 4)
    assert got["day"].learned_valence == 0.0 and got["day"].posts == 3
