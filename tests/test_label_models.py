"""Label estimation, model comparison and word lift against plain Python, on made-up votes and posts."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from textpulse.functions.report import LABELS
from textpulse.operators.annotators import estimate_labels
from textpulse.operators.evaluation import calibrate, distinctive_words, precision_and_recall
from textpulse.operators.labels import latest_post_rows, votes
from textpulse.operators.learning import naive_bayes_balance, predict_naive_bayes, train_naive_bayes
from textpulse.plans.labels import label_queue_priority

from .compare import assert_same_rows


def plain_estimate(votes, rounds):
    """The same estimation over dictionaries, with products instead of sums of logarithms."""
    posts = defaultdict(list)
    for post, annotator, label in votes:
        posts[post].append((annotator, label))
    p = {post: {c: sum(x == c for _, x in own) / len(own) for c in LABELS} for post, own in posts.items()}
    for _ in range(rounds):
        prior = {c: sum(p[post][c] for post in posts) / len(posts) for c in LABELS}
        agreed, given = defaultdict(float), Counter()
        for post, annotator, label in votes:
            agreed[annotator] += p[post][label]
            given[annotator] += 1
        w = {a: (4 + agreed[a]) / (5 + n) for a, n in given.items()}
        for post, own in posts.items():
            raw = {c: prior[c] * math.prod(w[a] if x == c else (1 - w[a]) / 2 for a, x in own) for c in LABELS}
            p[post] = {c: raw[c] / sum(raw.values()) for c in LABELS}
    out = []
    for post, own in posts.items():
        best = max(p[post].values())
        label = next(c for c in ("neutral", "positive", "negative") if p[post][c] >= best - 1e-12)
        out.append((post, len(own), label, best))
    return out


@pytest.mark.parametrize("labels", [LABELS, ("positive", "negative")])
def test_estimated_labels(spark, labels):
    rng = random.Random(4)
    votes = []
    for post in range(120):
        truth = rng.choice(labels)
        for annotator in rng.sample(range(9), rng.choice([1, 2, 3, 9])):
            # Annotator 0 votes at random, and annotator 1 on most posts.
            votes.append((f"p{post}", annotator, truth if annotator and rng.random() < 0.8 else rng.choice(labels)))
    votes += [("tie", 20, "positive"), ("tie", 21, "negative")]
    rows = spark.createDataFrame(votes, "post_id string, annotator_id bigint, label string").repartition(5)
    for rounds in (0, 1, 6):
        assert_same_rows([tuple(r) for r in estimate_labels(rows, rounds).collect()], plain_estimate(votes, rounds), places=9)
    assert estimate_labels(rows.limit(0), 2).count() == 0


def test_precision_and_recall(spark):
    rows = [("a", "positive", "positive"), ("a", "positive", "neutral"), ("a", "neutral", "neutral"), ("b", "neutral", "positive")]
    got = precision_and_recall(spark.createDataFrame(rows, "model string, human string, predicted string"), ["a", "b"]).collect()
    assert_same_rows([tuple(r) for r in got], [
        ("a", "positive", 2, 1, 1, 1.0, 0.5), ("a", "negative", 0, 0, 0, None, None), ("a", "neutral", 1, 2, 1, 0.5, 1.0),
        ("b", "positive", 0, 1, 0, 0.0, None), ("b", "negative", 0, 0, 0, None, None), ("b", "neutral", 1, 0, 0, None, 0.0),
    ])


def test_a_model_without_training_posts_says_neutral(spark):
    posts = spark.createDataFrame([("a", "good", "positive")], "id string, text string, human string")
    model, priors = train_naive_bayes(posts.limit(0))
    assert [(r.id, r.predicted) for r in predict_naive_bayes(posts, model, priors).collect()] == [("a", "neutral")]


def test_naive_bayes_balance(spark):
    made_up = [("a", "good day", "positive"), ("b", "bad day", "negative"), ("c", "good good", "positive")]
    training = spark.createDataFrame(made_up, "id string, text string, human string")
    posts = spark.createDataFrame([("x", "good"), ("y", "bad bad"), ("z", None), ("u", "never seen")], "id string, text string")
    got = {r.id: r.bayes_score for r in naive_bayes_balance(posts, *train_naive_bayes(training)).collect()}
    # Tokens: positive has good 3, day 1; negative has bad 1, day 1; three distinct ones.
    likely = {"x": (2 / 3 * 4 / 7, 1 / 3 / 5), "y": (2 / 3 / 49, 1 / 3 * 4 / 25), "z": (2 / 3, 1 / 3), "u": (2 / 3, 1 / 3)}
    assert got == pytest.approx({i: (p - n) / (p + n) for i, (p, n) in likely.items()})
    nothing = train_naive_bayes(training.limit(0))
    assert {r.bayes_score for r in naive_bayes_balance(posts, *nothing).collect()} == {0.0}
    only_negative = train_naive_bayes(training.where("human = 'negative'"))
    assert {r.bayes_score for r in naive_bayes_balance(posts, *only_negative).collect()} == {-1.0}


def test_label_queue(spark, odd):
    queue = label_queue_priority(spark, odd).collect()
    posts, labels = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("post_records", "post_labels"))
    voted = {r.post_id for r in votes(labels).collect()}
    assert {r.id: r.text for r in queue} == {r.id: r.text for r in latest_post_rows(posts).collect() if r.id not in voted}
    assert sorted(r.rank for r in queue) == list(range(1, len(queue) + 1))
    ordered = sorted(queue, key=lambda r: r.rank)
    assert ordered == sorted(queue, key=lambda r: (-r.disagreement, r.id.encode()))
    assert all(r.disagreement == abs(r.scorer_score - r.bayes_score) <= 2 for r in queue) and ordered[0].disagreement > 0


def closest_rising(points):
    """Least squares that never falls, straight from its definition: the least, over ends, of the largest mean over starts."""
    def mean(part):
        return sum(n * y for _, n, y in part) / sum(n for _, n, _ in part)

    return [min(max(mean(points[a : b + 1]) for a in range(i + 1)) for b in range(i, len(points))) for i in range(len(points))]


def test_calibrated_scores(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(-12, 13) / 12, rng.choice(["positive", "negative", "neutral"])) for _ in range(300)]
    rows += [(1.0, "positive")] * 20 + [(0.0, "neutral"), (-0.0, "positive")]
    posts = spark.createDataFrame(rows, "sentiment_score float, human string")
    got = sorted(calibrate(posts).collect())
    assert [r.posts for r in got] == [n for _, n in sorted(Counter(round(s, 4) for s, _ in rows).items())]
    assert [r.probability for r in got] == pytest.approx(closest_rising([r[:3] for r in got]))
    assert calibrate(posts.limit(0)).collect() == []


def test_distinctive_words(spark):
    h = [datetime(2026, 5, 1, k) for k in range(4)]
    posts = [(h[0], "bad bad Day"), (h[0], "day"), (h[1], "bad"), (h[2], "Bad news"), (h[2], "old news"), (h[3], None), (h[0], None)]
    negative = spark.createDataFrame(posts, "window_start timestamp, text string")
    spikes = spark.createDataFrame([(h[0],), (h[1],)], "window_start timestamp")
    got = [tuple(r) for r in distinctive_words(negative, spikes).collect()]
    assert_same_rows(got, [(h[0], "bad", 1, 1 / 3, 1 / 3, 1.0), (h[0], "day", 2, 2 / 3, 0.0, None), (h[1], "bad", 1, 1.0, 1 / 3, 3.0)])
    everywhere = spark.createDataFrame([(x,) for x in h], "window_start timestamp")
    assert {r.usual_share for r in distinctive_words(negative, everywhere).collect()} == {None}
