"""Approximate and sampling jobs stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from textpulse.functions.report import label_sentiment
from textpulse.operators.delivery import first_message_per_id
from textpulse.plans import analytics, labels, tokens
from textpulse.plans.context import Tables


def test_sample_sizes_per_label(spark, sf001):
    t = Tables(spark, sf001)
    population = t.scorer.add_score(first_message_per_id(t.parsed()), "text", "sentiment_score")
    sizes = {r.label: r["count"] for r in population.groupBy(label_sentiment("sentiment_score").alias("label")).count().collect()}
    sample = labels.sample_posts_for_labeling(spark, sf001).collect()
    assert len({r.id for r in sample}) == len(sample)
    got = {}
    for r in sample:
        got[r.label] = got.get(r.label, 0) + 1
    for lab, n in sizes.items():
        assert abs(got.get(lab, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_distinct_users_within_bound(spark, sf001):
    approx = {r.hour: r.users for r in analytics.distinct_users_per_hour_approx(spark, sf001).collect()}
    parsed = Tables(spark, sf001).parsed().where(F.col("user").isNotNull())
    exact = {r.hour: r.n for r in parsed.groupBy(F.date_trunc("hour", "broker_ts").alias("hour")).agg(F.count_distinct("user").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for h, n in exact.items():
        assert abs(approx[h] - n) <= (1 if n < 20 else 0.05 * n)


def test_top_tokens_are_the_most_frequent(spark, sf001):
    top = {r.token: r.occurrences for r in tokens.top_tokens_approx(spark, sf001).collect()}
    freq = sorted(((r.occurrences, r.token) for r in tokens.token_frequency(spark, sf001).collect()), reverse=True)
    assert len(top) == min(100, len(freq))
    c100 = freq[min(100, len(freq)) - 1][0]
    assert all(top[tok] == occ for occ, tok in freq if tok in top)
    assert all(tok in top for occ, tok in freq if occ > c100)


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    exact_rank = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(ranks) - 0.01 * n <= exact_rank <= max(ranks) + 0.01 * n


def test_score_quantiles_within_rank_bound(spark, sf001):
    from textpulse.functions.report import score4

    rows = Tables(spark, sf001).scored().select("platform", score4("sentiment_score").alias("s")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.platform, []).append(r.s)
    for r in analytics.score_quantiles_by_platform(spark, sf001).collect():
        vals = groups[r.platform]
        assert r.posts == len(vals)
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _within_rank(vals, q, got), (r.platform, q)


def test_latency_percentiles_within_rank_bound(spark, sf001):
    from textpulse.plans import delivery

    lat = delivery.end_to_end_latency(spark, sf001).collect()
    days = {}
    for r in lat:
        days.setdefault(r.in_at.date(), []).append(r.latency_ms)
    for r in delivery.latency_percentiles(spark, sf001).collect():
        vals = days[r.day]
        assert r.posts == len(vals)
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _within_rank(vals, q, got), (r.day, q)
