"""Backlog, producer versions and rising words against plain Python, on made-up messages."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from textpulse.operators.delivery import backlog
from textpulse.operators.tokens import rising_words
from textpulse.plans.delivery import payload_error_counts, sentiment_by_client_version

from .compare import assert_same_rows


def test_backlog_per_minute(spark):
    rng = random.Random(8)
    start = datetime(2026, 5, 1, 23, 40)
    answers = []
    for _ in range(60):
        came = start + timedelta(seconds=rng.randrange(3000))
        answers.append((came, rng.choice([None, came + timedelta(seconds=rng.randrange(-90, 900))])))
    answers.append((start, datetime(2026, 5, 3, 0, 5)))
    got = [tuple(r) for r in backlog(spark.createDataFrame(answers, "in_at timestamp, out_at timestamp")).orderBy("minute").collect()]

    def minute(t):
        return t.replace(second=0)

    gone = [minute(max(came, went)) for came, went in answers if went]
    want, at = [], minute(min(came for came, _ in answers))
    while at <= max(gone):
        waiting = sum(minute(came) <= at for came, _ in answers) - sum(went <= at for went in gone)
        want.append((at, sum(minute(came) == at for came, _ in answers), gone.count(at), waiting))
        at += timedelta(minutes=1)
    assert got == want
    assert backlog(spark.createDataFrame([], "in_at timestamp, out_at timestamp")).count() == 0


def test_producer_versions(spark, tmp_path, odd):
    payloads = [
        b'{"id":"a","text":"x","client_version":"2.1"}', b'{"id":"b","client_version":"2.1 "}', b'{"client_version":"2.1"}',
        b'{"id":1,"client_version":"2.1"}', b'{"id":"c","client_version":2.1}', b'{"id":"d","client_version":null}',
        b'{"id":"e","Client_Version":"2.1"}', b'{"id":"f","client_version":{"a": 1}}', b'{"id":"g","client_version":"2.1"', b"", None,
    ]
    messages = [(None, v, "posts-in", 0, i, datetime(2026, 5, 1), 0) for i, v in enumerate(payloads)]
    spark.createDataFrame(messages, spark.read.parquet(f"{odd}/post_messages.parquet").schema).write.parquet(f"{tmp_path}/post_messages.parquet")
    for name in ("lexicon_entries", "word_modifiers"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    got = [tuple(r)[:6] for r in sentiment_by_client_version(spark, str(tmp_path)).collect()]
    want = [("2.1", 4, 2, 0, 1, 1), ("2.1 ", 1, 1, 0, 0, 0), ('{"a":1}', 1, 1, 0, 0, 0), (None, 5, 2, 3, 0, 0)]
    assert_same_rows(got, want)


def test_producer_versions_add_up(spark, odd):
    rows = sentiment_by_client_version(spark, odd).collect()
    totals = {r.outcome: r.messages for r in payload_error_counts(spark, odd).collect()}
    assert {c: sum(r[c] for r in rows) for c in totals} == totals
    assert sum(r.messages for r in rows) == sum(totals.values()) and all(-1 <= r.mean_score <= 1 for r in rows)


def test_rising_words(spark):
    rng = random.Random(5)
    first = date(2026, 5, 1)
    posts = [(first + timedelta(d), " ".join(rng.choices("Red red blue green gold grey".split(), k=rng.randrange(5)))) for d in (0, 1, 2, 4, 7, 8, 16, 17) for _ in range(9)]
    posts += [(first, None), (first + timedelta(1), None)]
    used, total = defaultdict(Counter), Counter()
    for day, text in posts:
        total[day] += 1
        used[day].update(set((text or "").lower().split()))
    want = []
    for day in total:
        week = [day - timedelta(d) for d in range(1, 8)]
        before = sum(total[d] for d in week if d in total)
        if before:
            rows = [(n / total[day] - sum(used[d][w] for d in week if d in total) / before, w, n) for w, n in used[day].items()]
            rising = sorted((-round(rise, 9), w, n, rise) for rise, w, n in rows if round(rise, 9) > 0)[:3]
            want += [(day, i, w, n, n / total[day], n / total[day] - rise) for i, (_, w, n, rise) in enumerate(rising, 1)]
    assert_same_rows([tuple(r) for r in rising_words(spark.createDataFrame(posts, "day date, text string"), k=3).collect()], want)
