"""Ranked search against scoring every made-up document for every query."""

import collections
import math
import random
import re

import pytest

from textpulse.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, item_id long, score string, part string"
ITEMS = "item_id long, text string, doc_id long"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, best):
    counts = [(i, collections.Counter(terms(t))) for i, t in docs if i is not None]
    documents, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for doc, c in counts:
            length = 25 + (75 * sum(c.values()) * documents) // max(total, 1)
            score = 0
            for t in terms(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                    score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * length))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def made_up(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcÉñ7") for _ in range(rng.randint(1, 3))) for _ in range(150)] + ["the"] * 60
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for i in range(700)]
    docs += [(900 + i, docs[i % 3][1]) for i in range(40)]  # many equal scores
    docs += [(1000, None), (1001, ""), (1002, "-- !"), (1003, "THE THE the"), (None, "abc"), (1004, " ".join(words * 50))]
    items = {i: " ".join(rng.choices(words, k=rng.choice([1, 8, 30, 120]))) for i in range(25)}
    items |= {50: docs[0][1], 51: "unseenterm", 52: "?", 53: " ".join(sorted(set(words))), 54: "the", 55: "the the"}
    return docs, items


@pytest.mark.parametrize("best,query_chars,block", [(10, 8_000_000, 16_384), (3, 500, 50)])
def test_best_documents(spark, best, query_chars, block):
    docs, items = made_up(best)
    rows = spark.createDataFrame([(i, t, 1, None, "p") for i, t in docs], DOCS).repartition(3)
    queries = spark.createDataFrame([(i, t, 7) for i, t in items.items()] + [(50, items[50], 8), (None, "the", 1), (60, None, 1)], ITEMS)
    got = rank_documents(rows, queries, best, query_chars, block).collect()
    assert sorted(map(tuple, got)) == expected(docs, items, best)


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, None, None)], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    twice = rank_documents(docs.union(docs), items).collect()
    assert [(r.rank, r.doc_id) for r in sorted(twice)] == [(1, 1), (2, 1)]
