"""Spelling variants against comparing all made-up words with each other."""

import collections
import random
import re

import pytest

from textpulse.llm.spelling import count_words, group_variants, near_words, one_edit_away, shared_starts


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed, count, letters, longest):
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.randint(2, longest))): rng.choice([5, 6, 30, 31, 200, 5_000]) for _ in range(count)}


def neighbours(words):
    return {w: [o for o in words if o != w and one_edit(w, o)] for w in words}


def expected(words, factor=5):
    near, out = neighbours(words), {}
    for w, others in near.items():
        form = min(others, key=lambda o: (-words[o], o), default=None)
        out[w] = form if form is not None and words[form] >= factor * words[w] else None
    rows = []
    for w in words:
        root = w
        while out[root] is not None:
            root = out[root]
        rows.append((w, words[w], len(near[w]), out[w], words[out[w]] if out[w] is not None else None, root))
    return sorted(rows)


def test_scan_of_a_sorted_list():
    rng = random.Random(2)
    for _ in range(2_000):
        words = sorted({"".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(rng.randint(1, 40))})
        query, begin = "".join(rng.choices("abc", k=rng.randint(0, 7))), rng.randint(0, 3)
        got = list(one_edit_away(query, words, shared_starts(words), begin))
        assert got == [i for i, w in enumerate(words) if i >= begin and (w == query or one_edit(w, query))]


@pytest.mark.parametrize("group_words,counters", [(2_000, 1 << 20), (3, 50)])
def test_near_words(spark, group_words, counters):
    words = made_up_words(group_words, 900, "abÿ", 9) | {"x" * 4_000: 5, "x" * 3_999: 6, "x" * 2_000 + "y" + "x" * 1_999: 7}
    got = near_words(spark.createDataFrame(list(words.items()), "word string, n long"), group_words, counters).collect()
    near = neighbours(words)
    best = {w: min(others, key=lambda o: (-words[o], o)) for w, others in near.items() if others}
    assert {r.word: (r.n_near, r.nearest, r.nearest_n) for r in got} == {w: (len(near[w]), b, words[b]) for w, b in best.items()}


def test_variants(spark):
    words = made_up_words(1, 700, "abcé", 7)
    rows = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string")
    assert sorted(map(tuple, group_variants(rows).collect())) == expected(words)
    assert group_variants(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        group_variants(rows, factor=1)


def test_word_counts(spark):
    texts = ["Straße straße STRAßE", "Éclair éclair ÉCLAIR eclairs", None, "", "abc def", "x1abcdef2 abcdef-abcdef", "a" * 50_000, "a" * 50_000]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts + texts], "text string, n long, word string").repartition(3)
    runs = [w.translate({i: i + 32 for i in range(65, 91)}) for t in texts * 2 for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    want = {w: n for w, n in collections.Counter(runs).items() if len(w) >= 6 and n >= 4}
    assert dict(map(tuple, count_words(docs, occurrences=4).collect())) == want
