"""The corpus operators on small made-up documents, against plain Python."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from textpulse.llm import labelled, language_model, near_duplicates, text, token_files, word_classes, workers
from textpulse.llm.decontamination import find_benchmark_passages, hit_words, remove_contaminated
from textpulse.llm.exact_dedup import find_exact_copies
from textpulse.llm.language_model import exchange_clusters, fit_class_model, score_texts
from textpulse.llm.line_dedup import decide, find_repeated_lines, keep_lines
from textpulse.llm.near_duplicates import find_near_duplicates, keep_one_of_each
from textpulse.llm.packing import pack_documents
from textpulse.llm.quality import fit_quality, score_quality
from textpulse.llm.revisits import canonical_url, resolve_revisits
from textpulse.llm.storage import Workspace
from textpulse.llm.tokens import TextEncoder, tokenizer_file
from textpulse.llm.toxicity import fit_toxicity, remove_toxic, score_toxicity

LOWER = {i: i + 32 for i in range(65, 91)}
# Names that the operators use inside.
SCHEMA = "doc_id long, text string, leader long, part string, score double, _keep string, keep_id long, spans string"


def make_texts():
    """Made-up texts: copies, near copies, shared lines, odd white space, null, empty and long ones."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    line = "This made-up line stands in very many of the documents, word for word."
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(60)]
    for i in range(20):
        copy = texts[i % 4].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[5].upper().replace("É", "é").replace("Ñ", "ñ"), texts[5], texts[5][:64], texts[6][:64] + "x", texts[6][:64] + "y"]
    texts += [f"{line}\n{t}\n  {line.upper()} " for t in texts[10:18]]
    texts += [None, "", "", " \t\n ", "one", "One", "a  b\n\n c\r\n", "\0", " ".join(words * 30)]
    return texts


TEXTS = list(enumerate(make_texts(), 100))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "p", None, "k", 2, "s") for i, t in TEXTS], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def one_row_without_id(spark):
    return spark.createDataFrame([(None, "text", 1, None, None, None, None, None)], SCHEMA)


def lowered(text):
    return (text or "").translate(LOWER)


def test_exact_copies(spark, docs, nothing, one_row_without_id):
    groups = collections.defaultdict(list)
    for i, t in TEXTS:
        groups[lowered(t)].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size) for r in find_exact_copies(docs.union(one_row_without_id)).collect()}
    assert got == {i: (max(groups[lowered(t)]), len(groups[lowered(t)])) for i, t in TEXTS}
    assert find_exact_copies(nothing).count() == 0
    twice = find_exact_copies(docs.where("doc_id = 110").union(docs.where("doc_id = 110"))).collect()
    assert [(r.keep_id, r.group_size) for r in twice] == [(110, 2)] * 2


def test_exact_copies_that_part_late(spark):
    """Made-up texts that share all their bytes up to and around the ends of the splits, cut inside characters too."""
    stem = "aÉ" * 7000
    texts = [stem[:n] + end for n in (20, 42, 43, 724, 725, 726, 11648, 11650, 14000) for end in ("", "x", "X", "É", "é", "")]
    got = find_exact_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)).collect()
    same = collections.defaultdict(list)
    for i, t in enumerate(texts):
        same[lowered(t)].append(i)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {i: (max(same[lowered(t)]), len(same[lowered(t)])) for i, t in enumerate(texts)}


def test_near_duplicates(docs, nothing, one_row_without_id, monkeypatch):
    for width, similarity, block in ((5, 80, near_duplicates.BLOCK_SHINGLES), (3, 90, near_duplicates.BLOCK_SHINGLES), (5, 80, 100)):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        sets = {}
        for i, t in TEXTS:
            w = re.findall(r"[^ \t-\r]+", lowered(t))
            sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
        smallest = {i: i for i in sets}
        for _ in sets:
            for i, a in sets.items():
                for j, b in sets.items():
                    if a and b and 100 * len(a & b) >= similarity * len(a | b):
                        smallest[i] = smallest[j] = min(smallest[i], smallest[j])
            if all(smallest[smallest[i]] == smallest[i] for i in sets):
                break
        got = find_near_duplicates(docs.union(one_row_without_id), width, similarity)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == {i: (len(s), smallest[i]) for i, s in sets.items()}
    kept = keep_one_of_each(docs, got)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(smallest.values())
    assert find_near_duplicates(nothing).count() == 0


def test_repeated_lines(docs, nothing, one_row_without_id):
    holders = collections.defaultdict(set)
    for i, t in TEXTS:
        for part in lowered(t).split("\n"):
            if len(part.strip(" \t\n\v\f\r")) >= 40:
                holders[part.strip(" \t\n\v\f\r")].add(i)

    def stays(i, part):
        own = holders.get(lowered(part).strip(" \t\n\v\f\r"), ())
        return len(own) < 5 or i == max(own)

    lines = find_repeated_lines(docs.union(one_row_without_id))
    kept = keep_lines(docs, lines)
    assert kept.columns == docs.columns
    want = {i: None if t is None else "\n".join(p for p in t.split("\n") if stays(i, p)) for i, t in TEXTS}
    assert {r.doc_id: r.text for r in kept.collect()} == want != dict(TEXTS)
    assert find_repeated_lines(nothing).count() == 0


def test_lines_are_decided_alike_wherever_ranges_end():
    rng = random.Random(3)
    rows = sorted(((bytes([rng.randrange(6)]), i, b"") for i in range(60)), key=lambda r: (r[0], -r[1]))
    size = collections.Counter(r[0] for r in rows)
    want = {r[1] for r in rows if size[r[0]] >= 5 and r[1] != max(x[1] for x in rows if x[0] == r[0])}
    for _ in range(50):
        cuts = sorted(rng.sample(range(61), 4))
        found = [x for a, b in zip([0, *cuts], [*cuts, 60]) for x in decide(rows[a:b], 5)]
        late = [x for x in found if x[4]]
        docs = collections.Counter()
        for x in late:
            docs[x[0]] += x[3]
        dropped = {x[1] for x in found if not x[4]}
        dropped |= {x[1] for x in late if docs[x[0]] >= 5 and x[1] < max(y[1] for y in late if y[0] == x[0])}
        assert dropped == want


def test_benchmark_passages(spark, docs, nothing, one_row_without_id):
    words = re.findall(r"[^\x00-/:-`{-\x7f]+", lowered(TEXTS[3][1]))
    items = [(1, "; ".join(words[:12]).upper().replace("É", "é").replace("Ñ", "ñ")), (2, "one"), (3, None), (4, "..."), (None, "one"), (5, "never in there at all, so no hit")]
    items = spark.createDataFrame(items, "item_id long, text string")
    wanted = {}
    for i, t in TEXTS:
        own = re.findall(r"[^\x00-/:-`{-\x7f]+", lowered(t))
        hit = {k + d for k in range(len(own) - 9) for j in range(3) if own[k : k + 10] == words[j : j + 10] for d in range(10)}
        ones = {k for k, w in enumerate(own) if w == "one"}
        wanted[i] = (len(own), len(hit | ones), [1] * bool(hit) + [2] * bool(ones))
    for size in (8_000_000, 40):
        found = find_benchmark_passages(docs.union(one_row_without_id), items, broadcast_chars=size)
        got = found.select("doc_id", "n_words", hit_words(found.spans), "items").collect()
        assert {r[0]: tuple(r[1:]) for r in got} == wanted
    copies = docs.where("doc_id = 103").union(docs.where("doc_id = 103"))
    assert find_benchmark_passages(copies, items, broadcast_chars=40).count() == 2
    kept = remove_contaminated(docs, found)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, w in wanted.items() if not w[2]}
    assert find_benchmark_passages(nothing, items).count() == 0 and find_benchmark_passages(docs, items.limit(0)).count() == len(TEXTS)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_file(), remembered=50)


def test_word_by_word_ids_are_those_of_the_text(encoder):
    texts = [t or "" for _, t in TEXTS] + ["don't  I'll\t12 3a\r\n b", " x", "\n\nx", "a\x1c b !\x1c! \x85x", "<|endoftext|> x"]
    texts += ["a\0", "a\0\0 b", "\t\tx", "a\u3000 b", "x" * 300 + " y", "a\tb c\n\td"]
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32).tobytes() for t in texts]
    assert encoder.encode(texts) == want


def test_known_words_are_not_encoded_again():
    encoder = TextEncoder(tokenizer_file())
    text = f"short words and {'long' * 30}"
    once = encoder.encode([text])
    encoder.tokenizer = None
    assert encoder.encode([text, text]) == once * 2


def test_packing(docs, nothing, one_row_without_id, encoder):
    ids = {i: encoder.encode([t or ""])[0] + bytes(4) for i, t in TEXTS}
    ids[None] = encoder.encode(["text"])[0] + bytes(4)
    rows = pack_documents(docs.union(one_row_without_id), tokenizer_file(), length=64, open_windows=3).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    assert {i: b"".join(p for _, p in sorted(own)) for i, own in pieces.items()} == ids
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64
    assert 64 * len(sequences) < 1.05 * sum(len(x) for x in ids.values()) / 4 + 64 * 4
    assert pack_documents(nothing, tokenizer_file()).count() == 0


def test_token_files(spark, docs, nothing, encoder, tmp_path):
    for name, table in (("some", docs), ("none", nothing)):
        token_files.write_token_files(table, str(tmp_path / name), tokenizer_file(), end_id=2)
    start, want = 0, {}
    for i, t in TEXTS:
        own = encoder.encode([t or ""])[0] + (2).to_bytes(4, "little")
        want[i] = (start, own)
        start += len(own) // 4
    got = token_files.read_token_files(spark, str(tmp_path / "some")).collect()
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in got} == want
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_damaged_blocks_are_found():
    ids = np.random.default_rng(1).integers(0, 65536, 9_000)
    blocks, checks, counts = token_files.encode_blocks(ids)
    assert (token_files.decode_blocks(blocks, checks, counts, len(ids)) == ids).all()
    blocks[1] = blocks[1][:50] + bytes([blocks[1][50] ^ 1]) + blocks[1][51:]
    with pytest.raises(ValueError):
        token_files.decode_blocks(blocks, checks, counts, len(ids))


def test_blocks_are_smaller_than_id_frequencies_allow():
    """Ids of made-up, very uneven frequencies, of which every other one follows from the one before."""
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.zipf(1.3, 60_000), 50_000)
    ids[1::2] = ids[::2] * 7919 % 50_000
    for some in (ids, ids[:1], np.zeros(5_000, np.int64), ids[:4_097]):
        blocks, checks, counts = token_files.encode_blocks(some)
        assert (token_files.decode_blocks(blocks, checks, counts, len(some)) == some).all()
    blocks, _, counts = token_files.encode_blocks(ids)
    share = counts[counts > 0] / len(ids)
    assert 8 * sum(map(len, blocks)) < -0.9 * len(ids) * (share * np.log2(share)).sum()


def test_blocks_end_with_the_fewest_bytes():
    blocks, checks, counts = token_files.encode_blocks(np.array([7]))
    assert len(blocks[0]) == 2 and token_files.decode_blocks(blocks, checks, counts, 1) == [7]


def test_class_model(docs, nothing):
    model, counts = fit_class_model(docs.where("doc_id % 3 > 0"), classes=6)
    words = {i: [*re.findall(r"[^ \t-\r]+", lowered(t)), "\n"] for i, t in TEXTS}
    known = collections.Counter(w for i, own in words.items() if i % 3 for w in own)
    total = sum(known.values())
    rows = score_texts(docs, model, counts).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(known[w] > 0 for w in own))
        base = sum(np.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in own)
        assert r.unigram_score == pytest.approx(base) and r.score < 0
    empty, counts = fit_class_model(nothing)
    assert all(np.isfinite(r.score) for r in score_texts(docs, empty, counts).collect())


def test_rare_words_take_classes_from_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WORD_UNITS", 20)
    rng = random.Random(11)
    # Two made-up languages whose rare words all end alike.
    languages = [([f"{c}{i}" for i in range(10)], [f"{c}rare{i}zz" for i in range(150)]) for c in "ab"]
    texts = [" ".join(x for w in rare for x in (*rng.choices(common, k=2), w)) for common, rare in languages for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate([*texts, "a1 arare1zz brare1zz new newer b1 arare2zz"])), "doc_id long, text string")
    scores = []
    for broadcast_words in (1_000, 20):
        model, known = fit_class_model(docs.where("doc_id < 6"), 5, broadcast_words)
        of = {r.word: r["class"] for r in known.collect()}
        # Rounds end while up to a hundredth of the tokens would still move.
        (a, in_a), (b, in_b) = (collections.Counter(of[word_hash(w)] for w in rare).most_common(1)[0] for _, rare in languages)
        assert len(of) == 320 and a != b and min(in_a, in_b) >= 0.95 * 150
        scores.append([r.score for r in score_texts(docs, model, known).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1])


def word_hash(word):
    data = np.frombuffer(word.encode(), np.uint8)
    return text.words(data, np.array([0, len(data)]), text.NONSPACE).hashes().view(np.int64)[0]


def test_only_words_whose_turn_it_is_are_compared(monkeypatch):
    # Each word occurs once between two ends of texts, and is in class 1 of 3.
    words, slots = np.repeat(np.arange(10, dtype=np.uint64), 3), np.tile([0, 3, 8], 10)
    compared = []
    monkeypatch.setattr(word_classes, "best_classes", lambda context, of, between: compared.append(len(of)) or of)
    assert list(word_classes._moves(iter([word_classes._packed(words, slots, np.ones(30), 0)]), np.ones((3, 3)), 0))
    assert compared == [5]


def test_exchange_finds_two_languages():
    bigrams = np.zeros((21, 21))
    bigrams[1:11, 1:11], bigrams[11:, 11:] = 5, 5
    bigrams[0, 1:], bigrams[1:, 0] = 1, 1
    found = exchange_clusters(bigrams, 3)
    assert len(set(found[1:11])) == len(set(found[11:])) == 1 and found[1] != found[11]


def test_classifiers_on_held_out_documents(spark, nothing):
    rng = random.Random(5)
    # Made-up insults and made-up junk.
    rows, labels = [], []
    for i in range(600):
        own = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(8, 60))]
        bad, junk = i % 5 == 0, i % 7 == 0
        if bad:
            own.insert(rng.randrange(len(own)), rng.choice(["zwubber", "quaggle"]))
        rows.append((i, " ".join(f"{w}***" for w in own) if junk else " ".join(own)))
        labels.append((i, int(bad), int(not junk)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    for column, fit, score in ((1, fit_toxicity, score_toxicity), (2, fit_quality, score_quality)):
        known = spark.createDataFrame([(x[0], x[column]) for x in labels if x[0] % 3] + [(None, 1), (5, None)], "doc_id long, label int")
        got = {r.doc_id: r.score for r in score(docs, fit(docs, known)).collect()}
        right = [(got[x[0]] >= 0.7) == bool(x[column]) for x in labels if x[0] % 3 == 0]
        assert sum(right) >= 0.95 * len(right) and len(got) == 602 and all(0 <= s <= 1 for s in got.values())
        assert score(nothing, fit(docs, known.limit(0))).count() == 0


def test_bitmaps_part_no_similar_sets():
    rng = np.random.default_rng(3)
    for similarity in (80, 90):
        sets = []
        for size in (1, 2, 5, 20, 90, 170, 171, 400, 30_000):
            base = rng.integers(1, 1 << 63, size).astype(np.uint64)
            for share in (0, 0.02, 0.05, 0.1, 0.2, 0.5):
                kept = base[rng.random(size) >= share]
                sets.append(np.unique(np.concatenate([kept, rng.integers(1, 1 << 63, int(size * share * rng.random())).astype(np.uint64)])))
        sets = [s for s in sets if len(s)]
        ids = list(range(len(sets)))
        links = near_duplicates.possible_links(ids, [len(s) for s in sets], [near_duplicates.parity_bitmap(s) for s in sets], similarity)
        root = {i: i for i in ids}
        for a, b in links:
            old, new = root[a], root[b]
            root = {i: new if r == old else r for i, r in root.items()}
        for i in ids:
            for j in ids[:i]:
                common = len(np.intersect1d(sets[i], sets[j]))
                if 100 * common >= similarity * (len(sets[i]) + len(sets[j]) - common):
                    assert root[i] == root[j]
        assert len(set(root.values())) >= 9  # the unrelated sets stay apart


def test_labels_of_one_class_remove_nothing(spark):
    docs = spark.createDataFrame([(i, f"made up text {i}") for i in range(20)], "doc_id long, text string")
    for label in (0, 1):
        labels = spark.createDataFrame([(0, label), (1, label)], "doc_id long, label int")
        assert remove_toxic(docs, fit_toxicity(docs, labels)).count() == 20


def test_addresses(spark):
    urls = {"HTTP://www.A.org:80/p/#x": "a.org/p", "a.org/p?next=/a/": "a.org/p?next=/a/", "a.org/p?next=/a": "a.org/p?next=/a", "https://a.org/": "a.org", "a.org?q=/": "a.org?q=/"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.key for r in rows.select("url", canonical_url(F.col("url")).alias("key")).collect()} == urls


def test_revisits(spark):
    rows = [
        ("a1", "http://www.Site.org:80/x/#top", 1, "response", {"etag": "1", "server": "s", "date": "1"}),
        ("a2", "https://site.org/x", 2, "revisit", {"etag": 'W/1', "date": "2", "server": "other"}),
        ("a3", "https://site.org/x", 3, "revisit", {"etag": "2"}),
        ("a4", "https://site.org/x", 4, "response", {"etag": "2"}),
        ("a5", "https://site.org/x", 4, "revisit", {"etag": "2"}),
        ("b1", "https://site.org/y", 5, "revisit", None),
        ("c1", None, 6, "response", {}),
        ("c2", None, 7, "revisit", {}),
        ("d1", "https://site.org/x", None, "revisit", {}),
    ]
    captures = spark.createDataFrame(rows, "record_id string, url string, at long, kind string, headers map<string,string>")
    got = {r.record_id: r for r in resolve_revisits(captures.selectExpr("*", "timestamp_seconds(at) captured_at")).collect()}
    assert {k: (r.status, r.content_id) for k, r in got.items()} == {
        "a1": ("full", "a1"), "a2": ("resolved", "a1"), "a3": ("mismatch", None), "a4": ("full", "a4"), "a5": ("resolved", "a4"),
        "b1": ("missing", None), "c1": ("full", "c1"), "c2": ("missing", None), "d1": ("missing", None),
    }
    assert got["a2"].headers == {"etag": "W/1", "server": "s", "date": "2"}


def test_pipeline_keeps_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns, name


def test_pipeline_on_documents(spark, sf001):
    """All stages over a whole table: clean documents stay, and each token of the rest lies in one sequence."""
    docs, kept = spark.read.parquet(f"{sf001}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = Workspace(spark, "pipeline-test").save(stage(spark, docs, sf001))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {r.doc_id for r in spark.read.parquet(f"{sf001}/labels.parquet").where("toxic = 0").select("doc_id").collect()}
    assert len(kept["toxicity"] & clean) >= 0.99 * len(clean)
    assert kept["line dedup"] == kept["toxicity"] and len(kept["near duplicates"]) >= 0.7 * len(kept["line dedup"])
    pieces = corpus_pipeline.run(spark, sf001).groupBy("doc_id").agg(F.sum(F.length("ids") / 4).alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in pieces} == kept["benchmark decontamination"] and all(r.n == r["all"] for r in pieces)


def test_frequent_shingles_are_counted_over_all_documents(spark):
    """A phrase in 40 of 12,000 documents is frequent wherever these stand."""
    body = F.when(F.col("id") % 300 == 7, "one phrase that recurs").otherwise(F.concat_ws(" ", F.lit("w"), "id", F.col("id") * 7, F.col("id") * 11))
    column = pa.array(["one phrase that recurs", "w 1 7 11"])
    recurring, other = near_duplicates.shingle_sets(column, 4)
    for first in (0, 100_000):
        docs = spark.range(first, first + 12_000).select(F.col("id").alias("doc_id"), body.alias("text"))
        frequent = near_duplicates.frequent_slots(docs, 4)
        assert frequent[near_duplicates._slots(recurring)].all() and not frequent[near_duplicates._slots(other)].any()
        assert frequent.sum() == 1


def test_chains_of_chance_matches_are_not_compared_as_one_group(spark):
    """Only keys with more than two sets, not all compared or connected, need more comparisons; of equal keys, one."""
    chain = [(key, key + side) for key in range(200) for side in (0, 1)]
    groups = [(key, 1_000 + i) for key in (500, 501) for i in range(3)] + [(502, 2_000 + i) for i in range(4)]
    shared = spark.createDataFrame(chain + groups, "key long, set_id long")
    joined = spark.createDataFrame([(2_000 + i, 2_000) for i in range(4)], "node long, component long")
    pairs = {tuple(r) for r in near_duplicates.first_pairs(shared).collect()}
    assert {(i, i + 1) for i in range(200)} <= pairs and len(pairs) <= 200 + 4 + 3
    left = near_duplicates.undecided_keys(shared, joined).collect()
    assert sorted((r.key, r.set_id) for r in left) == [(500, 1_000), (500, 1_001), (500, 1_002)]


def test_shared_keys_across_batches():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 50):
        rows = sorted(zip(rng.integers(0, 40, 120).tolist(), rng.integers(0, 4, 120).tolist()))
        batches = [pa.RecordBatch.from_pylist([{"key": k, "set_id": s} for k, s in rows[i : i + size]]) for i in range(0, 120, size)]
        got = [(r["key"], r["set_id"]) for b in near_duplicates.shared_keys(iter(batches)) for r in b.to_pylist()]
        distinct = sorted(set(rows))
        assert sorted(got) == [r for r in distinct if sum(k == r[0] for k, _ in distinct) > 1]


def test_documents_are_shingled_in_parts(monkeypatch):
    """A worker holds the sets of some documents at a time, not those of a whole batch."""
    column = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(50)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(50)), "text": column})
    (whole,) = near_duplicates._documents(iter([batch]), 5)
    monkeypatch.setattr(near_duplicates, "KEYED_BYTES", 1_000)
    parts = list(near_duplicates._documents(iter([batch]), 5))
    assert max(p.num_rows for p in parts) <= 6 and pa.Table.from_batches(parts).to_pylist() == whole.to_pylist()


def test_workers_drop_what_earlier_stages_kept(monkeypatch):
    class Task:
        def __init__(self, stage):
            self.stageId = lambda: stage

    made = []

    def make(key):
        made.append(key)
        return [key]

    for stage, count in ((1, 1), (1, 1), (2, 2), (2, 2)):
        monkeypatch.setattr(workers.TaskContext, "get", lambda stage=stage: Task(stage))
        assert workers.kept_in_worker(make, "a") == ["a"] and len(made) == count
    monkeypatch.setattr(workers.TaskContext, "get", lambda: Task(3))
    assert workers.of_this_stage() == {}


def test_toxicity_learns_from_all_labelled_documents(spark):
    """One made-up insult stands only in the documents whose ids hash highest, beyond the first 20,000."""
    ids = [r.id for r in spark.range(21_000).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, f"plain words {i % 97} and {i % 89}" + (" quaggle" if k >= 20_500 else " zwubber" if k % 20 == 0 else ""), int(k >= 20_500 or k % 20 == 0)) for k, i in enumerate(ids)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_toxicity(table, table.select("doc_id", "label"))
    plain, one, other = model.score(pa.array(["plain words 3 and 4", "plain words 3 and 4 zwubber", "plain words 3 and 4 quaggle"]))
    assert plain < 0.3 and one > 0.7 and other > 0.7


def test_labels_reach_texts_without_a_shuffle_of_the_texts(spark, monkeypatch):
    docs = spark.range(400).select((F.col("id") % 300).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    docs = docs.union(spark.createDataFrame([(None, "no id"), (6, None)], "doc_id long, text string"))
    labels = spark.range(0, 600, 2).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    want = sorted((r.text or "", int(r.doc_id % 3 == 0)) for r in docs.collect() if r.doc_id is not None and r.doc_id % 2 == 0)
    for bits in (labelled.LABEL_BITS, 64):  # with 64, all ids share their hash with others
        monkeypatch.setattr(labelled, "LABEL_BITS", bits)
        assert sorted(map(tuple, labelled.training_texts(docs, labels, rows=None).collect())) == want
    monkeypatch.undo()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for many labels
    try:
        placed = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id"), F.spark_partition_id().cast("string").alias("text"))
        found = labelled.training_texts(placed, labels, rows=None).select(F.spark_partition_id(), "text").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(found) == 200 and len({*found}) == 4
