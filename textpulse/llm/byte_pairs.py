"""Byte-pair encoding and decoding of whole texts with a tokenizer file whose words carry an end mark.

A word is encoded from left to right by the longest token that fits. Two neighbouring
tokens fit if merging their joined letters gives exactly these two; an encoding in which
all neighbours fit is the only one, and it is the one that merging pair by pair gives.
Where no token fits, the encoder steps back to a shorter one and never tries a dead place
twice, so its work grows with the word's length only.

Decoding looks up each token's bytes by its position in one buffer.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.text import slices
from textpulse.llm.tokens import Memory
from textpulse.llm.workers import kept_in_worker
from textpulse.sources.tables import read_table

#: Shift of the last letter of a word, so that a letter with the end mark is a letter of its own.
_END = 0x10000


def word_tokenizer_file(folder: str | None = None) -> str:
    """The JSON text of the tokenizer with word ends in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


#: A common split pattern, and what it comes to in lower-cased text of printable ASCII and Latin letters.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_QUICK = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_WORD = re.compile(r"[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: Letters that byte-level tokenizers write for the bytes beyond ASCII: those bytes themselves where they print, else from U+0100 on.
_BYTE_LETTERS = {byte: 0x100 + 33 + place for place, byte in enumerate([*range(127, 161), 173])}


class PairEncoder:
    """Token ids of texts, as the tokenizer file describes them.

    The file must hold a byte-pair model with an end-of-word mark, all 256 bytes with and
    without it, and only added tokens that match literally. The ids of about ``remembered``
    words, and of as many runs between spaces, are kept.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 300_000):
        import ahocorasick
        from tokenizers import Tokenizer

        described = json.loads(tokenizer_json)
        model, added = described["model"], described["added_tokens"]
        self.mark = model["end_of_word_suffix"]
        if not self.mark or any(a["normalized"] or a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
            raise ValueError("the tokenizer needs an end-of-word mark and plain added tokens")
        whole = Tokenizer.from_str(tokenizer_json)
        self.normalizer, self.splitter = whole.normalizer, whole.pre_tokenizer
        steps = [step["type"] for step in (described["normalizer"] or {}).get("normalizers", ())]
        self.quick = json.dumps(_SPLIT) in tokenizer_json and steps == ["NFC", "Replace", "Lowercase"]
        self.added = {a["content"]: a["id"] for a in added}
        self.added_pattern = re.compile("(" + "|".join(re.escape(a) for a in sorted(self.added, key=len, reverse=True)) + ")") if added else None

        vocabulary = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        #: (left token, right token) -> place in the order of merges; token -> its two parts.
        self.rank, self.parts = {}, {}
        for place, (left, right) in enumerate(pairs):
            made = vocabulary[left + right]
            self.rank[vocabulary[left], vocabulary[right]] = place
            self.parts.setdefault(made, (vocabulary[left], vocabulary[right]))
        self.matcher = ahocorasick.Automaton()
        letters = 0
        for token, number in vocabulary.items():
            spelled = self._letters(token)
            if len(spelled) == 1 or number in self.parts:
                letters += len(spelled) == 1
                self.matcher.add_word(spelled, (number, len(spelled) - 1))
        if letters < 512:
            raise ValueError("the tokenizer lacks some bytes")
        self.matcher.make_automaton()
        self.left_edges: dict[int, list] = {}
        self.right_edges: dict[int, list] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.words, self.runs = Memory(remembered), Memory(remembered)

    def _letters(self, token: str) -> str:
        if token.endswith(self.mark) and len(token) > len(self.mark):
            token = token[: -len(self.mark)]
            return token[:-1] + chr(ord(token[-1]) + _END)
        return token

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge of ``token`` while it is merged, each with the merge that ends it."""
        edges = (self.left_edges, self.right_edges)[side]
        if token not in edges:
            steps, until, part = [], math.inf, token
            while True:
                steps.append((part, until))
                if part not in self.parts:
                    break
                until = self.rank[self.parts[part]]
                part = self.parts[part][side]
            edges[token] = steps[::-1]
        return edges[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the letters of two tokens gives just these tokens: no merge joins their edges before."""
        known = self.fits.get((left, right))
        if known is None:
            a, b = self._edge(left, 1), self._edge(right, 0)
            i = j = 0
            known = True
            while True:
                (x, x_until), (y, y_until) = a[i], b[j]
                joined = self.rank.get((x, y), math.inf)
                # Equal pairs merge from left to right, so the left edge goes first.
                if joined < x_until and joined <= y_until and joined != math.inf:
                    known = False
                    break
                if x_until == y_until == math.inf:
                    break
                if x_until <= y_until:
                    i += 1
                else:
                    j += 1
            if len(self.fits) >= 1_000_000:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, given as byte letters without the end mark."""
        word = word[:-1] + chr(ord(word[-1]) + _END)
        starts: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, match in self.matcher.iter(word):
            starts[end - match[1]].append(match)  # the longest comes last
        fits, size = self.fits, len(word)
        dead = set()
        ids, back = [], []
        at, last, options = 0, None, starts[0]
        while at < size:
            while options:
                token, span = options.pop()
                if at + span + 1 in dead:
                    continue
                fit = last is None or fits.get((last, token))
                if fit or (fit is None and self.compatible(last, token)):
                    ids.append(token)
                    back.append(at)
                    at += span + 1
                    last = token
                    break
            else:
                dead.add(at)
                at = back.pop()
                ids.pop()
                last = ids[-1] if ids else None
            options = starts[at] if at < size else ()
        return array("I", ids).tobytes()

    def _encode_run(self, run: str) -> bytes:
        """Ids of a text without spaces and line feeds."""
        ids = self.runs.get(run)
        if ids is None:
            if self.quick and _QUICK.fullmatch(run):
                words = _WORD.findall(run.lower())
                ids = b"".join([self.words.get(word) or self._new_word(word) for word in words])
            else:
                words = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(run))
                ids = b"".join([self.encode_word(word) for word, _ in words])
            self.runs.put(run, ids)
        return ids

    def _new_word(self, word: str) -> bytes:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = self.encode_word(letters)
        self.words.put(word, ids)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers.

        Words end at spaces and line feeds, and these give no ids, so the runs between them are encoded one by one.
        """
        if self.added_pattern and self.added_pattern.search(text):
            parts = self.added_pattern.split(text)
            return b"".join(self.added[p].to_bytes(4, "little") if p in self.added else self._encode_runs(p) for p in parts)
        return self._encode_runs(text)

    def _encode_runs(self, text: str) -> bytes:
        runs = text.replace("\n", " ").split(" ")
        found = [*map(self.runs.recent.get, runs)]
        if None in found:
            found = [self._encode_run(run) if ids is None else ids for run, ids in zip(runs, found)]
        return b"".join(found)


class OffsetDecoder:
    """Texts of token ids: all tokens' bytes in one buffer, and where each begins."""

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        if described["decoder"] is not None:
            raise ValueError("only tokenizers that join their tokens with spaces are decoded")
        tokens = {number: token for token, number in described["model"]["vocab"].items()}
        tokens |= {a["id"]: a["content"] for a in described["added_tokens"]}
        spelled = [(tokens[i] + " ").encode() if i in tokens else b"" for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` with a space between them; ids without a token give nothing."""
        ids = ids[ids < len(self.offsets) - 1]
        start, size = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        first = np.cumsum(size) - size
        places = np.repeat(start - first, size) + np.arange(int(size.sum()))
        return self.bytes[places][:-1].tobytes().decode()


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every row of ``docs``.

    Texts are encoded whole. Null and empty texts have no ids. Repeated rows, and rows without
    a ``doc_id``, are encoded like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(PairEncoder, shared.value)
        for batch in slices(batches, "text"):
            ids = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = kept_in_worker(OffsetDecoder, shared.value)
        for batch in slices(batches, "ids"):
            texts = [decoder.decode(np.frombuffer(i or b"", np.uint32).astype(np.int64)) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text they decode to."""
    tokenizer = word_tokenizer_file()
    decoded = decode_texts(encode_texts(read_table(spark, sf_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
