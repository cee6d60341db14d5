"""Byte-pair encoding and decoding against the tokenizers library, on made-up texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from textpulse.llm.byte_pairs import OffsetDecoder, PairEncoder, decode_texts, encode_texts, word_tokenizer_file

PIECES = ["a", "b", "s", "'", "e", "th", "in", "the", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "\t", "\xa0", "\x1c", "́"]
PIECES += ["İ", "Σ", "É", "ß", "ÿ", "×", "中文", "1", "２", "😀", "!", "'ll", "\0", "ﬁ", "가", "aa", "aaaa", "ab", "X" * 70]


def made_up_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 15))) for _ in range(3_000)]
    return [*texts, "", " \n ", "a" * 20_000, "abinthe" * 3_000, "in the end " * 2_000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(word_tokenizer_file())


def test_ids_and_texts_are_those_of_the_library(library):
    encoder, decoder = PairEncoder(word_tokenizer_file(), remembered=50), OffsetDecoder(word_tokenizer_file())
    for text in made_up_texts():
        want = library.encode(text, add_special_tokens=False).ids
        got = np.frombuffer(encoder.encode(text), np.uint32)
        assert got.tolist() == want, text[:80]
        assert decoder.decode(got.astype(np.int64)) == library.decode(want, skip_special_tokens=False), text[:80]


def test_every_token_is_its_own_encoding(library):
    encoder = PairEncoder(word_tokenizer_file())
    for token, number in library.get_vocab(with_added_tokens=False).items():
        if token.endswith("</w>") and token != "</w>":
            assert np.frombuffer(encoder.encode_word(token[:-4]), np.uint32).tolist() == [number]


def test_tables(spark, library):
    rows = [(1, "The End", "x"), (1, "The End", "x"), (2, None, None), (3, "", None), (None, "thin", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_texts(docs, word_tokenizer_file())
    got = [(r.doc_id, np.frombuffer(r.ids, np.uint32).tolist(), r.text) for r in decode_texts(encoded, word_tokenizer_file()).collect()]
    ids = {text: library.encode(text or "", add_special_tokens=False).ids for _, text, _ in rows}
    assert sorted(got, key=str) == sorted([(i, ids[t], library.decode(ids[t], skip_special_tokens=False)) for i, t, _ in rows], key=str)
    assert decode_texts(encode_texts(docs.limit(0), word_tokenizer_file()), word_tokenizer_file()).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        PairEncoder(word_tokenizer_file().replace('"end_of_word_suffix":"</w>"', '"end_of_word_suffix":null'))
