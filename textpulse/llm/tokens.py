"""Token ids of many texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np

from textpulse.llm import text
from textpulse.llm.workers import kept_in_worker


def tokenizer_file(folder: str | None = None) -> str:
    """The JSON text of the byte-level BPE tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class Memory:
    """Values of recently used short keys, at most twice ``size``; the longest unused half goes at once."""

    def __init__(self, size: int):
        self.size = size
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def get(self, key: str) -> bytes | None:
        value = self.recent.get(key)
        if value is None:
            value = self.older.get(key)
            if value is not None:
                self.put(key, value)
        return value

    def put(self, key: str, value: bytes) -> None:
        if len(key) > 64:
            return
        if len(self.recent) >= self.size:
            self.older, self.recent = self.recent, {}
        self.recent[key] = value


#: Longer words, in bytes, are encoded with their text and not remembered.
LONGEST_WORD = 256
#: White space of one byte.
_SPACES = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])


def _ids(encoding) -> bytes:
    return np.array(encoding.ids, np.uint32).tobytes()


class TextEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    The split pattern of byte-level BPE never joins characters across the start of white
    space, so the ids of words with their leading space or line feed, one after the
    other, are those of the text. Texts with other runs of white space are encoded
    whole. Words are known by a 64-bit hash. The ids of about ``remembered`` words are kept
    in arrays; a new word takes the place of one with a like hash, and all start anew when
    the arrays are full.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 4_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        bits = max(1, (remembered - 1).bit_length())
        self.shift, self.most_ids = np.uint64(64 - bits), 3 * remembered
        self.hashes = np.zeros(1 << bits, np.uint64)
        # Where the ids of each word begin, and how many they are.
        self.begin, self.size = np.zeros(1 << bits, np.int32), np.zeros(1 << bits, np.int16)
        self.ids, self.used = np.zeros(self.most_ids, np.uint32), 0
        #: For a space and a line feed, whether each token starts with it; tokens spell them as these letters.
        vocabulary = self.tokenizer.get_vocab()
        self.begins = {" ": np.zeros(max(vocabulary.values()) + 1, bool), "\n": np.zeros(max(vocabulary.values()) + 1, bool)}
        for token, number in vocabulary.items():
            self.begins[" "][number] = token[0] == "Ġ"
            self.begins["\n"][number] = token[0] == "Ċ"

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of new words begin in ``ids``, and how many they are: none for words that need their text."""
        begin, size = np.zeros((2, len(start)), np.int32)
        last, length = data[end - 1], end - start
        alone = (length > 1) & (length <= LONGEST_WORD) & ~_SPACES[last]
        for i in np.flatnonzero(alone & (last >= 128)):
            alone[i] = not data[start[i] : end[i]].tobytes().decode()[-1].isspace()
        for space, begins in self.begins.items():
            own = np.flatnonzero(alone & (data[start] == ord(space)))
            for first in range(0, len(own), 1_000):
                # Encoded as one text; a token with the white space begins each word's ids.
                some = own[first : first + 1_000]
                joined = b"".join([data[a:b].tobytes() for a, b in zip(start[some].tolist(), end[some].tolist())])
                (encoding,) = self.tokenizer.encode_batch_fast([joined.decode()], add_special_tokens=False)
                ids = np.array(encoding.ids, np.uint32)
                edges = np.append(np.flatnonzero(begins[ids]), len(ids))
                begin[some], size[some] = self.used + edges[:-1], np.diff(edges)
                if self.used + len(ids) > len(self.ids):
                    self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), np.uint32)])
                self.ids[self.used : self.used + len(ids)] = ids
                self.used += len(ids)
        return begin, size

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """For each text, its ids as little-endian unsigned 32-bit integers."""
        texts = list(texts)
        if not texts:
            return []
        if self.used > self.most_ids:
            self.hashes[:], self.used = 0, 0
        # A line feed before each text makes its first word one of those that start a line.
        lines = [b"\n" + t.encode() for t in texts]
        data = np.frombuffer(b"".join(lines), np.uint8)
        start = np.flatnonzero((data == 32) | (data == 10))
        end = np.append(start[1:], len(data))
        first = np.searchsorted(start, np.cumsum([0, *map(len, lines)]))
        hashes = text.Words(np.where(data == 0, np.uint8(255), data), start, end, start, first).hashes()
        slots = hashes >> self.shift
        begin, size = self.begin[slots], self.size[slots]
        new = np.flatnonzero(self.hashes[slots] != hashes)
        if len(new):
            found, at, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            learned = self._learn(data, start[new[at]], end[new[at]])
            slots = found >> self.shift
            self.hashes[slots], self.begin[slots], self.size[slots] = found, *learned
            begin[new], size[new] = learned[0][back], learned[1][back]
        total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = self.ids[np.repeat(begin - total[:-1], size) + np.arange(total[-1])].tobytes()
        complete = np.minimum.reduceat(size, first[:-1]) > 0
        edges = (4 * total[first]).tolist()
        return [
            ids[a + 4 : b] if known and not t[:1].isspace() else _ids(self.tokenizer.encode(t, add_special_tokens=False))
            for t, known, a, b in zip(texts, complete, edges, edges[1:])
        ]


def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task of a stage for what it remembers."""
    return kept_in_worker(TextEncoder, tokenizer_json)
