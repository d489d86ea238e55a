"""Token ids of texts, by the ``tokenizers`` library with a cache of words.

Natural text repeats its words, and byte-level BPE never merges across the
space in front of a word. So each distinct word is encoded once per Python
worker and texts are put together from the cached ids. The ids are those that
encoding the whole text gives.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_DIR = "TOKENIZER_DIR"
VOCABULARY = "byte_bpe_50k.json"


def tokenizer_json(path: str | None = None) -> str:
    """The definition of a tokenizer: a file's text, by default the byte-level BPE in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ[TOKENIZER_DIR], VOCABULARY), encoding="utf-8") as f:
        return f.read()


class _Index(dict):
    """Numbers words in the order of their first sight."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = n = len(self)
        return n


def _grown(a: np.ndarray, more: np.ndarray, used: int) -> np.ndarray:
    if used + len(more) > len(a):
        a = np.concatenate([a[:used], np.empty(max(len(more), used, 1024), a.dtype)])
    a[used:used + len(more)] = more
    return a


class Encoder:
    """Encodes texts; special tokens that occur in a text are ordinary text.

    ``max_chars`` bounds the cached words; when it is reached the cache starts
    anew, which changes no result.
    """

    def __init__(self, definition: str, max_chars: int = 8_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        config = json.loads(definition)
        pre = config.get("pre_tokenizer") or {}
        self.by_word = (config.get("normalizer") is None and pre.get("type") == "ByteLevel"
                        and pre.get("use_regex", True) and not pre.get("add_prefix_space"))
        self.max_chars = max_chars
        if self.by_word:
            size = self.tokenizer.get_vocab_size()
            self.opens_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
            self._reset()

    def _reset(self) -> None:
        self.index, self.chars, self.ids_used = _Index(), 0, 0
        self.ids, self.start, self.length = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Encode the words seen for the first time.

        A word is stored without the space before it; the first word of a
        text, which has none, is stored with a space. Length -1 marks a word
        that is empty or starts with white space: how it is cut depends on
        its neighbours, so texts that hold one are encoded as a whole.
        """
        words, known = self.index.new, len(self.index) - len(self.index.new)
        ids, length = [], np.full(len(words), -1, np.int64)
        plain = [i for i, w in enumerate(words) if w and not w[0].isspace()]
        first = [i for i, w in enumerate(words) if w and w[0] == " "]
        parts = [" " + " ".join(words[i] for i in plain[k:k + 200]) for k in range(0, len(plain), 200)]
        flat = np.concatenate([*self._whole(parts), np.empty(0, np.uint32)])
        starts = np.flatnonzero(self.opens_word[flat])
        length[plain] = np.diff(np.append(starts, len(flat)))
        ids.append(flat)
        alone = self._whole([words[i][1:] for i in first])
        length[first] = [len(a) for a in alone]
        ids += alone
        flat = np.concatenate(ids)
        order = np.array(plain + first, np.int64)
        start = np.zeros(len(words), np.int64)
        start[order] = self.ids_used + np.cumsum(length[order]) - length[order]
        self.ids = _grown(self.ids, flat, self.ids_used)
        self.start, self.length = _grown(self.start, start, known), _grown(self.length, length, known)
        self.ids_used += len(flat)
        self.chars += sum(map(len, words))
        self.index.new = []

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One uint32 array of ids per text; a null text counts as empty."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return self._whole(texts)
        if self.chars > self.max_chars:
            self._reset()
        words = [t.split(" ") for t in texts]
        for w in words:
            w[0] = " " + w[0]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        if self.index.new:
            self._learn()
        n, start = self.length[at], self.start[at]
        edges = np.concatenate([[0], np.cumsum(counts)])
        odd = np.add.reduceat(n < 0, edges[:-1]) > 0 if len(texts) else np.empty(0, bool)
        n = np.maximum(n, 0)
        ends = np.cumsum(n)
        flat = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - n), n)]
        out = np.split(flat, ends[edges[1:-1] - 1]) if len(texts) else []
        again = np.flatnonzero(odd)
        for i, ids in zip(again, self._whole([texts[i] for i in again])):
            out[i] = ids
        return out


_encoders: dict[int, tuple[str, Encoder]] = {}


def worker_encoder(definition: str) -> Encoder:
    """This Python worker's encoder for a tokenizer, kept between tasks with its cache."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = definition, Encoder(definition)
    return _encoders[key][1]


def forget_encoders() -> None:
    """Free the cache that an earlier stage left in this Python worker, which Spark uses again for other work."""
    _encoders.clear()


def slices(batch: pa.RecordBatch, column: int = 1, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the texts in ``column`` reach about ``size`` bytes, so that few are unpacked at a time."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size, prepend=0)) + 1
    for begin, end in pairwise([0, *edges.tolist(), len(lengths)]):
        if end > begin:
            yield batch.slice(begin, end - begin)
