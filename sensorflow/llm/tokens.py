"""Token ids of whole text batches, with each distinct word encoded once.

Byte-pair encoders split a text into words and encode each by itself, so equal
words have equal ids.  The split is done here on byte arrays; the tokenizer
encodes the distinct words of a chunk.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from sensorflow.llm.text_arrays import byte_set, span_hashes, text_chunks

# Texts of these characters only are split here: in them every non-ASCII character is a letter.
_OTHER = re.compile("[^\\t\\n\\r -~À-ÖØ-öø-ɏ]")
_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_KIND = np.full(256, _MARK, np.uint8)
_KIND[byte_set(0x09, 0x0A, 0x0D, 0x20)] = _SPACE
_KIND[byte_set(range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100))] = _LETTER
_KIND[byte_set(range(0x30, 0x3A))] = _DIGIT
_SHORT = byte_set(*b"stmd")  # 's 't 'm 'd
_LONG = {(0x72, 0x65), (0x76, 0x65), (0x6C, 0x6C)}  # 're 've 'll


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer's words start: runs of one kind, each with one space before it.

    The last white space before a word belongs to it if it is a space, and is
    a word of its own otherwise.  An apostrophe right after a letter or digit
    takes a following s, t, m, d, re, ve or ll.
    """
    size = len(data)
    kind = _KIND[data]
    first = np.zeros(size + 1, dtype=bool)
    first[offsets] = True
    start = first[:size].copy()
    start[1:] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    ends = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:size])  # the last white space before a word
    start[ends] = True
    joined = ends[data[ends] == 0x20]
    start[joined + 1] = False
    quote = np.flatnonzero((data[:-1] == 0x27) & start[:-1] & (kind[1:] == _LETTER) & ~first[1:size])
    for at in quote.tolist():
        letters = tuple(data[at + 1 : at + 3].tolist())
        if _SHORT[letters[0]]:
            length = 2
        elif letters in _LONG and not first[at + 2]:
            length = 3
        else:
            continue
        start[at + 1] = False
        if at + length < size and kind[at + length] == _LETTER:
            start[at + length] = True
    return np.flatnonzero(start)


class BatchTokenizer:
    """Encodes Arrow string arrays with a tokenizer file; special tokens in a text are ordinary text."""

    def __init__(self, path: str, most_words: int = 600_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.most_words = most_words
        self.known: dict[int, np.ndarray] = {}

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, names: list[int], words: list[str]) -> None:
        coded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids, owner = np.array(coded.ids, np.uint32), np.array(coded.word_ids, np.int64)
        parts = np.split(ids, np.searchsorted(owner, np.arange(1, len(words))))
        self.known.update(zip(names, parts, strict=True))

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk of plain texts, and where each text's ids start."""
        starts = word_starts(data, offsets)
        ends = np.r_[starts[1:], len(data)] if len(starts) else starts
        names, example, index = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        keys = names.tolist()
        coded = list(map(self.known.get, keys))
        new = [i for i, ids in enumerate(coded) if ids is None]
        if new:
            raw = data.tobytes()
            if len(self.known) + len(new) > self.most_words:
                self.known.clear()
                new = list(range(len(keys)))
            at = example[new]
            words = [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            self._learn([keys[i] for i in new], words)
            coded = [self.known[key] for key in keys]
        if not coded:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        table, begins = np.concatenate(coded), np.cumsum(sizes) - sizes
        counts = sizes[index]
        total = np.r_[0, np.cumsum(counts)]
        ids = table[np.arange(total[-1]) + np.repeat(begins[index] - total[:-1], counts)]
        return ids, total[np.searchsorted(starts, offsets)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them for the whole text; a null text has none."""
        found: list[np.ndarray] = []
        for first, last, data, offsets in text_chunks(texts):
            raw = data.tobytes()
            if _OTHER.search(raw.decode("utf-8", "surrogatepass")) is None:
                ids, at = self._split(data, offsets)
                found.extend(ids[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
                continue
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                text = raw[a:b].decode("utf-8", "replace")
                if _OTHER.search(text) is None:
                    found.append(self._split(data[a:b], np.array([0, b - a]))[0])
                else:
                    found.append(self.whole(text))
        return found


@lru_cache(maxsize=2)
def shared_tokenizer(path: str) -> BatchTokenizer:
    """One tokenizer per worker and file, so that later tasks find the words of earlier ones."""
    return BatchTokenizer(path)
