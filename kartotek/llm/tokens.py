"""Token ids of texts, by a tokenizer file of the ``tokenizers`` library.

Byte-level BPE never merges across the boundary between a visible character
and white space after it, so a text is the concatenation of its words, each
with the white space before it.  Nor does it merge a letter or digit with the
punctuation after it, so "end", "end." and "end," share the ids of one word.
An encoder keeps the ids of the words it has met, and only new words reach the
tokenizer; of these, plain runs of letters go to its merges at once, since
nothing could split them.  It lives as long as its task: a worker process that
kept it would hold its memory through all later work.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from kartotek.llm.words import slices, span_hashes

KEPT_WORDS = 500_000
BATCH_CHARS = 10_000

# Lead bytes and second bytes of the white space outside ASCII.  A few visible characters share them;
# words that meet there stay together, which changes no id.
_WIDE_LEAD = np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])
_WIDE_NEXT = np.isin(np.arange(256), [0x80, 0x81, 0x9A])
_BLANK = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
# An apostrophe may belong to the letters before it, as in "it's".
_MARKS = frozenset(string.punctuation) - {"'"}
# Letters in ASCII and from U+00C0 to U+027F, where only the signs of multiplication and division are none.
_LETTERS = re.compile(rb" ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC9][\x80-\xBF])+")

# Byte-level tokens spell printable Latin-1 bytes as themselves and the others, in turn, as characters from U+0100 on.
_SHOWN = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
_SPELLING = np.where(_SHOWN, np.arange(256), 0xFF + np.cumsum(~_SHOWN)).astype("<u4")


def _word_starts(data: np.ndarray, edges: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where a word, with the white space before it, or one of the ``marks`` after it begins; every text begins one."""
    start = np.zeros(len(data), bool)
    at = np.flatnonzero(_BLANK[data[1:]] & ~_BLANK[data[:-1]]) + 1
    one, two, three = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    start[at] = ~((two == 0xC2) & ((one == 0x85) | (one == 0xA0)) | _WIDE_LEAD[three] & _WIDE_NEXT[two] & (one >= 0x80))
    start[1:] |= marks[data[1:]] & _ALNUM[data[:-1]]
    start[edges[:-1][edges[:-1] < len(data)]] = True
    return np.flatnonzero(start)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i], starts[i] + 1, ...`` of all runs, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class Encoder:
    """Encodes texts to the ids that the tokenizer gives without adding special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        # Byte-level tokens are spelled with one printable character for each byte.
        spelled = set(ByteLevel.alphabet())
        self.size = self._tokenizer.get_vocab_size()
        self._width = np.zeros(self.size, np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._width[i] = len(token) if set(token) <= spelled else len(token.encode())
        # Added tokens are found in the text before anything splits it, so no cut may fall into one.
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._marks = np.isin(np.arange(256), [ord(c) for c in _MARKS.difference(*added)])
        splitter = self._tokenizer.pre_tokenizer
        self._direct = (
            self._tokenizer.normalizer is None and isinstance(splitter, ByteLevel) and splitter.use_regex
            and not splitter.add_prefix_space and not any(_LETTERS.fullmatch(t.encode()) for t in added)
        )
        self._merge = self._tokenizer.model.tokenize
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # of the known words, sorted
        self._starts = self._lengths = np.zeros(0, np.int64)  # their ids' place in the pool
        self._pool = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit integers; a null text has none."""
        for _, data, edges in slices(column):
            starts = _word_starts(data, edges, self._marks)
            ends = np.append(starts[1:], len(data))
            hashes, first, which = np.unique(span_hashes(data, starts, ends, False), return_index=True, return_inverse=True)
            at = self._find(hashes, data, starts[first], ends[first])[which]
            ids = self._pool[ragged(self._starts[at], self._lengths[at])]
            until = np.concatenate([[0], np.cumsum(self._lengths[at])])[np.searchsorted(starts, edges)]
            yield from (ids[a:b] for a, b in zip(until[:-1], until[1:], strict=True))

    def _find(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The places of these distinct words among the known ones, after learning the new."""
        if len(self._hashes) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        old = at < len(self._hashes)
        new[old] = self._hashes[at[old]] != hashes[old]
        if new.any():
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            begin, lengths, ids = self._tokenize(words)
            places = at[new]
            self._starts = np.insert(self._starts, places, begin + len(self._pool))
            self._lengths = np.insert(self._lengths, places, lengths)
            self._hashes = np.insert(self._hashes, places, hashes[new])
            self._pool = np.concatenate([self._pool, ids])
            at = np.searchsorted(self._hashes, hashes)
        return at

    def _tokenize(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's ids begin, how many it has, and the ids of all words."""
        whole = np.array([self._direct and _LETTERS.fullmatch(word) is not None for word in words])
        sizes = np.array([len(word) for word in words])
        spelled = _SPELLING[np.frombuffer(b"".join(w for w, x in zip(words, whole, strict=True) if x), np.uint8)].tobytes().decode("utf-32-le")
        ends = np.cumsum(sizes[whole]).tolist()
        merged = [[t.id for t in self._merge(spelled[a:b])] for a, b in zip([0, *ends], ends, strict=False)]
        others = self._split([w for w, x in zip(words, whole, strict=True) if not x])
        lengths = np.zeros(len(words), np.int64)
        lengths[whole] = [len(ids) for ids in merged]
        # Ids and words cover the same bytes, so a word's ids end where the word does.
        last = np.searchsorted(np.cumsum(self._width[others]), np.cumsum(sizes[~whole]), "left") + 1
        lengths[~whole] = np.diff(last, prepend=0)
        begin = np.zeros(len(words), np.int64)
        begin[~whole] = last - lengths[~whole]
        begin[whole] = len(others) + np.cumsum(lengths[whole]) - lengths[whole]
        return begin, lengths, np.concatenate([others, np.fromiter(chain.from_iterable(merged), np.uint32)])

    def _split(self, words: list[bytes]) -> np.ndarray:
        """The ids of the words in turn, which reach the tokenizer as longer texts.

        A word without white space before it, or with white space at its end, would join its neighbour,
        so a text ends there.
        """
        texts, run, size = [], [], 0
        for word in words:
            if not _BLANK[word[0]] or size > BATCH_CHARS:
                texts.append(b"".join(run))
                run, size = [], 0
            run.append(word)
            size += len(word)
            if _BLANK[word[-1]] or word[-1] >= 0x80 and word.decode()[-1].isspace():
                size = BATCH_CHARS + 1
        if run:
            texts.append(b"".join(run))
        found = self._tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return np.concatenate([np.zeros(0, np.uint32), *(np.array(f.ids, np.uint32) for f in found)])
