"""Token ids of text columns by the ``tokenizers`` library, each distinct piece encoded once.

A text is cut where the tokenizer's own rules always split it: at white space
for tokenizers that drop it, before a single space between two visible
characters for those that keep it.  Pieces recur, so a worker remembers their
ids in a table of bounded size and looks most of them up with array operations.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa

from quay.llm.words import WHITE_SPACE, Words, ranges, text_groups

SLOTS = 1 << 21
#: Seconds without work after which a worker drops its encoders.
IDLE = 2
#: Lead bytes of characters that may be white space beyond ASCII.
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()
_SPACE = chr(_LETTERS[0x20])
#: A word of Latin letters, with the space before and the stop or comma after it.
_PLAIN = re.compile("( ?)([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+)([.,]?)")


def _space_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of single spaces that begin a piece."""
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 1) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    # A visible ASCII character, or one of two bytes that isn't white space.
    ends = _VISIBLE[before] | ((before >= 0x80) & (data[at - 2] >= 0xC3) & (data[at - 2] < 0xE0))
    begins = _VISIBLE[after] | ((after >= 0xC3) & ~_WIDE_SPACE[after])
    return at[ends & begins]


class Encoder:
    """Encodes text columns with one vocabulary file; remembers ``SLOTS`` / 2 pieces, or those of the text at hand."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.keeps_space = json.loads(Path(path).read_text())["normalizer"] is None
        self.vocabulary = self.tokenizer.get_vocab_size()
        self._forget()

    def _forget(self, pieces: int = 0) -> None:
        self.slots = max(SLOTS, 1 << (2 * pieces).bit_length())
        self.codes = np.zeros(self.slots, np.uint64)
        self.place = np.zeros(self.slots, np.int64)
        self.size = np.zeros(self.slots, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = self.known = 0

    def _find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each code, and which of them hold it; a free slot where it isn't there yet."""
        slot = (codes >> np.uint64(20)).astype(np.int64) & (self.slots - 1)
        held = self.codes[slot]
        todo = np.flatnonzero((held != codes) & (held != 0))
        while len(todo):
            slot[todo] = (slot[todo] + 1) & (self.slots - 1)
            held = self.codes[slot[todo]]
            todo = todo[(held != codes[todo]) & (held != 0)]
        return slot, self.codes[slot] == codes

    def _one_word(self, piece: str) -> list[int] | None:
        """Ids of a word of Latin letters and a stop or comma after it; no rule changes such a piece but for its case."""
        found = _PLAIN.fullmatch(piece)
        if not found:
            return None
        space, word, stop = found.groups()
        if not self.keeps_space:
            word = word.lower()
            if not word.isalpha():
                return None
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_LETTERS)
        ids = [t.id for t in self.model.tokenize(_SPACE + word if space else word)]
        return ids + [t.id for t in self.model.tokenize(stop)] if stop else ids

    def _learn(self, codes: np.ndarray, pieces: list[bytes]) -> None:
        pieces = [p.decode("utf-8", "replace") for p in pieces]
        known = [self._one_word(p) for p in pieces]
        rest = [i for i, ids in enumerate(known) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False), strict=True):
            known[i] = e.ids
        size = np.fromiter(map(len, known), np.int64, len(known))
        ids = np.fromiter(chain.from_iterable(known), np.uint32, size.sum())
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        place = self.used + np.cumsum(size) - size
        todo = np.arange(len(codes))
        while len(todo):  # codes after one slot take turns
            slot, _ = self._find(codes[todo])
            self.codes[slot] = codes[todo]
            won = self.codes[slot] == codes[todo]
            self.place[slot[won]], self.size[slot[won]] = place[todo[won]], size[todo[won]]
            todo = todo[~won]
        self.used += len(ids)
        self.known += len(codes)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        if not self.keeps_space:
            return Words(data, offsets, WHITE_SPACE, False)
        starts = np.concatenate([offsets[:-1][np.diff(offsets) > 0], _space_starts(data, offsets)])
        starts.sort(kind="stable")
        starts = starts[np.diff(starts, prepend=-1) > 0]
        words = Words(data, np.append(starts, len(data)), np.zeros(256, bool), False)
        words.first = np.searchsorted(starts, offsets)
        return words

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of several whole rows at a time, and where each row's begin and end in them."""
        for _, _, data, offsets in text_groups(column, 2 << 20):
            _stay()
            words = self._pieces(data, offsets)
            slot, known = self._find(words.code)
            if not known.all():
                codes, where = np.unique(words.code[~known], return_index=True)
                where = np.flatnonzero(~known)[where]
                if self.known + len(codes) > self.slots // 2:
                    codes, where = np.unique(words.code, return_index=True)
                    self._forget(len(codes))
                self._learn(codes, [data[words.begin[i] : words.end[i]].tobytes() for i in where])
                slot, _ = self._find(words.code)
            size = self.size[slot].astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(size)])
            yield self.ids[ranges(self.place[slot], size)], ends[words.first]


_held: dict[str, Encoder] = {}
_rest: list[Timer] = []


def _stay() -> None:
    """Keep this worker's encoders for the next ``IDLE`` seconds; later steps need the memory."""
    while _rest:
        _rest.pop().cancel()
    _rest.append(Timer(IDLE, _let_go))
    _rest[-1].daemon = True
    _rest[-1].start()


def _let_go() -> None:
    _held.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def encoder(path: str) -> Encoder:
    """One encoder for each file and worker."""
    _stay()
    if path not in _held:
        _held[path] = Encoder(path)
    return _held[path]


def keep_encoder(path: str, used: Encoder) -> None:
    """Keep an encoder for the next task, after other work that took longer than ``IDLE``."""
    _stay()
    _held[path] = used


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every row."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
