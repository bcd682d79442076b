"""Splits Arrow text columns into words and hashes them with array operations.

A word is a run of bytes outside a separator set.  Its code is a 64-bit
polynomial hash of its bytes, and a run of words has the code of its members'
codes, so equal word sequences have equal codes in every task.  Two different
sequences share a code with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; each takes some 50 bytes of memory meanwhile.
BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_RUN_BASE = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but digits and letters.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:0x80] = True
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd ``base``, modulo 2**64."""
    known = _powers.get(base, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known[: 2 * BLOCK]
    return known[:n]


class Words:
    """Words of several documents in order.

    ``code`` has a hash for each word, ``begin`` and ``end`` its place in
    ``data``; document ``d`` owns the words ``first[d]`` to ``first[d + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, fold_case: bool):
        self.data, self.offsets = data, offsets
        values = _BYTE_VALUES[_LOWER] if fold_case else _BYTE_VALUES
        parts, lo = [], 0
        while lo < len(data):
            hi = _next_break(data, offsets, separators, lo + BLOCK)
            parts.append(_block(data[lo:hi], offsets[(offsets >= lo) & (offsets < hi)] - lo, separators, values, lo))
            lo = hi
        self.begin, self.end, self.code = (
            (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, t) for t in (int, int, np.uint64))
        )
        self.first = np.searchsorted(self.begin, offsets)

    def __len__(self) -> int:
        return len(self.code)

    def left(self) -> np.ndarray:
        """For each word, how many words its document has from there on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.code))


def _next_break(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, at: int) -> int:
    """The first separator or document start from ``at`` on."""
    if at >= len(data):
        return len(data)
    limit = int(offsets[np.searchsorted(offsets, at)])
    while at < limit:
        found = separators[data[at : min(limit, at + 4096)]]
        if found.any():
            return at + int(found.argmax())
        at += len(found)
    return limit


def _block(data, starts, separators, values, shift):
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[starts] = inside[starts]
    before = starts[starts > 0] - 1
    ends[before] = inside[before]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, len(data)), out=total[1:])
    code = (total[end] - total[begin]) * powers(_INVERSE, len(data))[begin]
    return begin + shift, end + shift, mix(code)


def runs(code: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive codes; the result is ``length - 1`` shorter."""
    base, have, out, power, at = _RUN_BASE, 1, None, code, 0
    n = max(0, len(code) - length + 1)
    while length:
        if length & 1:
            part = power[at : at + n]
            out = part if out is None else out * np.uint64(pow(base, have, 1 << 64)) + part
            at += have
        length >>= 1
        if length:
            power = power[:-have] * np.uint64(pow(base, have, 1 << 64)) + power[have:] if len(power) > have else power[:0]
            have *= 2
    return mix(out[:n]) if n else np.zeros(0, np.uint64)


def text_groups(column: pa.Array, limit: int = 8 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into groups of whole rows of about ``limit`` bytes.

    Yields the first and the last row (exclusive), the bytes, and the offsets of
    the rows in them.  Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_groups(column: pa.Array, separators=WHITE_SPACE, fold_case=False, limit: int = 8 << 20) -> Iterator[Words]:
    """The words of a text column, several whole rows at a time."""
    for _, _, data, offsets in text_groups(column, limit):
        yield Words(data, offsets, separators, fold_case)


def signed(codes: np.ndarray) -> np.ndarray:
    """The same bits as Spark's long."""
    return codes.view(np.int64)


def ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``begin[i] .. begin[i] + length[i] - 1`` for all i, one after another."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + length, length)
