"""Token-id files, compressed by an adaptive context-mixing range coder.

Each id is coded in one step of arithmetic coding.  The model knows which id came
last after the same two ids (order 2), after the same id (order 1), and how
frequent every id is in the segment (order 0), and weighs them by how often each
has been right lately.

A segment holds whole documents.  Its ids are cut into blocks; every block starts
with a fresh model and has its own checksum, so it can be read alone, and all
blocks of a segment are coded in step, one array element each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quay.llm.scratch import Scratch
from quay.llm.token_ids import encoder, keep_encoder, tokenizer_file, with_end
from quay.session import read_table

BLOCK = 2048
SEGMENT = 8_000_000
CONTEXTS = 2048
#: Weights are parts of 2**12, frequencies parts of 2**19; both fit into the least span.
WEIGHT, FREQUENCY = 12, 19
_LEAST, _WORD = np.uint64(1 << 32), np.uint64(32)


def frequencies(levels: np.ndarray) -> np.ndarray:
    """Bounds of every id in 2**19 parts, from its stored level: 0 for none, else a count on a log scale."""
    share = np.where(levels > 0, 2.0 ** (levels / 8.0), 0)
    room = (1 << FREQUENCY) - np.count_nonzero(levels)
    part = np.floor(share / max(share.sum(), 1) * room).astype(np.int64) + (levels > 0)
    part[np.argmax(part)] += (1 << FREQUENCY) - part.sum()
    return np.concatenate([[0], np.cumsum(part)]).astype(np.uint64)


class Mixer:
    """The models of several blocks: predictions of order 1 and 2, and their weights.

    A context's entry is the id seen last in it, times 4, plus how often in a row
    (3 at most) it was right.  For each such streak a block learns its chance.
    """

    def __init__(self, blocks: int):
        self.row = np.arange(blocks, dtype=np.int64) * CONTEXTS
        self.entry = np.zeros((2, blocks * CONTEXTS), np.uint32)
        self.chance = np.full((2, blocks * 4), 800, np.int32)
        self.before = np.zeros((2, blocks), np.uint32)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For the first ``n`` blocks: ids of order 2 and 1, and where their weights end."""
        one, two = self.before[0, :n], self.before[1, :n]
        one = one * np.uint32(0x9E3779B1)
        self.at = [((two ^ one) * np.uint32(0x85EBCA6B) >> np.uint32(21)) + self.row[:n], (one >> np.uint32(21)) + self.row[:n]]
        held = [e.take(a) for e, a in zip(self.entry, self.at, strict=True)]
        self.guess = [h >> np.uint32(2) for h in held]
        self.streak = [h & np.uint32(3) for h in held]
        self.cell = [(self.row[:n] >> 9) + s for s in self.streak]
        self.known = [c.take(a) for c, a in zip(self.chance, self.cell, strict=True)]
        second = self.known[0] + 4
        first = second + ((4096 - second) * self.known[1] >> 12) + 1
        return *self.guess, second.astype(np.uint64), first.astype(np.uint64)

    def learn(self, ids: np.ndarray) -> None:
        for i in (0, 1):
            hit = self.guess[i] == ids
            self.chance[i][self.cell[i]] = self.known[i] + (hit * np.int32(3960) - self.known[i] >> 5)
            self.entry[i][self.at[i]] = (ids << np.uint32(2)) + np.minimum(self.streak[i] + np.uint32(1), np.uint32(3)) * hit
        self.before[1, : len(ids)] = self.before[0, : len(ids)]
        self.before[0, : len(ids)] = ids


def _narrow(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """The blocks whose next 32 bits must go out; where these aren't settled yet, the span is cut so that they are."""
    at = np.flatnonzero(span < _LEAST)
    a, s = low[at], span[at]
    span[at] = np.where((a ^ (a + s)) < _LEAST, s, (~a + np.uint64(1)) & (_LEAST - np.uint64(1)))
    return at


def _take_part(low, span, begin, end) -> None:
    """Narrow every span to the part of the weights from ``begin`` to ``end``."""
    unit = span >> np.uint64(WEIGHT)
    low += unit * begin
    span[:] = unit * (end - begin)


def encode_ids(ids: np.ndarray) -> bytes:
    """Code a segment: header, order-0 levels, size and checksum of each block, then the blocks."""
    blocks = -(-len(ids) // BLOCK)
    count = np.bincount(ids)
    levels = np.where(count > 0, np.maximum(1, np.round(8 * np.log2(np.maximum(count, 1)))), 0).astype(np.uint8)
    bounds = frequencies(levels)
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[: len(ids)] = ids
    grid = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    mixer, low, span = Mixer(blocks), np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    out, size = np.zeros((blocks, BLOCK + 4), np.uint32), np.zeros(blocks, np.int64)
    short = len(ids) - (blocks - 1) * BLOCK
    for t in range(BLOCK):
        n = blocks if t < short else blocks - 1
        if not n:
            break
        x, a, s = grid[t, :n], low[:n], span[:n]
        second, first, w2, w1 = mixer.predict(n)
        is2, is1 = x == second, x == first
        begin = np.where(is2, np.uint64(0), np.where(is1, w2, w1))
        _take_part(a, s, begin, np.where(is2, w2, np.where(is1, w1, np.uint64(1 << WEIGHT))))
        rare = np.flatnonzero(~(is2 | is1))
        unit, own = s[rare] >> np.uint64(FREQUENCY), x[rare]
        left = bounds[own]
        a[rare] += unit * left
        s[rare] = unit * (bounds[own + 1] - left)
        at = _narrow(a, s)
        out[at, size[at]] = a[at] >> _WORD
        size[at] += 1
        a[at] <<= _WORD
        s[at] <<= _WORD
        mixer.learn(x)
    for i in range(2):
        out[np.arange(blocks), size + i] = low >> np.uint64(32 - 32 * i) & np.uint64(0xFFFFFFFF)
    size += 2
    sums = [zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4").tobytes()) for i in range(blocks)]
    table = zlib.compress(levels.tobytes(), 1)
    head = np.array([len(ids), len(table)], "<u8").tobytes() + table
    body = b"".join(row[:n].astype("<u4").tobytes() for row, n in zip(out, size, strict=True))
    return head + size.astype("<u4").tobytes() + np.array(sums, "<u4").tobytes() + body


def decode_ids(data: bytes) -> np.ndarray:
    """Ids of a segment; raises ``ValueError`` where a block doesn't match its checksum."""
    total, table = np.frombuffer(data, "<u8", 2).astype(int)
    blocks, at = -(-total // BLOCK), 16 + table
    bounds = frequencies(np.frombuffer(zlib.decompress(data[16:at]), np.uint8))
    id_at = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint32), np.diff(bounds).astype(np.int64))
    size, sums = np.frombuffer(data, "<u4", 2 * blocks, at).reshape(2, -1).astype(np.int64)
    words = np.append(np.frombuffer(data, "<u4", offset=at + 8 * blocks), np.zeros(8, np.uint32)).astype(np.uint64)
    place = np.cumsum(size) - size
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    code = words[place] << _WORD | words[place + 1]
    place += 2
    mixer, grid, short = Mixer(blocks), np.zeros((BLOCK, blocks), np.uint32), total - (blocks - 1) * BLOCK
    for t in range(BLOCK):
        n = blocks if t < short else blocks - 1
        if not n:
            break
        a, s, c = low[:n], span[:n], code[:n]
        second, first, w2, w1 = mixer.predict(n)
        part = (c - a) // (s >> np.uint64(WEIGHT))
        is2, is1 = part < w2, part < w1
        begin = np.where(is2, np.uint64(0), np.where(is1, w2, w1))
        _take_part(a, s, begin, np.where(is2, w2, np.where(is1, w1, np.uint64(1 << WEIGHT))))
        x = np.where(is2, second, first)
        rare = np.flatnonzero(~is1)
        unit = s[rare] >> np.uint64(FREQUENCY)
        part = np.minimum((c[rare] - a[rare]) // unit, np.uint64((1 << FREQUENCY) - 1))
        found = id_at[part]
        left = bounds[found]
        x[rare] = found
        a[rare] += unit * left
        s[rare] = unit * (bounds[found + 1] - left)
        at = _narrow(a, s)
        a[at] <<= _WORD
        s[at] <<= _WORD
        c[at] = c[at] << _WORD | words[np.minimum(place[at], len(words) - 1)]
        place[at] += 1
        mixer.learn(x)
        grid[t, :n] = x
    ids = grid.T.reshape(-1)[:total]
    for i in range(blocks):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4").tobytes()) != sums[i]:
            raise ValueError(f"block {i} is damaged")
    return ids


def write_ids(df: DataFrame, path: str, vocabulary: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to ``path`` in ascending order of their ids.

    Each row of the files is a segment: ``part`` and ``segment`` give its order,
    ``ids`` and ``sizes`` its documents and their numbers of tokens, ``data`` the
    coded tokens.  Every document ends with ``end_id``, which is all that a null or
    empty text has.  Null ids come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            row, held, sizes = 0, [], []

            def coded(last: int) -> pa.RecordBatch:
                own = batch.column(0).slice(last - len(sizes), len(sizes))
                columns = [[part], [segment], [own.to_pylist()], [sizes], [encode_ids(np.concatenate(held))]]
                kinds = [pa.int64(), pa.int64(), pa.list_(own.type), pa.list_(pa.int64()), pa.binary()]
                return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["part", "segment", "ids", "sizes", "data"])

            used = encoder(vocabulary)
            for ids, bounds in used.encode(batch.column(1)):
                ids, bounds = with_end(ids, bounds, end_id)
                held.append(ids)
                sizes += np.diff(bounds).tolist()
                row += len(bounds) - 1
                if sum(map(len, held)) >= SEGMENT:
                    yield coded(row)
                    held, sizes, segment = [], [], segment + 1
            if held:
                last = coded(row)
                keep_encoder(vocabulary, used)
                yield last
                segment += 1

    kind = dict(df.dtypes)[id_col]
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.repartitionByRange("id").sortWithinPartitions("id")
    texts.mapInArrow(run, f"part long, segment long, ids array<{kind}>, sizes array<long>, data binary").write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read files of ``write_ids``: ``id``, ``start`` (tokens of all documents before) and ``tokens`` (little-endian, 32 bits each)."""
    files = spark.read.parquet(path)
    kind = dict(files.dtypes)["ids"].removeprefix("array<").removesuffix(">")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = files.groupBy("part").agg(F.sum(size).alias("n")).toPandas().sort_values("part")  # one row for each writing task
    parts["first"] = parts["n"].cumsum() - parts["n"]
    first = spark.createDataFrame(parts[["part", "first"]], "part long, first long")
    order = Window.partitionBy("part").orderBy("segment")
    starts = files.select("part", "segment", size.alias("n")).withColumn("before", F.sum("n").over(order) - F.col("n"))
    starts = starts.join(F.broadcast(first), "part").select("part", "segment", (F.col("first") + F.col("before")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = decode_ids(batch.column("data")[i].as_py())
                ends = np.cumsum([0, *batch.column("sizes")[i].as_py()])
                own = batch.column("ids")[i].values
                data = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([own, pa.array(ends[:-1] + batch.column("start")[i].as_py()), data], names=["id", "start", "tokens"])

    return files.join(starts, ["part", "segment"]).select("ids", "sizes", "data", "start").mapInArrow(run, f"id {kind}, start long, tokens binary")


def document_ids(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token-id files and describe what they hold."""
    path = f"{Scratch(spark, 'token-ids').root}/ids"
    write_ids(read_table(spark, base_dir, "documents"), path, vocabulary or tokenizer_file("word_bpe_49k.json"))
    tokens = F.col("tokens")
    return read_ids(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length(tokens) / 4).cast("long").alias("n_tokens"), F.crc32(tokens).alias("ids_crc32")
    )
