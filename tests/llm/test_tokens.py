import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quay.llm.id_files import BLOCK, decode_ids, encode_ids, read_ids, write_ids
from quay.llm.packing import pack, plan_sequences
from quay.llm.scratch import Scratch
from quay.llm.sharding import hilbert_index, hilbert_shards
from quay.llm.token_ids import encoder, tokenizer_file
from tests.llm.rows import frame, texts

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def plain_ids(name, text):
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_encoder_matches_the_library(name):
    odd = ["  a  b\n c ", "É é x's it's 12 3.4 …", "a <|endoftext|> b", "日本 語　x  y", "é ́e", "İx Straße ΟΔΟΣ", "don't, naïve."]
    column = [t for _, t in texts()] + odd
    got = [ids[a:b].tolist() for ids, at in encoder(tokenizer_file(name)).encode(pa.array(column)) for a, b in zip(at, at[1:], strict=False)]
    assert got == [plain_ids(name, t) for t in column]


@pytest.mark.parametrize("ids", [[7], [0] * (2 * BLOCK), list(range(BLOCK + 1)), [5, 6, 5, 7] * 3000, [70_000, 1]])
def test_coded_ids_round_trip(ids):
    assert decode_ids(encode_ids(np.array(ids, np.uint32))).tolist() == ids


def test_damaged_block_is_found():
    data = bytearray(encode_ids(np.arange(5000, dtype=np.uint32) % 900))
    data[-40] ^= 255
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(bytes(data))


def test_id_files_round_trip(spark):
    rows = [(i, t) for i, t in dict(texts()).items() if i is not None]
    path = f"{Scratch(spark, 'test').root}/ids"
    write_ids(frame(spark, rows), path, tokenizer_file(FILES[0]))
    start = 0
    for row, (i, t) in zip(sorted(read_ids(spark, path).collect()), sorted(rows), strict=True):
        ids = [*plain_ids(FILES[0], t), 2]
        assert (row.id, row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (i, start, ids)
        start += len(ids)


def test_packing_keeps_every_token_and_fills_sequences(spark):
    rows = [(i, t) for i, t in dict(texts(200)).items() if i is not None]
    size = 64
    got = sorted(pack(frame(spark, rows), tokenizer_file(FILES[1]), size).collect())
    tokens, places = {}, {}
    for r in got:
        assert r.start == len(tokens.setdefault(r.doc_id, []))
        assert r.piece == 0 or r.length == size
        tokens[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert tokens == {i: [*plain_ids(FILES[1], t), 2] for i, t in rows}
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]]
        assert ends[-1] <= size
    assert len(places) <= 1.01 * sum(map(len, tokens.values())) / size + 1


def test_plan_fills_sequences_exactly_where_it_can():
    counts = np.zeros(11, np.int64)
    counts[[10, 6, 4, 3]] = [3, 5, 2, 4]  # 10; 6+4; 6+3; 3
    rows, sequences = plan_sequences(counts, 10)
    assert sequences == 3 + 5 + 1 or sequences == 3 + 5
    assert {r[0] for r in rows.tolist()} == {10, 6, 4, 3}


def test_hilbert_curve_visits_neighbours():
    bits, cells = 3, np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert_index(cells, bits)
    assert sorted(index.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_runs_of_the_curve(spark):
    df = frame(spark, texts())
    got = hilbert_shards(df, ["lang", "source", "n_chars"], ["doc_id"], 4).collect()
    assert len(got) == df.count()
    sizes = []
    for shard in range(4):
        own = sorted((r.slot, r.hilbert) for r in got if r.shard == shard)
        assert [s for s, _ in own] == list(range(len(own)))
        assert [h for _, h in own] == sorted(h for _, h in own)
        sizes.append(len(own))
    assert max(sizes) - min(sizes) <= 1


def test_empty_tables(spark):
    df = frame(spark, texts(5)).limit(0)
    assert hilbert_shards(df, ["lang", "n_chars"], ["doc_id"], 4).count() == 0
    assert pack(df, tokenizer_file(FILES[1])).count() == 0
    path = f"{Scratch(spark, 'test').root}/ids"
    write_ids(df, path, tokenizer_file(FILES[0]))
    assert read_ids(spark, path).count() == 0


def test_crc_of_tokens_is_sparks(spark):
    data = np.array([1, 2, 70_000], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(data),)], "b binary").select(F.crc32("b")).first()[0] == zlib.crc32(data)
