"""Test that token IDs round-trip losslessly through the store and match the tokenizer's output on full texts."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tracetide.llm.encoding import CachingEncoder, resolve_tokenizer_path
from tracetide.llm.queries import stored_token_ids
from tracetide.llm.token_store import TokenStore, pack_planes, unpack_planes

WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")
BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")


def expected_documents(rows, tokenizer_path=WORD_BPE, eos_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


def assert_matches_tokenizer(encoder, tokenizer_path, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
def test_caching_encoder_matches_tokenizer_even_when_cache_overflows(path):
    rng = random.Random(0)
    alphabet = [
        *"ab'sT1.,!é×語Σ \n\t\r\x0b\x1c\x85\xa0\u0301\u2003\u2028\u3000\u1680’",
        " ",
        " ",
    ]
    encoder = CachingEncoder(path, memo_bytes=2_000)
    assert_matches_tokenizer(encoder, path, EDGE_CASE_TEXTS[1:-1])
    for _ in range(3):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(1_000)
        ]
        assert_matches_tokenizer(encoder, path, texts)
    assert encoder.cut(pa.array(["one two\nthree"]))[0].to_pylist() == [
        "one",
        " two",
        "\nthree",
    ]


def test_text_is_not_split_for_tokenizer_with_multiword_tokens(tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 1, "a": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(",", "removed")
    tokenizer.save(path := str(tmp_path / "phrases.json"))
    assert_matches_tokenizer(CachingEncoder(path), path, ["a b,a", ""])


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("greatest", [0, 1, 255, 256, 49_407, 2**32 - 1])
def test_planes_round_trip(plane_bits, greatest):
    ids = np.append(
        np.random.default_rng(0).integers(0, greatest + 1, 1_000), greatest
    ).astype(np.uint32)
    planes = pack_planes(ids, plane_bits)
    assert len(planes) == -(-greatest.bit_length() // plane_bits)
    assert np.array_equal(unpack_planes(planes, plane_bits, len(ids)), ids)


def test_detects_corrupted_plane():
    (plane,) = pack_planes(np.arange(200, dtype=np.uint32), 8)
    # Flip one bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        unpack_planes([plane[:50] + bytes([plane[50] ^ 1]) + plane[51:]], 8, 200)


@pytest.mark.parametrize(
    ("plane_bits", "path", "end_id"), [(8, WORD_BPE, 2), (1, BYTE_BPE, 70_000)]
)
def test_edge_case_rows_round_trip_across_chunks_and_shards(
    unmerged, tmp_path, plane_bits, path, end_id
):
    docs_df = with_conflicting_columns(documents(unmerged, EDGE_CASE_ROWS[::-1]))
    store = TokenStore.write(
        docs_df,
        str(tmp_path / "store"),
        path,
        end_id,
        block_size=1_000,
        plane_bits=plane_bits,
    )
    assert_rows_equal(
        store.documents(), expected_documents(EDGE_CASE_ROWS, path, end_id)
    )
    index = store.index().orderBy("start").collect()
    assert len({chunk.shard for chunk in index}) > 1
    for chunk, next_chunk in zip(index, index[1:]):
        assert chunk.start + chunk.n_ids == next_chunk.start
        assert chunk.n_ids == 1_000 or chunk.shard != next_chunk.shard


def test_range_read_prunes_files_using_index(unmerged, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(40)]
    store = TokenStore.write(
        documents(unmerged, rows), str(tmp_path / "store"), WORD_BPE, 2, block_size=64
    )
    # Corrupt the last file so that the read fails unless that file is pruned.
    Path(
        store.path, "chunks", store.index().orderBy("start").tail(1)[0].file
    ).write_bytes(b"spoilt")
    all_id_bytes = b"".join(ids for *_, ids in expected_documents(rows))
    pieces = store.ids_between(70, 300).orderBy("piece_start").collect()
    assert b"".join(piece.ids for piece in pieces) == all_id_bytes[4 * 70 : 4 * 300]
    assert store.ids_between(10**9, 10**9 + 5).isEmpty()


def test_stored_token_ids_job_matches_tokenizer(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_documents(rows)
    ]
    assert_rows_equal(stored_token_ids(spark, small_dir), expected)
