"""Test that token shards store exactly the tokenizer's IDs and that lookups match a Python list."""

import os
import random
import shutil
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from crawlprep.llm import plans
from crawlprep.llm.piece_encoder import PieceEncoder
from crawlprep.llm.token_shards import TokenShards, write_token_shards
from crawlprep.llm.wavelet import BLOCK_BITS, WaveletMatrix, write_matrix
from tests.helpers import create_df, collect_dicts, collect_tuples
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 2


def get_tokenizer_path(name: str = plans.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = plans.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def serialize_token_ids(ids: np.ndarray) -> bytes:
    stream = pa.BufferOutputStream()
    write_matrix(stream, ids, b"note")
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize(
    "length, distinct",
    [
        (0, 1),
        (1, 1),
        (64, 2),
        (1_000, 256),
        (BLOCK_BITS, 5),
        (3 * BLOCK_BITS + 7, 90_000),
    ],
)
def test_wavelet_matrix_queries_match_source_array(length, distinct):
    rng = np.random.default_rng(length)
    ids = (3 * rng.integers(distinct, size=length)).astype(np.uint32)
    matrix = WaveletMatrix(pa.BufferReader(serialize_token_ids(ids)))
    assert matrix.note == b"note"
    np.testing.assert_array_equal(matrix.decode(), ids)
    positions = rng.permutation(length)[:5_000]
    np.testing.assert_array_equal(matrix.access(positions), ids[positions])
    for token_id in (1, *ids[:3], *ids[-1:]):
        assert matrix.count(token_id) == np.count_nonzero(ids == token_id)
        np.testing.assert_array_equal(
            matrix.locate(token_id), np.flatnonzero(ids == token_id)
        )
    assert dict(zip(*matrix.counts())) == Counter(ids)
    query_ids = np.array([-1, 1, *ids[:3]], np.int64)
    assert dict(zip(*matrix.counts(query_ids))) == Counter(ids[np.isin(ids, query_ids)])


def test_wavelet_matrix_compresses_near_entropy_and_detects_corruption():
    ids = (np.random.default_rng(1).zipf(1.3, 1_000_000) % 50_000).astype(np.uint32)
    probs = np.unique_counts(ids).counts / len(ids)
    content = serialize_token_ids(ids)
    assert 8 * (len(content) - 4 * len(probs)) / len(ids) < 1.25 * -(
        probs @ np.log2(probs)
    )
    # Deliberately corrupt the file by zeroing its trailing bytes.
    with pytest.raises(zstandard.ZstdError):
        WaveletMatrix(pa.BufferReader(content[:-9] + bytes(9))).decode()
    with pytest.raises(ValueError, match="not a wavelet matrix"):
        WaveletMatrix(pa.BufferReader(bytes(99)))


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piece_encoder_matches_full_text_tokenization(name):
    whitespace = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()] + [
        "᠎",
        "﻿",
    ]
    fragments = [
        *"      \n\n..,;:!?'é😀7À\0",
        "'s",
        "'ll",
        "the",
        "The",
        "<|endoftext|>",
        "\r\n",
    ] * 3
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(fragments + whitespace, k=rng.randrange(25)))
        for _ in range(6_000)
    ]
    encoder = PieceEncoder(
        Path(get_tokenizer_path(name)).read_text(), remembered_pieces=3_000
    )
    column = pa.array([text.encode() for text in texts])
    batches = (
        encoder.encode(column[offset : offset + 500]) for offset in range(0, 6_000, 500)
    )
    actual = [ids for batch in batches for ids in batch.tolist()]
    assert actual == reference_token_ids(texts, name)


ROWS = [(n, generate_text(n, 30 + n, 50)) for n in range(60, 0, -1)]
ROWS += make_edge_case_rows() + [(7_000, "same")] * 40


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = with_conflicting_columns(
        documents(session, ROWS), "origin", "start", "n_tokens", "token_ids"
    )
    output_dir = str(tmp_path_factory.mktemp("tokens") / "é b")
    return write_token_shards(
        docs_df, output_dir, get_tokenizer_path(), EOS_TOKEN_ID, shard_tokens=2_000
    )


@pytest.fixture(scope="module")
def corpus(shards) -> list[tuple]:
    """Decode the documents and return ``(doc_id, offset, token_id)`` for each corpus position."""
    rows = sorted(collect_dicts(shards.documents()), key=lambda row: row["start"])
    doc_tokens = (
        (row["doc_id"], np.frombuffer(row["token_ids"], "<u4").tolist()) for row in rows
    )
    return [
        (doc_id, *offset_and_token)
        for doc_id, token_ids in doc_tokens
        for offset_and_token in enumerate(token_ids)
    ]


def test_documents_round_trip_in_doc_id_order(shards):
    rows = sorted(collect_dicts(shards.documents()), key=lambda row: row["start"])
    expected = zip(ROWS, reference_token_ids([text for _, text in ROWS]))
    assert sorted((str(row["doc_id"]), row["token_ids"]) for row in rows) == sorted(
        (str(doc_id), np.array([*ids, EOS_TOKEN_ID], "<u4").tobytes())
        for (doc_id, _), ids in expected
    )
    assert [row["doc_id"] for row in rows] == [None] * 2 + sorted(
        i for i, _ in ROWS if i
    )
    token_counts = [len(row["token_ids"]) // 4 for row in rows]
    assert [row["n_tokens"] for row in rows] == token_counts
    assert [row["start"] for row in rows] == [0, *np.cumsum(token_counts)[:-1]]
    assert shards.manifest().count() > 8


def test_doc_id_range_query_matches_filtered_full_scan(shards):
    rows = [row for row in collect_tuples(shards.documents()) if row[0] is not None]
    for min_id, max_id in [(-(2**63), 2**63 - 1), (17, 43), (7_000, 7_000), (44, 42)]:
        expected = [row for row in rows if min_id <= row[0] <= max_id]
        assert sorted(
            collect_tuples(shards.documents_between(min_id, max_id))
        ) == sorted(expected)


def test_doc_id_range_query_reads_only_matching_shards(spark, shards, tmp_path):
    shutil.copytree(shards.manifest_path, tmp_path / "manifest")
    candidate_shards_df = shards.manifest().filter("last_doc_id >= 30").orderBy("start")
    shutil.copy(Path(shards.folder, candidate_shards_df.first().file), tmp_path)
    [row] = collect_dicts(TokenShards(spark, str(tmp_path)).documents_between(30, 30))
    assert row["doc_id"] == 30


def test_tokens_are_counted_and_looked_up_without_decoding(spark, shards, corpus):
    ids = [token_id for *_, token_id in corpus]
    query_ids = [EOS_TOKEN_ID, ids[500], 50_255]
    assert dict(collect_tuples(shards.count(query_ids))) == {
        token_id: ids.count(token_id) for token_id in query_ids
    }
    assert dict(collect_tuples(shards.count())) == Counter(ids)
    positions = [0, 0, len(corpus) - 1, *random.Random(1).sample(range(30_000), 2_000)]
    positions_df = create_df(
        spark, [(pos,) for pos in (*positions, -1, len(corpus), None)], "position long"
    )
    actual = sorted(collect_tuples(shards.tokens_at(positions_df)))
    assert actual == [(pos, *corpus[pos]) for pos in sorted(set(positions))]


@pytest.mark.parametrize("length", [1, 3])
def test_finds_all_ngram_occurrences(shards, corpus, length):
    ids = [token_id for *_, token_id in corpus]
    ngram = ids[700 : 700 + length]
    expected = [
        (pos, *corpus[pos][:2])
        for pos in range(len(ids))
        if ids[pos : pos + length] == ngram
    ]
    assert (
        sorted(collect_tuples(shards.occurrences(ngram))) == expected
        and len(expected) > 1
    )


def test_ngram_matches_do_not_cross_document_boundaries(shards):
    [[token_id]] = reference_token_ids(["same"])
    assert shards.occurrences([token_id, EOS_TOKEN_ID]).count() == 40
    assert shards.occurrences([EOS_TOKEN_ID, token_id]).count() == 0


def test_orphan_files_are_ignored_and_shards_are_not_overwritten(spark, shards):
    shard_bytes = next(Path(shards.folder).glob("*.wm")).read_bytes()
    Path(shards.folder, "shard-lost.wm").write_bytes(shard_bytes)
    assert shards.documents().count() == len(ROWS)
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, ROWS), shards.folder, get_tokenizer_path(), EOS_TOKEN_ID
        )


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_token_shards(
        documents(spark, []), str(tmp_path), get_tokenizer_path(), EOS_TOKEN_ID
    )
    assert shards.documents().count() == 0
    assert shards.tokens_at(spark.range(2).toDF("position")).count() == 0
