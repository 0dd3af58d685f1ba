import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlprep.llm import bpe, plans
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return plans.load_standard_vocabulary(spark)


def build_reference_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return build_reference_encoding(vocabulary)


def encode_to_bytes(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    return np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def encode_with_bpe(vocabulary: bpe.Vocabulary, texts: list[str]) -> list[bytes]:
    text_array = pa.array([text.encode() for text in texts], pa.binary())
    return bpe.encode_texts(vocabulary, text_array).to_pylist()


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, encoding):
    rows = [(n, generate_text(n, 50)) for n in range(20)] + make_edge_case_rows()
    docs = with_conflicting_columns(
        documents(spark, rows), "token_ids", "n_tokens", "decoded"
    )
    expected = Counter(
        (doc_id, token_ids, len(token_ids) // 4, (text or "").encode(), "extra")
        for doc_id, text in rows
        for token_ids in [encode_to_bytes(encoding, text)]
    )
    columns = "doc_id", "token_ids", "n_tokens", "decoded", "note"
    assert (
        collect_multiset(bpe.decode(bpe.encode(docs, vocabulary), vocabulary), *columns)
        == expected
    )
    assert (
        collect_multiset(bpe.encode(docs, vocabulary, and_decode=True), *columns)
        == expected
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("aeht's1!.=- \n\t\x1c\x85  é²漢😀", max_size=60), max_size=6))
def test_arbitrary_text_matches_tiktoken(vocabulary, encoding, texts):
    assert encode_with_bpe(vocabulary, texts) == [
        encode_to_bytes(encoding, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(30))
def test_shuffled_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)}
    )
    rng.shuffle(merged_tokens)
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    vocabulary = bpe.Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(tokens)}
    )
    texts = ["".join(rng.choices("aaabb ", k=60)) for _ in range(20)]
    assert encode_with_bpe(vocabulary, texts) == [
        encode_to_bytes(build_reference_encoding(vocabulary), t) for t in texts
    ]


def test_decode_rejects_unknown_token_ids(vocabulary):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        bpe.decode_ids(vocabulary, pa.array([(60_000).to_bytes(4, "little")]))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
