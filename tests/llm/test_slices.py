"""Test that chunk-level functions return the same result for an Arrow slice and a copy of it."""

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from crawlprep.llm.batches import binary_parts, chunk_slices
from crawlprep.llm.text_features import measure
from crawlprep.llm.toxicity import iter_normalized_words
from crawlprep.llm.words import hash_words, split_words
from tests.llm.corpora import generate_text, words

TEXTS = [
    "a b c",
    "D e",
    "",
    " \t",
    "f G\nh  i",
    generate_text(1, 50),
    "É\x1cx\vY",
    "j k ",
]
TEXTS += [" ".join(map("".join, product(["x" * 8, "Y" * 8, "y", "\0", ""], repeat=3)))]
BATCH = pa.array([text.encode() for text in TEXTS])
SLICES = [slice(*bounds) for bounds in combinations(range(len(TEXTS) + 1), 2)]


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()], ids=str)
def test_split_words_matches_regex_on_every_slice(kind):
    for batch_slice in SLICES:
        result = split_words(BATCH.cast(kind)[batch_slice])
        hashes = np.split(result.hashes[result.codes], result.offsets[1:-1])
        assert [word_hashes.tolist() for word_hashes in hashes] == [
            [xxhash.xxh3_64_intdigest(word.encode()) for word in words(text)]
            for text in TEXTS[batch_slice]
        ]


def test_words_map_one_to_one_to_hashes_across_slices():
    pairs = set()
    for batch_slice in SLICES:
        hashes, offsets = hash_words(BATCH[batch_slice])
        for text, word_hashes in zip(
            TEXTS[batch_slice], np.split(hashes, offsets[1:-1]), strict=True
        ):
            pairs.update(zip(words(text), word_hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})


@pytest.mark.parametrize(
    "work",
    [
        binary_parts,
        measure,
        lambda texts: list(iter_normalized_words(texts)),
        lambda texts: list(chunk_slices(texts, 8)),
    ],
    ids=["bytes", "features", "folding", "chunks"],
)
def test_slice_and_copy_produce_same_result(work):
    for batch_slice in SLICES:
        np.testing.assert_equal(
            work(BATCH[batch_slice]), work(pa.array(BATCH[batch_slice].to_pylist()))
        )
