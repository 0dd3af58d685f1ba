"""Test each plan against a pure-Python reference, using a multi-chunk batch with a very long text."""

import hashlib
import math
import shutil
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from crawlprep.llm import plans, quality
from crawlprep.llm.labels import in_fold, select_labelled_examples
from crawlprep.llm.text_features import FEATURES, measure
from crawlprep.llm.toxicity import normalize_words
from crawlprep.sources.fetches import read_table
from tests.helpers import collect_multiset, collect_dicts, collect_tuples
from tests.llm import test_decontamination, test_substring_dedup
from tests.llm.corpora import generate_text, words
from tests.llm.test_bpe import encode_to_bytes, build_reference_encoding
from tests.llm.test_collocations import reference_collocations
from tests.llm.test_jaccard_join import (
    meets_jaccard_threshold,
    find_connected_components,
    get_shingles,
)
from tests.llm.test_suffix_tree_lm import END, ReferenceModel
from tests.llm.test_token_shards import reference_token_ids


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> str:
    """Copy the test tables, inserting a synthetic text over 8 MiB midway through the documents."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{data_dir}/{name}.parquet", tables_dir)
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    benchmark_text = pq.read_table(f"{data_dir}/benchmark.parquet")["text"][0].as_py()
    text = (
        f"{generate_text(1, 20_000, 10**14)}\n" * 14
        + f"{rows[0]['text']} {benchmark_text} idiot"
    )
    assert len(text.encode()) > 8 * 2**20
    rows.insert(len(rows) // 2, {"doc_id": 10**6, "text": text})
    pq.write_table(pa.Table.from_pylist(rows), tables_dir / "documents.parquet")
    return str(tables_dir)


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(
        collect_tuples(
            pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_near_duplicate_components(spark, folder, texts):
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }
    components = find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in candidate_pairs
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 80)
        ],
    )
    expected = Counter(
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )
    assert collect_multiset(plans.near_duplicate_components(spark, folder)) == expected


def test_toxicity_scores(spark, folder, texts):
    docs_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    lexicon = plans.train_lexicon(docs_df, labels_df)

    def find_spans(phrase: str, normalized_text: str) -> set[tuple[int, int]]:
        pattern = (
            f" {' '.join(normalize_words(phrase))}{'' if phrase.endswith('*') else ' '}"
        )
        spans = set()
        for spelling in (pattern, pattern.replace("l", "i")):
            offset = -1
            while (offset := normalized_text.find(spelling, offset + 1)) >= 0:
                spans.add((offset, offset + len(pattern)))
        return spans

    for row in collect_dicts(plans.toxicity_scores(spark, folder)):
        tokens = normalize_words(texts[row["doc_id"]])
        normalized_text, max_weight_by_start = f" {' '.join(tokens)} ", {}
        exception_spans = {
            span
            for phrase in lexicon.exceptions
            for span in find_spans(phrase, normalized_text)
        }
        for term, weight in sorted(lexicon.terms.items(), key=lambda item: item[1]):
            for start, end in find_spans(term, normalized_text):
                if not any(
                    span_start <= start and end <= span_end
                    for span_start, span_end in exception_spans
                ):
                    max_weight_by_start[start] = weight
        score = lexicon.score(sum(max_weight_by_start.values()), len(tokens))
        assert row["score"] == pytest.approx(score)
        assert (row["held_out"], row["predicted"]) == (
            assign_fold(row["doc_id"], 4) == 2,
            score >= 0.3,
        )


def test_shard_assignments(spark, folder, texts):
    def select_by_rendezvous_hash(
        doc_id: int, parent: str, weights: dict[int, int]
    ) -> int:
        doc_hash = xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
        hashes = {
            child: xxhash.xxh64_intdigest(f"{parent}{child}".encode(), doc_hash)
            for child in weights
        }
        return max(
            weights,
            key=lambda child: math.log(((hashes[child] >> 12) + 0.5) / 2**52)
            / weights[child],
        )

    slots_by_shard = defaultdict(list)
    for row in collect_dicts(plans.shard_assignments(spark, folder)):
        doc_id, content = row["doc_id"], texts[row["doc_id"]].encode()
        region = select_by_rendezvous_hash(doc_id, "", {0: 8, 1: 8})
        rack = select_by_rendezvous_hash(doc_id, f"{region}/", {0: 4, 1: 4})
        first_shard = 8 * region + 4 * rack
        shard = select_by_rendezvous_hash(
            doc_id,
            f"{region}/{rack}/",
            dict.fromkeys(range(first_shard, first_shard + 4), 1),
        )
        grown_shard = (
            16
            if select_by_rendezvous_hash(doc_id, "", {0: 8, 1: 8, 2: 1}) == 2
            else shard
        )
        assert (row["shard"], row["grown_shard"]) == (shard, grown_shard)
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        slots_by_shard[shard].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, slots_by_shard.values())) == len(texts)


def test_quality_scores(spark, folder, texts):
    docs_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    examples = select_labelled_examples(
        docs_df, labels_df.filter(~in_fold(5, 0)), "quality"
    )
    model = quality.fit_quality_model(examples)
    for row in collect_dicts(plans.quality_scores(spark, folder)):
        text = texts[row["doc_id"]]
        (feature_values,), tokens = measure(pa.array([text.encode()])), words(text)
        expected_features = {
            "words": len(tokens),
            "distinct_word_share": len(set(tokens)) / len(tokens),
            "top_word_share": max(Counter(tokens).values()) / len(tokens),
            "stuttered_word_share": sum(map(str.__eq__, tokens, tokens[1:]))
            / len(tokens),
        }
        assert {
            name: feature_values[FEATURES.index(name)] for name in expected_features
        } == pytest.approx(expected_features)
        contributions = [
            term.table[
                tuple(
                    (bin_edges < feature_values[f]).sum()
                    for f, bin_edges in zip(term.features, term.cuts)
                )
            ]
            for term in model.terms
        ]
        assert row["score"] == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(contributions)))
        )
        weakest_term = model.terms[contributions.index(min(contributions))]
        assert row["weakest_term"] == " x ".join(
            FEATURES[f] for f in weakest_term.features
        )


def test_nearest_neighbours(spark, larger_data_dir):
    table = pq.read_table(f"{larger_data_dir}/embeddings.parquet").to_pydict()
    ids = np.array(table["vec_id"])
    embeddings = np.array(table["embedding"], float)
    neighbours = collect_tuples(plans.nearest_neighbours(spark, larger_data_dir))
    hits = 0
    for query_id, _, neighbour_id, score in neighbours:
        distances = np.linalg.norm(embeddings - embeddings[ids == query_id], axis=1)
        assert [score] == pytest.approx(distances[ids == neighbour_id], rel=1e-12)
        hits += neighbour_id in ids[np.argsort(distances)[1:11]]
    assert hits >= 0.9 * len(neighbours) and len(neighbours) == 10 * np.count_nonzero(
        ids % 100 == 0
    )


def test_token_round_trip(spark, folder, texts):
    encoding = build_reference_encoding(plans.load_standard_vocabulary(spark))
    packed_ids = {
        doc_id: encode_to_bytes(encoding, text) for doc_id, text in texts.items()
    }
    assert collect_multiset(plans.token_round_trip(spark, folder)) == Counter(
        (i, len(packed_ids[i]) // 4, sha256(packed_ids[i]), sha256(text.encode()))
        for i, text in texts.items()
    )


def test_language_model_scores(spark, folder, texts):
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2]
    )
    scored_rows = collect_dicts(plans.language_model_scores(spark, folder))
    train_tokens = reference.tokens.total()
    assert sorted(row["doc_id"] for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        text = texts[row["doc_id"]]
        tokens = [*words(text), END]
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), train_tokens)
        assert row["n_known"] == sum(token in reference.tokens for token in tokens)
        assert row["base_score"] == pytest.approx(reference.score(text, 0), rel=1e-9)
        assert row["score"] == pytest.approx(reference.score(text, 3), rel=1e-9)


def test_repeated_passages(spark, folder, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert collect_multiset(plans.repeated_passages(spark, folder)) == Counter(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, spans, retained_bytes in test_substring_dedup.reference_substring_dedup(
            texts.items(), 50
        )
    )


def test_benchmark_contamination(spark, folder, texts):
    benchmark_items = collect_tuples(pq.read_table(f"{folder}/benchmark.parquet"))
    assert collect_multiset(plans.benchmark_contamination(spark, folder)) == Counter(
        (*counts, len(ids), sha256(",".join(ids).encode()), verdict)
        for *counts, ids, verdict in test_decontamination.reference_decontamination(
            texts.items(), benchmark_items
        )
    )


def test_stored_token_ids(spark, folder, texts):
    doc_ids = sorted(texts)
    token_arrays = [
        np.array([*token_ids, 2], "<u4")
        for token_ids in reference_token_ids([texts[i] for i in doc_ids])
    ]
    expected = zip(
        doc_ids,
        np.cumsum([0, *map(len, token_arrays)]),
        map(len, token_arrays),
        map(zlib.crc32, token_arrays),
    )
    assert sorted(collect_tuples(plans.stored_token_ids(spark, folder))) == list(
        expected
    )


def test_top_collocations(spark, folder):
    rows = collect_tuples(
        pq.read_table(f"{folder}/documents.parquet", columns=["lang", "text"])
    )
    result_df = plans.top_collocations(spark, folder)
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert sorted(collect_tuples(result_df)) == reference_collocations(rows)
