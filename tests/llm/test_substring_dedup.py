import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlprep.llm.substring_dedup import (
    SkewThresholds,
    remove_duplicate_spans,
    deduplicate_substrings,
)
from crawlprep.llm.suffix_sort import adjacent_common_prefixes, sort_suffixes
from tests.helpers import collect_multiset, collect_dicts
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def reference_substring_dedup(rows, length) -> Counter:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    results = Counter()
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results[
            doc_id,
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        ] += 1
    return results


def collect_dedup_results(result_df) -> Counter:
    return Counter(
        (
            row["doc_id"],
            tuple((s["start"], s["end"]) for s in row["removed_spans"]),
            row["kept"],
        )
        for row in collect_dicts(result_df)
    )


def make_overlapping_texts():
    base_text = generate_text(1, 400)
    passage = generate_text(2, 25)
    texts = [apply_random_edits(base_text, n, n % 7) for n in range(25)]
    texts += [
        f"{generate_text(n, n % 9)} {passage[: 30 + 3 * n]}{generate_text(50 + n, 5)}"
        for n in range(60)
    ]
    texts += [generate_text(n, 150, vocabulary=2) for n in range(15)] + [
        "ab" * n for n in range(20, 30)
    ]
    texts += [
        f"{generate_text(7, 30)} {generate_text(7, 30)}",
        passage[:49],
        passage[49:],
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 97, 255]), max_size=120), st.integers(1, 30))
def test_two_stage_sorting_orders_all_suffixes(values, depth):
    data = np.array(values, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    prefixes = [
        bytes(values[start:]).ljust(depth, b"\0")[:depth] for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(values)))
    assert prefixes == sorted(prefixes)
    assert adjacent_common_prefixes(data, suffix_array, depth).tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def test_span_removal_matches_brute_force_on_edge_cases(spark):
    rows = make_overlapping_texts() + make_edge_case_rows()
    result_df = remove_duplicate_spans(
        with_conflicting_columns(documents(spark, rows), "kept", "removed_spans")
    )
    assert collect_dedup_results(result_df) == reference_substring_dedup(rows, 50)
    assert set(collect_multiset(result_df, "note")) == {"extra"}


@pytest.mark.parametrize(
    "length, spread",
    [(50, SkewThresholds(4, 20)), (50, SkewThresholds(1, 1)), (17, SkewThresholds())],
)
def test_block_size_and_skew_thresholds_do_not_affect_results(spark, length, spread):
    rows = make_overlapping_texts()
    result_df = remove_duplicate_spans(
        documents(spark, rows), length, block_bytes=9_000, spread=spread
    )
    assert collect_dedup_results(result_df) == reference_substring_dedup(rows, length)


def test_heavily_duplicated_row_behaves_like_single_row(spark):
    rows = (
        make_overlapping_texts()
        + [(40, f"{generate_text(1, 60)} {generate_text(9, 60)}")] * 60
    )
    rows.append((500, generate_text(9, 60)))
    assert collect_dedup_results(
        remove_duplicate_spans(documents(spark, rows), block_bytes=9_000)
    ) == reference_substring_dedup(rows, 50)


def test_deduplicated_text_is_valid_utf8(spark):
    shared_text = "0123456789" * 5
    rows = [
        (1, f"{shared_text}é"),
        (2, f"x{shared_text}è!"),
        (3, shared_text),
        (4, None),
    ]
    deduplicated_df = deduplicate_substrings(
        with_conflicting_columns(documents(spark, rows), "kept")
    )
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[0], (2, "x!"), (3, ""), (4, None)]
    )
    assert set(collect_multiset(deduplicated_df, "kept")) == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0
