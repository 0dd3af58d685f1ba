from collections import Counter

import pytest

from crawlprep.llm import decontamination
from crawlprep.llm.decontamination import find_contamination, without_contaminated
from tests.helpers import collect_multiset, create_df, get_physical_plan
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
COLUMNS = "doc_id", "n_words", "n_hit", "items", "contaminated"

BENCHMARK_ITEMS = [
    (10, generate_text(1, 40)),
    (9, generate_text(1, 20)),
    (9, generate_text(1, 20)),
    (2, "Two, words!"),
    (3, generate_text(3, 13)),
    (4, generate_text(4, 7)),
    (5, generate_text(5, 30, vocabulary=2)),
    (6, None),
    (7, "?!"),
    (None, generate_text(8, 15)),
]


def reference_decontamination(rows, items) -> Counter:
    ngram_index = {}
    for item_id, text in items:
        tokens = words(text, WORD_PATTERN)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + 13]), set()).add(
                item_id
            )
    results = Counter()
    for doc_id, text in rows:
        tokens = words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        results[
            doc_id,
            len(tokens),
            len(hit_positions),
            tuple(sorted(matched_ids)),
            is_contaminated,
        ] += 1
    return results


def make_contaminated_rows():
    item_texts = [text for _, text in BENCHMARK_ITEMS if text]
    texts = [
        f"{generate_text(n, 9 * n)}-{apply_random_edits(item_texts[n % len(item_texts)], n, n % 3)}."
        for n in range(45)
    ]
    texts += [
        generate_text(1, 12),
        generate_text(1, 13).replace("ka", "KA"),
        generate_text(3, 13).replace("É", "é"),
    ]
    texts += [
        f"{generate_text(3, 13)} {generate_text(60, length)}" for length in (247, 248)
    ]
    return list(enumerate([*texts, generate_text(70, 9_000, vocabulary=2)]))


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, items, "item_id long, text string")


def test_hits_match_brute_force_on_edge_case_rows(spark):
    rows = make_contaminated_rows() + make_edge_case_rows()
    docs = with_conflicting_columns(
        documents(spark, rows), "n_words", "items", "window", "item_id"
    )
    result_df = find_contamination(docs, create_benchmark_df(spark))
    assert collect_multiset(result_df, *COLUMNS) == reference_decontamination(
        rows, BENCHMARK_ITEMS
    )
    assert set(collect_multiset(result_df, "window")) == {"extra"}
    assert "Python" not in get_physical_plan(result_df)


def test_hits_match_brute_force_when_benchmark_is_too_large_to_broadcast(
    spark, as_if_large
):
    rows = make_contaminated_rows()[:-1]
    result_df = find_contamination(
        documents(spark, rows), create_benchmark_df(spark), shingle_words=2
    )
    assert collect_multiset(result_df, *COLUMNS) == reference_decontamination(
        rows, BENCHMARK_ITEMS
    )


def test_template_shared_by_many_items_does_not_cause_join_fanout(spark, monkeypatch):
    template = generate_text(50, 190)
    join_counts = []
    original_verify = decontamination._verified

    def verify_spy(occurrences, prefixes):
        join_counts.append(occurrences.join(prefixes, "shingle").count())
        return original_verify(occurrences, prefixes)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    items = [(n, f"{template} {generate_text(100 + n, 15)}") for n in range(1_000)]
    rows = [(1, f"{generate_text(51, 250)} {items[7][1]}"), (2, generate_text(52, 99))]
    result_df = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_multiset(result_df, *COLUMNS) == reference_decontamination(
        rows, items
    )
    assert join_counts == [190 + 15 - 12]


def test_filtering_does_not_shuffle_documents(spark, workspace):
    docs = workspace.save(documents(spark, make_contaminated_rows()[:9]))
    assert "hashpartitioning" not in get_physical_plan(
        without_contaminated(docs, create_benchmark_df(spark))
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_drops_only_contaminated_rows(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    docs = with_conflicting_columns(
        documents(spark, [(1, generate_text(3, 13)), (2, "clean"), (3, None)]), "n_hit"
    )
    clean_df = without_contaminated(docs, create_benchmark_df(spark))
    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "doc_id", "n_hit") == Counter(
        [(2, "extra"), (3, "extra")]
    )


def test_handles_empty_input(spark):
    assert (
        find_contamination(documents(spark, []), create_benchmark_df(spark)).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert collect_multiset(result_df, *COLUMNS) == Counter([(1, 2, 0, (), False)])
