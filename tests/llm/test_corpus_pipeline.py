"""End-to-end tests for the corpus pipeline. All toxic text is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from crawlprep.llm import bpe, plans
from tests.helpers import collect_multiset, create_df
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(1, 60)
QUESTION = generate_text(2, 30)


def write_tables(spark, workspace, docs) -> str:
    workspace.save(docs, "documents.parquet")
    workspace.save(
        create_df(spark, [(1, QUESTION)], "item_id long, text string"),
        "benchmark.parquet",
    )
    workspace.save(
        create_df(spark, [(1, 0), (2, 1)], "doc_id long, toxic int"), "labels.parquet"
    )
    return workspace.root


def test_each_stage_consumes_previous_stage_output(spark, workspace):
    clean_text = generate_text(3, 200)
    shared_text = generate_text(4, 200)
    rows = [
        (1, clean_text),
        (2, f"{shared_text} idiot moron scum"),
        (3, shared_text),
        (4, apply_random_edits(clean_text, 1, 1)),
        (5, f"{generate_text(5, 90)}({PASSAGE})"),
        (6, f"{generate_text(6, 90)}[{PASSAGE}]"),
        (7, f"{generate_text(7, 90)} {QUESTION}"),
        (8, None),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "cast(length(text) AS long) AS n_chars"
    )
    tokens_df = corpus_pipeline.run(spark, write_tables(spark, workspace, docs))
    expected_texts = {
        1: clean_text,
        3: shared_text,
        5: rows[4][1],
        6: f"{generate_text(6, 90)}[]",
    }
    expected = [
        (doc_id, text.encode(), len(text)) for doc_id, text in expected_texts.items()
    ]
    decoded_df = bpe.decode(tokens_df, plans.load_standard_vocabulary(spark))
    assert collect_multiset(decoded_df, "doc_id", "decoded", "n_chars") == Counter(
        [*expected, (8, b"", None)]
    )


@pytest.mark.parametrize(
    "rows, kept",
    [
        (
            make_edge_case_rows(),
            [9001, 9002, 9003, 9004, 9006, 9007, 9008, 9009, 9009, None, None, -5],
        ),
        ([], []),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, workspace, rows, kept):
    output_columns = (
        "toxicity",
        "component_id",
        "removed_spans",
        "kept",
        "contaminated",
        "n_tokens",
    )
    docs = with_conflicting_columns(documents(spark, rows), *output_columns)
    data_dir = write_tables(spark, workspace, docs)
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = workspace.save(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
    assert collect_multiset(
        corpus_pipeline.tokenize(spark, docs, data_dir), "doc_id"
    ) == Counter(kept)
