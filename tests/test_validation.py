import itertools

import pytest
from pyspark.sql import functions as F

from crawlprep import InputRefused, RowCounts, Rule
from crawlprep.operators import columns, enrich, validate
from crawlprep.operators.screening import GateFailed
from tests.helpers import (
    collect_multiset,
    make_fetch,
    create_fetches_df,
    create_df,
    collect_dicts,
    collect_tuples,
)

ALL_ERROR_CODES = (
    "doc_id_missing",
    "url_missing",
    "raw_content_missing",
    "content_length_non_positive",
    "text_empty",
)


def test_error_codes_follow_rule_order(spark):
    cases = {
        (None, "", "", "", "", 0): ALL_ERROR_CODES,
        ("doc_1", "https://a.example", "<p>text</p>", "", "text", 4): (),
        ("doc_1", "https://a.example", "", "", "", 0): ALL_ERROR_CODES[2:],
        ("d", "a.example", "", "", None, None): ("raw_content_missing", "text_empty"),
        ("d", "a.example", "<br/>", "z", "", 0): ALL_ERROR_CODES[3:],
        ("\t", "not a url", None, "z", "z", 1): (),
    }
    schema = (
        "doc_id string, url string, raw_html string, raw_text string, text string,"
        " content_length int"
    )
    validated_df = validate.validate(create_df(spark, list(cases), schema))
    assert collect_tuples(validated_df.select("validation_errors", "is_valid")) == [
        (codes, not codes) for codes in cases.values()
    ]


def test_raw_column_rules_match_text_rules(spark):
    identifiers = (None, " ", "x")
    contents = (None, "", " ", "\n", "<br>", "<>", "x")
    rows = [
        make_fetch(doc_id=doc_id, url=url, raw_html=html, raw_text=text)
        for doc_id, url, html, text in itertools.product(
            identifiers, identifiers, contents, contents
        )
    ]
    comparison_df = enrich.enrich(create_fetches_df(spark, *rows)).select(
        validate.error_codes(validate.standard_rules()).alias("on_text"),
        validate.error_codes(validate.standard_rules_on_raw()).alias("on_raw"),
        validate.passes_standard_rules().alias("passes"),
    )
    for row in collect_dicts(comparison_df):
        assert row["on_raw"] == row["on_text"]
        assert row["passes"] is (not row["on_text"])


def test_extra_rules_follow_standard_rules_and_null_conditions_pass(spark):
    fetches_df = create_fetches_df(
        spark, make_fetch(None, "never", url="a b"), make_fetch("d", content_type=None)
    )
    not_html = Rule("not_html", F.col("content_type") != "text/html")
    extra_rules = [validate.url_malformed(), validate.fetch_date_missing(), not_html]
    assert collect_multiset(
        enrich.enrich_and_validate(fetches_df, extra_rules), "validation_errors"
    ) == {
        ("doc_id_missing", "url_malformed", "fetch_date_missing"): 1,
        (): 1,
    }


def test_error_lists_all_missing_columns_in_order(spark):
    with pytest.raises(
        InputRefused, match="^Missing required columns: url, fetch_timestamp, http"
    ):
        columns.prepare_input(create_df(spark, [(1, "x")], "doc_id bigint, URL string"))


def test_requires_at_least_one_content_column(spark):
    with pytest.raises(ValueError, match="raw_html or raw_text is needed"):
        columns.prepare_input(
            create_fetches_df(spark, make_fetch()).drop("raw_html", "raw_text")
        )


def test_filter_successful_drops_non_integer_status_strings(spark):
    statuses = ["200", " 200 ", "200 OK", "200.5", "timeout", "", None]
    statuses_df = create_df(
        spark, [(status,) for status in statuses], "http_status string"
    )
    assert collect_multiset(enrich.filter_successful(statuses_df)) == {
        "200": 1,
        " 200 ": 1,
    }


@pytest.mark.parametrize("unused", ["int", "void"])
def test_accepts_binary_html_with_null_non_string_raw_text(spark, unused):
    input_df = create_fetches_df(spark, make_fetch(text="é")).withColumns(
        {
            "raw_html": F.col("raw_html").cast("binary"),
            "raw_text": F.lit(None).cast(unused),
        }
    )
    assert collect_multiset(enrich.documents(input_df), "text", "content_length") == {
        ("é", 1): 1
    }


def test_cast_to_standard_types_converts_epoch_seconds_to_iso_timestamp(spark):
    schema = (
        "doc_id bigint, url string, fetch_timestamp bigint, http_status string,"
        " content_type string, raw_text string"
    )
    input_df = create_df(spark, [(7, "u", 86_401, " 200", None, "t")], schema)
    assert collect_tuples(columns.cast_to_standard_types(input_df)) == [
        ("7", "u", "1970-01-02T00:00:01", 200, None, None, "t")
    ]


@pytest.mark.parametrize(
    "counts, complaint",
    [
        (RowCounts(5, 3, 0, 1), "null doc_id"),
        (RowCounts(2, 3, 0, 0), "from 2 input rows"),
    ],
)
def test_each_invariant_is_enforced(counts, complaint):
    with pytest.raises(GateFailed, match=complaint):
        counts.enforce()
