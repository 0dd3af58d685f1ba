import hashlib
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlprep.functions import text
from tests.helpers import create_df, collect_tuples

CONTENT_SCHEMA = "raw_html string, raw_text string"

# Synthetic test data covering malformed markup and edge-case characters.
EXTRACTION_CASES = [
    ("<p>a</p><p>b</p>", "z", "a b"),
    ("un<b>bold</b>", None, "un bold"),
    ("<script>x=1</script>a &amp; b", None, "x=1 a &amp; b"),
    ("1 < 2 and 3 > 2", None, "1 2"),
    ("a <> b <c", None, "a <> b <c"),
    ("<a\nhref=x>b", None, "b"),
    ("  ", " a\t\nb ", "a b"),
    (None, "<b>a</b>", "<b>a</b>"),
    ("<br/>", "z", ""),
    ("\n", "z", ""),
    (None, "\t", ""),
    ("", "", None),
    (None, None, None),
    (None, "\xa0", "\xa0"),
    (None, "a\x0b\x0cb\x1c\x85", "a b\x1c\x85"),
    ("<i>é</i>\U0001f600<", None, "é \U0001f600<"),
]


def reference_extract_text(raw_html, raw_text):
    if raw_html and raw_html.strip(" "):
        content = re.sub("<[^>]+>", " ", raw_html)
    elif raw_text and raw_text.strip(" "):
        content = raw_text
    else:
        return None
    return re.sub("[\t-\r ]+", " ", content).strip(" ")


def test_extracts_text_from_known_pages(spark):
    pages_df = create_df(
        spark, [example[:2] for example in EXTRACTION_CASES], CONTENT_SCHEMA
    )
    assert collect_tuples(pages_df.select(text.extract_text())) == [
        (example[2],) for example in EXTRACTION_CASES
    ]


def test_extraction_matches_reference_for_all_short_bracket_and_whitespace_inputs(
    spark,
):
    pages = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product("<> \na", repeat=n)
    ]
    pages_df = create_df(spark, [(page, None) for page in pages], CONTENT_SCHEMA)
    expected = [reference_extract_text(page, None) for page in pages]
    result_df = pages_df.select(
        text.extract_text().alias("text"), text.yields_text().alias("yields")
    )
    assert collect_tuples(result_df) == [
        (value, None if value is None else value != "") for value in expected
    ]


content_strategy = st.none() | st.text(
    "<<>> \t\n\r\x0b\x0ca/é\xa0 \U0001f600", max_size=14
)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.tuples(content_strategy, content_strategy), min_size=150, max_size=150)
)
def test_extraction_matches_reference_for_random_inputs(spark, pages):
    extracted_text = text.extract_text()
    result_df = create_df(spark, pages, CONTENT_SCHEMA).select(
        extracted_text.alias("text"),
        text.yields_text().alias("yields"),
        text.normalize_whitespace(extracted_text).alias("again"),
    )
    expected = [reference_extract_text(*page) for page in pages]
    assert collect_tuples(result_df) == [
        (value, None if value is None else value != "", value) for value in expected
    ]


@pytest.mark.parametrize(
    "page, length",
    [
        ("<p>" + "<" * 1_000_000, 1_000_000),
        ("<b> " * 500_000, 0),
        ("<b> " * 500_000 + "x", 1),
        ("<p>" + " \n" * 500_000 + "x", 1),
        ("\n<>" * 300_000, 899_999),
    ],
    ids=[
        "stray brackets",
        "only tags",
        "text at the very end",
        "long gap",
        "empty brackets",
    ],
)
def test_large_adversarial_pages_avoid_excessive_backtracking_and_stack_overflow(
    spark, page, length
):
    pages_df = create_df(spark, [(page, None)], CONTENT_SCHEMA)
    assert collect_tuples(
        pages_df.select(F.length(text.extract_text()), text.yields_text())
    ) == [(length, length > 0)]


def test_only_null_empty_and_spaces_are_blank(spark):
    df = create_df(
        spark, [(None,), ("",), ("  ",), ("\t",), ("\xa0",), (" a",)], "v string"
    )
    assert (
        collect_tuples(df.select(text.is_blank("v"))) == [(True,)] * 3 + [(False,)] * 3
    )


def test_hash_is_sha256_of_utf8(spark):
    values = ["hello", "", "é\U0001f600"]
    df = create_df(spark, [(value,) for value in [*values, None]], "text string")
    expected = [hashlib.sha256(value.encode()).hexdigest() for value in values]
    assert collect_tuples(df.select(text.content_hash())) == [
        (digest,) for digest in [*expected, None]
    ]


def test_media_type_strips_parameters_and_lowercases(spark):
    headers = [(" Text/HTML ; charset=x",), (";x",), ("",), (None,)]
    media_types_df = create_df(spark, headers, "content_type string").select(
        text.media_type()
    )
    assert collect_tuples(media_types_df) == [("text/html",), (None,), (None,), (None,)]


def test_fingerprint_distinguishes_null_empty_and_shifted_values(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("-", None),
        (None, "-"),
        ("1:a", ""),
    ]
    digests_df = create_df(spark, pairs * 2, "x string, y string").select(
        text.fingerprint("x", "y")
    )
    assert len(set(collect_tuples(digests_df))) == len(pairs)
