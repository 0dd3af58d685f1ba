import gzip
import json

import pytest
from pyspark.sql import functions as F

from crawlprep import DatedTable, InputRefused, Rule, curate, read_fetches
from crawlprep.reports.inputs import field_types
from crawlprep.sources import jsonl
from crawlprep.sources.fetches import detect_format
from crawlprep.streaming.curation import ingest_jsonl
from crawlprep.streaming.sources import stream_lines
from tests.helpers import collect_multiset, make_fetch, collect_dicts

# Synthetic test data: truncated records and log noise.
MALFORMED_LINES = [
    '{"doc_id": "cut", "url": "https://a.exa',
    "worker 3 resumed",
    "12",
    "null",
    '"text"',
]


def write_lines(path, lines):
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_flags_malformed_lines_without_affecting_adjacent_records(spark, tmp_path):
    lines = [
        line
        for malformed in MALFORMED_LINES
        for line in (malformed, '{"doc_id": "ok"}', "", " \t")
    ]
    parsed_df = jsonl.scan_jsonl(
        spark, write_lines(tmp_path / "a.jsonl", [*lines, "{}"])
    )
    assert collect_multiset(parsed_df, "doc_id", "url", "is_broken") == {
        (None, None, True): len(MALFORMED_LINES),
        ("ok", None, False): len(MALFORMED_LINES),
        (None, None, False): 1,
    }


def test_reads_fields_by_exact_key_regardless_of_type(spark, tmp_path):
    lines = [
        '{"http_status": "200", "doc_id": 12345678901234567890123, "extra": {"url": "inner"}}',
        r'{"http_status": "200 OK", "doc_id": " é\n", "URL": "upper", "url": null}',
    ]
    parsed_df = jsonl.scan_jsonl(spark, write_lines(tmp_path / "a.jsonl", lines))
    assert collect_multiset(parsed_df, "doc_id", "url", "http_status", "is_broken") == {
        ("12345678901234567890123", None, 200, False): 1,
        (" é\n", None, None, False): 1,
    }


def test_accepts_nan_and_single_quoted_json(spark, tmp_path):
    lines = ['{"doc_id": "a", "score": NaN}', "{'doc_id': 'a'}"]
    parsed_df = jsonl.scan_jsonl(spark, write_lines(tmp_path / "a.jsonl", lines))
    assert collect_multiset(parsed_df, "doc_id", "is_broken") == {("a", False): 2}


def test_rejects_input_when_required_key_is_missing_from_all_lines(spark, tmp_path):
    record = {
        key: value for key, value in make_fetch().items() if key != "content_type"
    }
    with pytest.raises(InputRefused, match="Missing required columns: content_type"):
        read_fetches(spark, write_lines(tmp_path / "a.jsonl", [json.dumps(record)]))


def test_rejects_empty_input_to_avoid_overwriting_table(spark, tmp_path):
    with pytest.raises(InputRefused, match="Missing required columns"):
        read_fetches(spark, write_lines(tmp_path / "a.jsonl", ["", " "]))


def test_accepts_required_key_only_on_last_line_even_if_null(spark, tmp_path):
    record = {
        key: value for key, value in make_fetch().items() if key != "content_type"
    }
    lines = [json.dumps(record)] * 1_500 + ['{"content_type": null}']
    assert (
        read_fetches(spark, write_lines(tmp_path / "a.jsonl", lines)).count() == 1_501
    )


def test_compressed_input_preserves_extra_keys_in_source_line(spark, tmp_path):
    line = json.dumps(make_fetch(attempt=3))
    (tmp_path / "a.jsonl.gz").write_bytes(gzip.compress(f"{line}\n".encode()))
    [row] = collect_dicts(read_fetches(spark, str(tmp_path)))
    assert (row["doc_id"], row["source_line"]) == ("d", line)


@pytest.mark.parametrize(
    "path, wanted",
    [
        ("a.PARQUET", "parquet"),
        ("a.parquet/", "parquet"),
        ("a.jsonl", "jsonl"),
        ("a", "jsonl"),
    ],
)
def test_detects_format_from_file_extension(path, wanted):
    assert detect_format(path) == wanted


def test_parses_lines_with_very_large_values(spark, tmp_path):
    large_page_line = json.dumps(make_fetch("long", text="x" * 21_000_000))
    long_number = "7" * 2_000
    nested_json = "[" * 1_100 + "]" * 1_100
    extreme_values_line = (
        json.dumps(make_fetch("odd"))[:-1]
        + f', "n": {long_number}, "deep": {nested_json}}}'
    )
    (tmp_path / "in").mkdir()
    write_lines(tmp_path / "in" / "a.jsonl", [large_page_line])
    assert curate(spark, f"{tmp_path}/in", f"{tmp_path}/out").output_rows == 1
    lines_df = jsonl.read_lines(spark, f"{tmp_path}/in").selectExpr(
        "line", "'a' AS file_name"
    )
    assert (
        collect_multiset(field_types(lines_df), "field", "json_type")[
            "raw_html", "string"
        ]
        == 1
    )

    write_lines(tmp_path / "in" / "b.jsonl", [extreme_values_line])
    table = DatedTable(spark, f"{tmp_path}/streamed")
    paths = (
        f"{tmp_path}/{name}"
        for name in ("quarantine", "broken", "accounts", "checkpoint")
    )
    ingest_jsonl(
        stream_lines(spark, f"{tmp_path}/in"), table, *paths
    ).awaitTermination()
    assert collect_multiset(table.read(), "doc_id", "content_length") == {
        ("long", 21_000_000): 1,
        ("odd", 5): 1,
    }


def test_declared_extra_keys_become_columns_available_to_rules(spark, tmp_path):
    rows = [
        make_fetch("a", site_id=7, tags=["x"]),
        make_fetch("b", site_id="8"),
        make_fetch("c", site_id="?"),
    ]
    curate(
        spark,
        write_lines(tmp_path / "a.jsonl", map(json.dumps, rows)),
        f"{tmp_path}/out",
        f"{tmp_path}/quarantine",
        rules=[Rule("blocked_site", F.col("site_id").isin(7, 8))],
        extra_fields="site_id bigint, tags array<string>",
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_multiset(quarantine_df, "doc_id", "site_id", "tags") == {
        ("a", 7, ("x",)): 1,
        ("b", 8, None): 1,
    }
