"""Test that schema inference maps JSON keys to typed columns, whichever line they first appear on."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from crawlprep import (
    DatedTable,
    Rule,
    curate,
    read_fetches,
    read_quarantine,
    standard_rules,
)
from crawlprep.jobs.loads import load_delivery
from crawlprep.plans import curation
from crawlprep.schema import DERIVED_COLUMNS, DOCUMENT_SCHEMA, STANDARD_COLUMNS
from crawlprep.sources.inference import infer_fields
from crawlprep.sources.jsonl import assign_column_names
from tests.helpers import (
    collect_multiset,
    make_fetch,
    create_df,
    collect_dicts,
    collect_tuples,
)


def create_lines_df(spark, *lines):
    rows = [(line if isinstance(line, str) else json.dumps(line),) for line in lines]
    return create_df(spark, rows, "line string").repartition(3)


def drop(directory, *lines, name="drop.jsonl") -> str:
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    (directory / name).write_text("".join(f"{text}\n" for text in serialized_lines))
    return str(directory / name)


@pytest.fixture
def quarantine_of(spark, tmp_path):
    def curate_and_read_quarantine(*lines, rules=None, **options):
        rules = rules or [*standard_rules(), Rule("held", F.lit(True))]
        paths = drop(tmp_path, *lines), f"{tmp_path}/out", f"{tmp_path}/quarantine"
        curate(spark, *paths, rules=rules, **options)
        return read_quarantine(spark, paths[-1])

    return curate_and_read_quarantine


def generate_json_value(rng: random.Random, key: str, depth: int):
    """Generate a value, usually of the type encoded in the key, so some types merge and others conflict."""
    type_code = key[0] if rng.random() < 0.98 else rng.choice("nifbsao")
    if type_code in "ao" and not depth or rng.random() < 0.1:
        return None
    if type_code == "a":
        return [
            generate_json_value(rng, key[1:] or "i", depth - 1)
            for _ in range(rng.randrange(3))
        ]
    if type_code == "o":
        keys = rng.sample(
            ["i", "f", "b", "s", "n", "ai", "aaf", "ao", "o", "o.2", "s `x`"], 3
        )
        return {name: generate_json_value(rng, name, depth - 1) for name in keys}
    return {"i": 7, "f": rng.choice([1, 1.0, 2.5]), "b": True, "s": "007", "n": None}[
        type_code
    ]


@pytest.mark.parametrize("seed", range(4))
def test_types_and_values_match_spark_json_reader(spark, tmp_path, seed):
    rng = random.Random(seed)
    records = (
        make_fetch(f"d{n}", o=generate_json_value(rng, "o", 4)) for n in range(12)
    )
    path = drop(
        tmp_path, *(json.dumps(record, separators=(",", ":")) for record in records)
    )
    expected_df = spark.read.json(path).drop(*STANDARD_COLUMNS[1:])
    actual_df = read_fetches(spark, path).drop(*STANDARD_COLUMNS[1:], "source_line")
    assert dict(actual_df.dtypes) == dict(expected_df.dtypes)
    assert collect_dicts(actual_df.orderBy("doc_id")) == collect_dicts(
        expected_df.orderBy("doc_id")
    )


def test_infers_narrowest_common_type(spark):
    values_by_type = {
        "bigint": [1, None, -(2**63)],
        "decimal(38,0)": [1, 10**30],
        "double": [1, 10**30, 1.0, 1e-40],
        "boolean": [True, None],
        "array<string>": [[], None],
        "array<array<double>>": [[[1], []], [None, [0.5]]],
        "struct<a:bigint,b:string>": [{}, {"a": 1}, {"b": {}}],
        "map<string,string>": [{"ETag": 1}, {"etag": 1}],
        "string": [1, "1"],
    }
    records = [
        {dtype: value} for dtype, values in values_by_type.items() for value in values
    ]
    # Synthetic lines that are not valid JSON objects; their keys must not affect the schema.
    malformed_lines = ['{"cut": 1, "off', "noise", '[{"listed": 1}]', "12"]
    schema = infer_fields(create_lines_df(spark, *records, *malformed_lines)).struct()
    assert {field.name: field.dataType.simpleString() for field in schema} == {
        k: k for k in values_by_type
    }


def test_schema_stays_bounded_with_high_cardinality_keys(spark):
    records = [
        {"common": 1, f"id{n}": 1, "seen": {f"u{n}": {"at": n}}} for n in range(300)
    ]
    inferred = infer_fields(
        create_lines_df(spark, *records, {"url": "rare"}), ["url"], max_members=4
    )
    assert (
        list(inferred.members) == ["url", "common", "seen", "id0"] and inferred.is_wide
    )
    assert inferred.members["seen"].data_type() == MapType(StringType(), StringType())


@pytest.mark.parametrize("bound", [{"max_depth": 2}, {"max_fields": 2}], ids=str)
def test_fields_beyond_inference_limits_remain_json_strings(spark, bound):
    inferred = infer_fields(create_lines_df(spark, {"a": {"b": {"c": 1}}}), **bound)
    assert inferred.struct().simpleString() == "struct<a:struct<b:string>>"


def test_key_only_on_last_line_becomes_typed_column(spark, quarantine_of, tmp_path):
    last_record = make_fetch(
        "last", attempt=3, headers={"etag": "0042", "vary": ["b", "a"]}
    )
    rules = [*standard_rules(), Rule("too_many_attempts", F.col("attempt") > 2)]
    quarantine_df = quarantine_of(
        *[make_fetch()] * 3_000, make_fetch(None), last_record, rules=rules
    )
    extra_columns = "attempt", "headers", "source_line"
    assert (
        tuple(quarantine_df.columns)
        == STANDARD_COLUMNS + extra_columns + DERIVED_COLUMNS
    )
    assert collect_multiset(
        quarantine_df, "attempt", "headers.etag", "headers.vary", "validation_errors"
    ) == {
        (None, None, None, ("doc_id_missing",)): 1,
        (3, "0042", ("b", "a"), ("too_many_attempts",)): 1,
    }
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert (sorted(output_df.columns), output_df.count()) == (
        sorted(DOCUMENT_SCHEMA.names),
        3_000,
    )


@pytest.mark.parametrize(
    "extras", [{}, {"headers": None}, {"headers": {}}, {"headers": {"x": 1}}]
)
def test_rule_on_missing_key_passes_with_warning(quarantine_of, extras):
    rules = [
        *standard_rules(),
        Rule("retried", F.col("attempt") > 2),
        Rule("weak", F.expr("headers.etag LIKE 'W/%' OR fetch_date > current_date")),
        Rule("varies", F.col("headers")["vary"][0] == "cookie"),
    ]
    with pytest.warns(UserWarning, match="No line has") as caught_warnings:
        quarantine_df = quarantine_of(
            make_fetch(**extras), make_fetch(None, **extras), rules=rules
        )
    assert len([w for w in caught_warnings if "No line has" in str(w.message)]) == 3
    assert collect_tuples(
        quarantine_df.select("attempt", "headers.etag", "validation_errors")
    ) == [(None, None, ("doc_id_missing",))]


def test_quarantine_preserves_keys_with_conflicting_or_special_names(quarantine_of):
    extras = {
        "URL": 1,
        "text": 2,
        "text_2": 3,
        "Tag": 4,
        "tag": 5,
        "": 6,
        "a.b `c`": 7,
        "line": 8,
    }
    rules = [Rule("renamed", F.col("text_3") == 2), *standard_rules()]
    [row] = collect_dicts(
        quarantine_of(make_fetch() | extras | {"_facts": 9, "_record": 10}, rules=rules)
    )
    column_names = [*assign_column_names(list(extras)), "_facts", "_record"]
    assert column_names[:6] == ["URL_2", "text_3", "text_2", "Tag", "tag_2", "_2"]
    assert [row[name] for name in column_names] == list(range(1, 11))
    assert (row["url"], row["text"]) == ("https://a.example/d", "hello")


@pytest.mark.parametrize("extra_fields", [None, "attempt int"])
def test_case_variant_of_key_does_not_shadow_rule_column(quarantine_of, extra_fields):
    rules = [*standard_rules(), Rule("retried", F.col("attempt") > 2)]
    records = (
        make_fetch("a", attempt=3),
        make_fetch("b", attempt=1, Attempt=9),
        make_fetch(None, Attempt=7),
    )
    quarantine_df = quarantine_of(*records, rules=rules, extra_fields=extra_fields)
    assert collect_multiset(quarantine_df, "doc_id") == {"a": 1, None: 1}
    assert collect_multiset(quarantine_df, "attempt", "Attempt_2") == {
        (3, None): 1,
        (None, 7): 1,
    }


def test_declared_types_override_inference_and_preserve_other_fields(quarantine_of):
    record = make_fetch(site_id="8", headers={"age": "5", "etag": "x"}, big=10**30)
    quarantine_df = quarantine_of(
        record, extra_fields="site_id int, headers struct<vary array<string>>"
    )
    assert collect_tuples(quarantine_df.select("site_id", "headers.*", "big")) == [
        (8, "5", "x", None, Decimal(10**30))
    ]


def test_preserves_deeply_nested_records(quarantine_of):
    nested_json = "[" * 50_000 + "]" * 50_000
    nested_line = (
        json.dumps(make_fetch("deep", attempt=1))[:-1] + f', "nest": {nested_json}}}'
    )
    quarantine_df = quarantine_of(nested_line, make_fetch(nest=[[1]]))
    assert collect_multiset(quarantine_df, "doc_id", "nest") == {
        ("deep", None): 1,
        ("d", ((1,),)): 1,
    }
    assert nested_line in collect_multiset(quarantine_df, "source_line")


def test_tuned_mode_drops_extra_keys(quarantine_of):
    quarantine_df = quarantine_of(make_fetch(attempt=1), mode="tuned")
    assert tuple(quarantine_df.columns) == STANDARD_COLUMNS + DERIVED_COLUMNS


def test_reads_quarantine_with_conflicting_types_across_loads(spark, tmp_path):
    table = DatedTable(spark, f"{tmp_path}/out")
    quarantine_path = f"{tmp_path}/quarantine"
    deliveries = {
        "a": (3, {"vary": ["x"]}),
        "b": ("many", None),
        "c": (1.0, {"vary": "x"}),
    }
    for name, (attempt, headers) in deliveries.items():
        path = drop(
            tmp_path,
            make_fetch(None, url=name, attempt=attempt, headers=headers),
            name=name,
        )
        load_delivery(read_fetches(spark, path), table, quarantine_path, name)
    assert collect_multiset(read_quarantine(spark, quarantine_path), "attempt") == {
        "3": 1,
        "many": 1,
        "1.0": 1,
    }
    schema_ddl = (
        "url string, attempt double, headers struct<vary array<string>>, absent date"
    )
    typed_df = read_quarantine(spark, quarantine_path, schema_ddl)
    assert set(
        collect_tuples(typed_df.select("url", "attempt", "headers.vary", "absent"))
    ) == {
        ("a", 3.0, ("x",), None),
        ("b", None, None, None),
        ("c", 1.0, None, None),
    }


@pytest.mark.filterwarnings("ignore:No line has")
def test_extra_fields_missing_from_feed_are_null(spark, workspace):
    workspace.save(
        create_lines_df(spark, make_fetch(), make_fetch(" ")), "fetch_lines.parquet"
    )
    quarantine_df = curation.quarantine_extra_fields(spark, workspace.root)
    assert [dtype for _, dtype in quarantine_df.dtypes[2:5]] == [
        "bigint",
        "string",
        "array<string>",
    ]
    assert collect_tuples(quarantine_df.drop("url")) == [
        (" ", None, None, None, ("doc_id_missing",))
    ]


def test_jsonl_schema_report_matches_spark_inference(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/fetch_lines.parquet").select("line").write.text(
        f"{tmp_path}/t"
    )
    expected_df = spark.read.json(f"{tmp_path}/t").drop("_corrupt_record")
    report_df = curation.infer_jsonl_schema(spark, data_dir)
    types_by_path = dict(collect_tuples(report_df.select("path", "data_type")))
    assert {
        path: dtype for path, dtype in types_by_path.items() if path.count(".") == 1
    } == {f"$.{name}": dtype for name, dtype in expected_df.dtypes}
    assert types_by_path["$.headers.vary[*]"] == "string"
