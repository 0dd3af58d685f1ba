"""Helpers for building small test inputs and comparing results."""

import itertools
import math
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from crawlprep.operators import joins
from crawlprep.schema import FETCH_SCHEMA

# Force small inputs through the large-scale code paths: many partitions and shuffle joins.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def force_salted_joins(monkeypatch) -> None:
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)


def create_df(spark: SparkSession, rows: list, schema: str | StructType) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Naive datetimes are treated as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_fetch(
    doc_id="d", time="2025-03-01T12:00:00", text="hello", status=200, **fields
) -> dict:
    """Build a synthetic fetch record that is valid by default."""
    return {
        "doc_id": doc_id,
        "url": f"https://a.example/{doc_id}",
        "fetch_timestamp": time,
        "http_status": status,
        "content_type": "text/html",
        "raw_html": f"<p>{text}</p>",
        **fields,
    }


def create_fetches_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, list(rows), FETCH_SCHEMA)


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC datetimes and arrays as tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(data)]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row. Single-column rows are unwrapped to scalars."""
    rows = collect_tuples(df.select(*columns) if columns else df)
    return Counter(row[0] if len(row) == 1 else row for row in rows)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def _kind(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_result(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, in any row order, with doubles to nine digits."""
    assert [(f.name, _kind(f.type)) for f in actual.schema] == [
        (f.name, _kind(f.type)) for f in expected.schema
    ]

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows, expected_rows = (
        sorted(collect_tuples(table), key=non_float_key) for table in (actual, expected)
    )
    count_diff = Counter(map(non_float_key, actual_rows))
    count_diff.subtract(map(non_float_key, expected_rows))
    assert not [(count, row[:300]) for row, count in count_diff.items() if count][:5]
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for a, b in zip(actual_row, expected_row):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (
                actual_row,
                expected_row,
            )


def data_files(directory: str | Path) -> dict[str, int]:
    """Map each data file under a directory to its modification time."""
    paths = Path(str(directory).removeprefix("file:")).rglob("part-*")
    return {
        f"{path.parent.name}/{path.name}": path.stat().st_mtime_ns for path in paths
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the plan that was executed."""
    return df._jdf.queryExecution().executedPlan().toString()


class Stop(Exception):
    """Raised to simulate a crash."""


def inject_failure_once(monkeypatch, target, name: str, on_call: int = 1) -> None:
    """Patch a function so that call number ``on_call`` raises :class:`Stop` instead of running."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == on_call:
            raise Stop(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
