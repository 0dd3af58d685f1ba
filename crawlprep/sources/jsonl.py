"""Line-by-line JSON Lines reader, so a malformed line or type mismatch affects no other row."""

import itertools
import warnings
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from crawlprep.functions import ColumnOrName, as_column
from crawlprep.operators.columns import (
    has_content,
    find_missing_columns,
    require_columns,
    require_content,
)
from crawlprep.operators.validate import FieldPath
from crawlprep.schema import (
    DERIVED_COLUMNS,
    FETCH_SCHEMA,
    NESTED_TYPES,
    STANDARD_COLUMNS,
    merge_types,
    build_schema,
)
from crawlprep.sources.inference import NO_PARSER_LIMITS, JsonField, infer_fields

_CORRUPT_RECORD_COLUMN = "_crawlprep_unparsed"
_PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **NO_PARSER_LIMITS,
}
_SAMPLE_LINE_COUNT = 1_000
_RESERVED_COLUMNS = (*STANDARD_COLUMNS, *DERIVED_COLUMNS, "source_line")
_LINE_METADATA_COLUMNS = ("file_name", "is_broken")
# SQL functions that need no parentheses, and so look like columns until the plan is resolved.
_NILADIC_FUNCTIONS = (
    "current_date",
    "current_time",
    "current_timestamp",
    "current_user",
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a file, or recursively of a directory, into a ``line`` column."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def is_blank_line(line: ColumnOrName = "line") -> Column:
    """Return whether a line is empty or contains only JSON whitespace."""
    return F.ltrim(as_column(line), F.lit(" \t\r\n")) == ""


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NESTED_TYPES):
        return F.from_json(raw_value, data_type, NO_PARSER_LIMITS)
    return raw_value.try_cast(data_type)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add the seven standard fields and ``is_broken``.

    A line that is neither blank nor a JSON object is malformed, and all its fields are null. Like
    Spark's JSON reader, this tolerates single quotes and ``NaN``. Every field is parsed as a
    string first, so numbers may be quoted and a type mismatch nulls only the affected field.
    """
    string_schema = build_schema(
        **dict.fromkeys((*STANDARD_COLUMNS, _CORRUPT_RECORD_COLUMN), StringType())
    )
    parsed = lines.withColumn(
        "_record", F.from_json("line", string_schema, _PARSER_OPTIONS)
    )
    is_object = (
        F.col("_record").isNotNull()
        & F.col(f"_record.{_CORRUPT_RECORD_COLUMN}").isNull()
    )
    fields = [
        _cast_field(
            F.when(is_object, F.col("_record")[field.name]), field.dataType
        ).alias(field.name)
        for field in FETCH_SCHEMA
    ]
    is_malformed = ~is_object & ~is_blank_line()
    return parsed.select(*lines.columns, *fields, is_malformed.alias("is_broken"))


def scan_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-blank line, with the standard fields and ``is_broken``."""
    return parse_lines(read_lines(spark, path).filter(~is_blank_line())).drop("line")


def detect_standard_keys(lines: DataFrame) -> set[str]:
    """Return the standard keys found in the first lines, or in all lines if needed.

    The first lines are nearly always enough to show that the required keys are present. A full
    scan, which schema inference would cost on every run, is done only when they are not.
    """
    standard_keys = F.array([F.lit(name) for name in STANDARD_COLUMNS])
    line_keys = F.map_keys(F.from_json("line", "map<string, string>", NO_PARSER_LIMITS))
    keys_df = lines.select(F.array_intersect(line_keys, standard_keys).alias("keys"))
    found_keys = {
        key for row in keys_df.take(_SAMPLE_LINE_COUNT) for key in row.keys or ()
    }
    if find_missing_columns(found_keys) or not has_content(found_keys):
        found_keys = {
            row[0] for row in keys_df.select(F.explode("keys")).distinct().collect()
        }
    return found_keys


def assign_column_names(
    keys: Sequence[str], preferred: Collection[str] = (), reserved: Collection[str] = ()
) -> list[str]:
    """Return a unique column name for each extra key.

    Empty names and case-insensitive collisions get a numeric suffix. The ``preferred`` keys are
    assigned first, so an unexpected key in the input cannot take their names.
    """
    used_names = {"", *_RESERVED_COLUMNS, *reserved}
    names = {}
    for is_preferred in (True, False):
        group = [key for key in keys if (key in preferred) == is_preferred]
        lowercase_keys = {key.lower() for key in group}
        for key in group:
            suffixed = (f"{key}_{suffix}" for suffix in itertools.count(2))
            candidates = itertools.chain(
                [key], (n for n in suffixed if n.lower() not in lowercase_keys)
            )
            names[key] = next(
                name for name in candidates if name.lower() not in used_names
            )
            used_names.add(names[key].lower())
    return [names[key] for key in keys]


def _parse_declared_schema(extra_fields: str | None) -> StructType:
    return StructType.fromDDL(extra_fields) if extra_fields else StructType()


def _build_extra_schema(inferred: JsonField, declared: StructType) -> StructType:
    fields = merge_types(inferred.struct(), declared)
    return StructType([field for field in fields if field.name not in STANDARD_COLUMNS])


def _add_expected_field(node: JsonField, path: FieldPath) -> None:
    """Add a possibly nested field to the inferred schema as all-null if no line contains it."""
    for key in path:
        node.kinds = node.kinds or frozenset({"array" if key is None else "object"})
        if node.kinds == {"array"}:
            node = node.members.setdefault(None, JsonField(frozenset()))
        if key is not None:
            if node.is_wide or node.kinds - {"object"}:
                return
            key = {name.lower(): name for name in node.members}.get(key.lower(), key)
            node = node.members.setdefault(key, JsonField(frozenset()))
    if not node.occurrences:
        name = ".".join(key or "[*]" for key in path)
        warnings.warn(f"No line has {name}, so it is read as null", stacklevel=3)


def read_jsonl_fetches(
    spark: SparkSession,
    path: str,
    extra_fields: str | None = None,
    *,
    infer: bool = True,
    expected: Iterable[FieldPath] = (),
) -> DataFrame:
    """Read JSON Lines as job input, raising an error if a required key is missing from every line.

    Standard keys use their standard types. Every additional key is appended as a column with an
    inferred type, unless ``infer`` is false, which saves a pass over the input.
    ``extra_fields`` is a DDL string of explicit types, such as
    ``"site_id bigint, tags array<string>"``. ``expected`` lists paths like ``("headers", "etag")``
    that must resolve even if no line contains them; unless their type is declared, missing paths
    are read as null strings with a warning.

    Malformed lines are kept as rows of nulls, so they count as input. ``source_line`` holds the
    raw line. It is the only place to find the least frequent keys of a feed with 1,000 or more
    top-level keys, and the extra values of a line that is nested 1,000 levels deep.
    """
    declared, expected = _parse_declared_schema(extra_fields), list(expected)
    lines = read_lines(spark, path).filter(~is_blank_line())
    inferred = infer_fields(lines, STANDARD_COLUMNS) if infer else JsonField()
    keys = set(inferred.members) if infer else detect_standard_keys(lines)
    require_columns(keys)
    require_content(keys)

    preferred = {
        *declared.names,
        *(key for key, *_ in expected if key.lower() not in _RESERVED_COLUMNS),
    }
    renamed = (
        set(
            assign_column_names(
                _build_extra_schema(inferred, declared).names, preferred
            )
        )
        - keys
    )
    known_columns = {
        name.lower() for name in (*_RESERVED_COLUMNS, *declared.names, *renamed)
    }
    for field_path in expected:
        if field_path[0].lower() not in (*known_columns, *_NILADIC_FUNCTIONS):
            _add_expected_field(inferred, field_path)

    return _with_extra_columns(
        parse_lines(lines), _build_extra_schema(inferred, declared), preferred
    )


def parse_stream_lines(lines: DataFrame, extra_fields: str | None = None) -> DataFrame:
    """Parse each ``line`` as job input, with the declared fields, ``file_name`` and ``is_broken``.

    Rows are parsed independently, so this supports streaming and never rejects the input.
    """
    declared = _parse_declared_schema(extra_fields)
    extra_schema = _build_extra_schema(JsonField(), declared)
    return _with_extra_columns(
        parse_lines(lines), extra_schema, declared.names, _LINE_METADATA_COLUMNS
    )


def with_all_keys(rejected: DataFrame, extra_fields: str | None = None) -> DataFrame:
    """Add a typed column for each JSON key to the rejected rows of :func:`parse_stream_lines`."""
    declared = _parse_declared_schema(extra_fields)
    passthrough_cols = (*_LINE_METADATA_COLUMNS, *DERIVED_COLUMNS)
    parsed = rejected.select(
        *STANDARD_COLUMNS, *passthrough_cols, F.col("source_line").alias("line")
    )
    extra_schema = _build_extra_schema(infer_fields(parsed, STANDARD_COLUMNS), declared)
    return _with_extra_columns(parsed, extra_schema, declared.names, passthrough_cols)


def _with_extra_columns(
    parsed: DataFrame,
    extra_schema: StructType,
    preferred: Collection[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Add extra columns in a separate parse, which can't invalidate a row and is pruned if unused."""
    string_schema = build_schema(**dict.fromkeys(extra_schema.names, StringType()))
    # JSON keys are case-sensitive, but column names are not.
    names = assign_column_names(extra_schema.names, preferred, passthrough_cols)
    if extra_schema:
        renamed_schema = build_schema(**dict.fromkeys(names, StringType()))
        record = F.from_json("line", string_schema, _PARSER_OPTIONS).cast(
            renamed_schema
        )
        parsed = parsed.withColumn("extras", F.when(~F.col("is_broken"), record))
    fields = [
        _cast_field(F.col("extras")[name], field.dataType).alias(name)
        for name, field in zip(names, extra_schema)
    ]
    return parsed.select(
        *STANDARD_COLUMNS,
        *fields,
        F.col("line").alias("source_line"),
        *passthrough_cols,
    )
