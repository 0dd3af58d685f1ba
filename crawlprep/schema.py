"""Schemas for fetches, published documents and run summaries."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

REQUIRED_COLUMNS = ("doc_id", "url", "fetch_timestamp", "http_status", "content_type")
CONTENT_COLUMNS = ("raw_html", "raw_text")
STANDARD_COLUMNS = REQUIRED_COLUMNS + CONTENT_COLUMNS
NESTED_TYPES = (ArrayType, MapType, StructType)

# Columns that follow the input columns in a quarantined row, in storage order.
DERIVED_COLUMNS = (
    "domain",
    "text",
    "fetch_date",
    "content_length",
    "content_hash",
    "language_guess",
    "validation_errors",
    "is_valid",
)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


FETCH_SCHEMA = build_schema(
    doc_id=StringType(),
    url=StringType(),
    fetch_timestamp=StringType(),
    http_status=LongType(),
    content_type=StringType(),
    raw_html=StringType(),
    raw_text=StringType(),
)

DOCUMENT_SCHEMA = build_schema(
    doc_id=StringType(),
    url=StringType(),
    domain=StringType(),
    fetch_date=DateType(),
    text=StringType(),
    content_length=IntegerType(),
    content_hash=StringType(),
    language_guess=StringType(),
    is_valid=BooleanType(),
    validation_errors=ArrayType(StringType()),
)

RUN_SUMMARY_SCHEMA = build_schema(
    mode=StringType(),
    spark_version=StringType(),
    input_path=StringType(),
    output_path=StringType(),
    invalid_output_path=StringType(),
    input_rows=LongType(),
    output_rows=LongType(),
    invalid_rows=LongType(),
    runtime_seconds=DoubleType(),
    shuffle_partitions=IntegerType(),
    repartition=IntegerType(),
    output_files_count=LongType(),
    output_size_bytes=LongType(),
    timestamp_utc=StringType(),
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.select(schema.names).to(schema.toNullable())


def merge_types(base: DataType, override: DataType) -> DataType:
    """Recursively merge the fields of two types. ``override`` takes precedence on conflict."""
    if isinstance(base, ArrayType) and isinstance(override, ArrayType):
        return ArrayType(merge_types(base.elementType, override.elementType))
    if not (isinstance(base, StructType) and isinstance(override, StructType)):
        return override
    field_types = {field.name: field.dataType for field in base}
    for field in override:
        field_types[field.name] = merge_types(
            field_types.get(field.name), field.dataType
        )
    return build_schema(**field_types)


def create_literal_df(
    spark: SparkSession, schema: StructType, records: Sequence[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a small DataFrame from literals, without a Python worker. Missing keys become null."""
    structs = [
        F.struct(
            [F.lit(record.get(f.name)).cast(f.dataType).alias(f.name) for f in schema]
        )
        for record in records
    ]
    values = F.array(structs).cast(ArrayType(schema.toNullable()))
    return spark.range(1, numPartitions=1).select(F.inline(values))


def create_local_df(
    spark: SparkSession, schema: StructType, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Like :func:`create_literal_df`, but sends up to a few thousand records in one Arrow call."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
