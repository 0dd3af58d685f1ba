"""Read Parquet directories whose files have different columns or column types."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from crawlprep.functions import named
from crawlprep.functions.times import format_iso_time
from crawlprep.operators.columns import fetch_time, status_code
from crawlprep.schema import NESTED_TYPES
from crawlprep.storage import files


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read all files using the union of their schemas, filling missing columns with null.

    Type conflicts are resolved without dropping values: numeric types are widened, fetch
    timestamps become ISO 8601 strings, HTTP statuses become numbers, and anything else is cast
    to a string or serialized as JSON.
    """
    try:
        return spark.read.parquet(path, mergeSchema=True)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    options = {"basePath": path} if files.exists(spark, path) else {}
    dfs = [
        spark.read.options(**options).parquet(*paths)
        for paths in _group_files_by_schema(spark, path)
    ]
    types_by_column = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        types_by_column[field.name.lower()].add(field.dataType)
    conflicting_columns = {
        name
        for name, dtypes in types_by_column.items()
        if len(dtypes) > 1
        and not all(isinstance(dtype, NumericType) for dtype in dtypes)
    }

    def align_types(df: DataFrame) -> DataFrame:
        names = [name for name in df.columns if name.lower() in conflicting_columns]
        return df.withColumns({name: _cast_to_string(df, name) for name in names})

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), map(align_types, dfs)
    )


def _group_files_by_schema(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the input files by schema, reading the Parquet footers on the executors."""
    input_files = spark.read.parquet(path).inputFiles()
    file_uris = pa.table(
        {"file": input_files, "uri": list(map(files.for_arrow, input_files))}
    )

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = map(fs.FileSystem.from_uri, batch["uri"].to_pylist())
            schemas = [
                (
                    str(
                        pq.read_schema(
                            file_path, filesystem=filesystem
                        ).remove_metadata()
                    )
                    if filesystem.get_file_info(file_path).size
                    else None
                )
                for filesystem, file_path in locations
            ]
            yield pa.record_batch(
                {"file": batch["file"], "schema": pa.array(schemas, pa.string())}
            )

    schemas_df = spark.createDataFrame(file_uris).mapInArrow(
        read_schemas, "file string, schema string"
    )
    groups = (
        schemas_df.dropna()
        .groupBy("schema")
        .agg(F.collect_list("file").alias("files"))
        .collect()
    )
    return sorted(
        sorted(files.escape_glob(unquote(file)) for file in row.files) for row in groups
    )


def _cast_to_string(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if name == "http_status":
        return status_code(df)
    if name == "fetch_timestamp" and not isinstance(dtype, StringType):
        return format_iso_time(fetch_time(df))
    if isinstance(dtype, TimestampType):
        return format_iso_time(named(name))
    return (
        F.to_json(named(name))
        if isinstance(dtype, NESTED_TYPES)
        else named(name).cast("string")
    )
