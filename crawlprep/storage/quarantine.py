"""Read quarantine tables, whose schema varies with the input data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from crawlprep.functions import named
from crawlprep.schema import NESTED_TYPES
from crawlprep.sources.parquet import read_with_merged_schema


def read_quarantine(
    spark: SparkSession, path: str, schema_ddl: str | None = None
) -> DataFrame:
    """Read all quarantined rows with the merged schema of all loads, or with ``schema_ddl``.

    Pass ``schema_ddl``, such as ``"url string, headers struct<etag string>"``, for a stable
    schema. Missing columns, missing nested fields and values that cannot be cast become null.
    """
    stored_df = read_with_merged_schema(spark, path)
    if schema_ddl is None:
        return stored_df
    row = F.struct([named(name) for name in stored_df.columns])
    conformed_row = _cast_to_type(row, stored_df.schema, StructType.fromDDL(schema_ddl))
    return stored_df.select(conformed_row.alias("row")).select("row.*")


def _cast_to_type(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    match source_type, target_type:
        case StructType() | MapType(), StructType():
            fields = [
                _cast_to_type(
                    value[f.name], _get_field_type(source_type, f.name), f.dataType
                ).alias(f.name)
                for f in target_type
            ]
            return F.when(value.isNotNull(), F.struct(fields))
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda e: _cast_to_type(
                    e, source_type.elementType, target_type.elementType
                ),
            )
    if source_type is None:
        return F.lit(None).cast(target_type)
    if source_type == target_type:
        return value
    text = (
        F.to_json(value)
        if isinstance(source_type, NESTED_TYPES)
        else value.cast("string")
    )
    return (
        F.from_json(text, target_type)
        if isinstance(target_type, NESTED_TYPES)
        else text.try_cast(target_type)
    )


def _get_field_type(parent_type: StructType | MapType, name: str) -> DataType | None:
    if isinstance(parent_type, MapType):
        return parent_type.valueType
    return parent_type[name].dataType if name in parent_type.names else None
