"""Distributed schema inference for JSON Lines.

The input is scanned once and reduced to one sample value per key and value schema. The samples
are then exploded one nesting level at a time, with one aggregation per level. Type coercion
follows Spark's JSON reader: integers widen to floating point, and incompatible types fall back
to string.

Spark's reader collects every key on the driver, which fails for feeds that use IDs or URLs as
keys. Here the schema size is bounded, and anything beyond the limits is kept as a map or as a
JSON string.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# By default the parser treats very long strings or numbers and very deep nesting as malformed.
NO_LENGTH_LIMITS = dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1))
NO_PARSER_LIMITS = {**NO_LENGTH_LIMITS, "maxNestingDepth": str(2**31 - 1)}

# Spark pushes a window group limit below the shuffle only for limits of up to 1,000 rows.
MAX_KEYS_PER_OBJECT = 999
MAX_FIELDS = 5_000
MAX_DEPTH = 12

_NUMBER_TYPES = {
    "integer": LongType(),
    "big_integer": DecimalType(38, 0),
    "fraction": DoubleType(),
}


@dataclass
class JsonField:
    """A node in the inferred schema, with its non-null value types (``kinds``) and value count.

    ``members`` holds the child fields by descending frequency; array elements use the key None.
    ``is_wide`` is true if an object has more keys than ``members`` lists.
    """

    kinds: frozenset[str] = frozenset({"object"})
    occurrences: int = 0
    members: dict[str | None, "JsonField"] = field(default_factory=dict)
    is_wide: bool = False

    def data_type(self) -> DataType:
        """Return the narrowest Spark type that can hold every observed value of this field."""
        if self.kinds == {"boolean"}:
            return BooleanType()
        if self.kinds and self.kinds <= _NUMBER_TYPES.keys():
            return next(
                _NUMBER_TYPES[k] for k in reversed(_NUMBER_TYPES) if k in self.kinds
            )
        if self.kinds == {"array"}:
            return ArrayType(self.members.get(None, JsonField()).data_type())
        if not self.members:
            return StringType()
        # Struct field names must be unique, ignoring case, for the struct to be written.
        if self.is_wide or len({key.lower() for key in self.members if key}) < len(
            self.members
        ):
            return MapType(StringType(), StringType())
        return self.struct()

    def struct(self) -> StructType:
        members = sorted(self.members.items())
        return StructType(
            [StructField(key, member.data_type()) for key, member in members]
        )

    def descendants(self, path: str = "$") -> Iterator[tuple[str, "JsonField"]]:
        """All fields below this one, with paths like ``$.headers.vary[*]``."""
        for key, member in self.members.items():
            child_path = path + ("[*]" if key is None else f".{key}")
            yield child_path, member
            yield from member.descendants(child_path)


def infer_fields(
    lines: DataFrame,
    priority_keys: Sequence[str] = (),
    *,
    max_members: int = MAX_KEYS_PER_OBJECT,
    max_fields: int = MAX_FIELDS,
    max_depth: int = MAX_DEPTH,
) -> JsonField:
    """Infer the fields of the JSON objects in the ``line`` column, ignoring all other lines.

    Each object keeps its ``max_members`` most frequent keys; top-level keys in ``priority_keys``
    rank first if they occur in the input. Nested values are not expanded beyond ``max_depth``,
    or once ``max_fields`` fields have been found.
    """
    root = JsonField()
    parents, n_fields = {"": root}, 0
    # Spark does not automatically coalesce the small partitions of a cached DataFrame.
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    samples_df = level_df = (
        _count_value_schemas(_explode_top_level_keys(lines))
        .coalesce(num_partitions)
        .persist()
    )
    try:
        for depth in range(max_depth):
            top_keys = _select_most_frequent_keys(
                level_df, () if depth else priority_keys, max_members + 1
            ).collect()
            containers = {}
            for row in sorted(top_keys, key=lambda row: row.rank):
                if row.rank > max_members:
                    parents[row.parent].is_wide = True
                    continue
                member = JsonField(frozenset(row.kinds), row.occurrences)
                parents[row.parent].members[row.key] = member
                if member.kinds in ({"object"}, {"array"}):
                    containers[row.place] = parents[row.parent], member
            n_fields += len(top_keys)
            parents = {
                path: member
                for path, (parent, member) in containers.items()
                if parent is root or not parent.is_wide
            }
            if not parents or n_fields >= max_fields:
                break
            level_df = _explode_nested_values(
                level_df.filter(_field_path().isin(list(parents)))
            )
    finally:
        samples_df.unpersist()
    return root


def _explode_top_level_keys(lines: DataFrame) -> DataFrame:
    """Explode lines into key-value rows. A line that VARIANT cannot hold yields null values."""
    variant_map = F.from_json("line", "map<string, variant>", NO_LENGTH_LIMITS)
    string_map = F.from_json("line", "map<string, string>", NO_PARSER_LIMITS)
    keys_only_map = F.transform_values(
        string_map, lambda key, _: F.lit(None).cast("variant")
    )
    entries = F.explode(F.coalesce(variant_map, keys_only_map)).alias("key", "value")
    return lines.select(entries)


def _count_value_schemas(entries: DataFrame) -> DataFrame:
    """Count values by key and schema, keeping one sample value for each nested schema."""
    with_schema = entries.withColumn("shape", F.schema_of_variant("value"))
    sample = F.first(F.when(F.col("shape").contains("<"), F.col("value")))
    return with_schema.groupBy(F.lit("").alias("parent"), "key", "shape").agg(
        F.count("*").alias("occurrences"), sample.alias("value")
    )


def _field_path() -> Column:
    return F.concat("parent", F.to_json(F.array("key")))


def _explode_nested_values(containers: DataFrame) -> DataFrame:
    def to_entry(value: Column) -> Column:
        return F.struct(F.lit(None).cast("string").alias("key"), value.alias("value"))

    entries = F.coalesce(
        F.map_entries(F.try_variant_get("value", "$", "map<string, variant>")),
        F.transform(F.try_variant_get("value", "$", "array<variant>"), to_entry),
    )
    exploded = containers.select(
        _field_path().alias("parent"), "occurrences", F.inline(entries)
    )
    return exploded.withColumn("shape", F.schema_of_variant("value"))


def _select_most_frequent_keys(
    level_df: DataFrame, priority_keys: Sequence[str], limit: int
) -> DataFrame:
    value_schema = F.col("shape")
    value_type = (
        F.when(value_schema == "BIGINT", "integer")
        .when(value_schema.rlike(r"^DECIMAL\((19|[23]\d),0\)"), "big_integer")
        .when(value_schema.rlike("^(DECIMAL|DOUBLE)"), "fraction")
        .when(value_schema != "VOID", F.lower(F.substring_index(value_schema, "<", 1)))
    )
    key_stats = level_df.groupBy("parent", "key").agg(
        F.collect_set(value_type).alias("kinds"),
        F.sum("occurrences").alias("occurrences"),
    )
    order = F.col("key").isin(list(priority_keys)).desc(), F.desc("occurrences"), "key"
    rank = F.row_number().over(Window.partitionBy("parent").orderBy(*order))
    return key_stats.withColumns({"rank": rank, "place": _field_path()}).filter(
        F.col("rank") <= limit
    )
