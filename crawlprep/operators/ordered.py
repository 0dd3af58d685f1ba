"""Running aggregates within groups, where a single group may be too large for one task.

A plain window sends each group to one task. Here the rows are first range-partitioned by group
and sort keys into slices of roughly equal size, so a large group spans many slices. Windows run
within each slice, and a group's carryover from its other slices is joined in from a table of
at most two rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crawlprep.functions import ColumnOrName, as_column
from crawlprep.storage.workspace import Workspace


class RunningAggregate(NamedTuple):
    """An aggregate that can be computed by merging partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min, F.least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max, F.greatest)


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum that is 0 rather than null for an empty window."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def _preceding_window(
    partition_by: Sequence[str], order_by: Sequence[str], reverse: bool
) -> WindowSpec:
    # Reverse the sort order to aggregate following rows: Spark recomputes an unbounded-following
    # frame for every row, but evaluates an unbounded-preceding frame incrementally.
    ordering = [F.desc(name) if reverse else F.asc(name) for name in order_by]
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def scan_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    earlier: Mapping[str, RunningAggregate] | None = None,
    later: Mapping[str, RunningAggregate] | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Add aggregates over the strictly ``earlier`` and strictly ``later`` rows of each group.

    ``group_by`` and ``order_by`` must form a unique key, so aggregate duplicates first. Null keys
    form a group like any other. The slices are eagerly materialized in ``workspace``, because
    range boundaries come from sampling and must not change between reads.
    """
    workspace = workspace or Workspace(df.sparkSession, "ordered")
    agg_specs = [(name, agg, False) for name, agg in (earlier or {}).items()]
    agg_specs += [(name, agg, True) for name, agg in (later or {}).items()]

    sliced_df = workspace.save(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    # Each slice is written to its own file, so a single file means that no group is split.
    num_slices = max(1, len(sliced_df.inputFiles()))
    sliced_df = sliced_df.withColumn("_group", F.struct(*group_by))
    partitioned_df = sliced_df.repartitionById(num_slices, "_slice")
    if num_slices > 1:
        partitioned_df = partitioned_df.join(
            F.broadcast(_compute_slice_carryover(sliced_df, agg_specs)),
            ["_slice", "_group"],
            "left",
        )

    result_cols = []
    for name, (value, aggregate, combine), reverse in agg_specs:
        slice_agg = aggregate(value).over(
            _preceding_window([*group_by, "_slice"], order_by, reverse)
        )
        carryover = F.col(f"_carried_{name}") if num_slices > 1 else F.lit(None)
        result_cols.append(combine(slice_agg, carryover).alias(name))
    return partitioned_df.select(*df.columns, *result_cols)


def _compute_slice_carryover(
    sliced_df: DataFrame, agg_specs: Sequence[tuple[str, RunningAggregate, bool]]
) -> DataFrame:
    """Compute the aggregates that each slice's first and last group carry over from other slices."""
    boundary_groups_df = (
        sliced_df.groupBy("_slice")
        .agg(F.array(F.min("_group"), F.max("_group")).alias("ends"))
        .select("_slice", F.explode("ends").alias("_group"))
    )
    partial_aggs_df = (
        sliced_df.join(
            F.broadcast(boundary_groups_df), ["_slice", "_group"], "left_semi"
        )
        .groupBy("_slice", "_group")
        .agg(*[agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs])
    )
    return partial_aggs_df.select(
        "_slice",
        "_group",
        *[
            agg.aggregate(F.col(name))
            .over(_preceding_window(["_group"], ["_slice"], reverse))
            .alias(f"_carried_{name}")
            for name, agg, reverse in agg_specs
        ],
    )


def with_recent_values(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    window_size: int,
    output_col: str,
    block_rows: int = 100_000,
) -> DataFrame:
    """Add ``output_col``, an array of ``value_col`` from up to ``window_size`` preceding rows.

    Each group is processed in blocks of consecutive rows. The last ``window_size`` rows of a
    block are replicated into the next one so that windows can cross block boundaries.
    """
    block_rows = max(block_rows, window_size)
    indexed_df = scan_groups(
        df, group_by, order_by, earlier={"_position": total(F.lit(1))}
    )
    primary_block = F.floor(F.col("_position") / block_rows)
    last_block = F.floor((F.col("_position") + window_size) / block_rows)
    window = (
        Window.partitionBy(*group_by, "_block")
        .orderBy("_position")
        .rowsBetween(-window_size, -1)
    )
    return (
        indexed_df.withColumn(
            "_block", F.explode(F.sequence(primary_block, last_block))
        )
        .withColumn(output_col, F.collect_list(value_col).over(window))
        .filter(F.col("_block") == primary_block)
        .drop("_position", "_block")
    )
