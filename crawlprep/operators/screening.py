"""Split fetches into valid documents and rejected rows, and count both."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crawlprep.functions import named, unique_column_names
from crawlprep.operators.columns import prepare_input, is_ok
from crawlprep.operators.enrich import enrich
from crawlprep.operators.validate import (
    Rule,
    error_codes,
    standard_rules_on_raw,
    validate,
)
from crawlprep.schema import DERIVED_COLUMNS, DOCUMENT_SCHEMA


@dataclass(frozen=True)
class RowCounts:
    """Counts of input rows (any status), valid rows, rejected rows and valid rows with null IDs."""

    input_rows: int
    output_rows: int
    invalid_rows: int
    null_doc_ids: int

    def violations(self) -> list[str]:
        """Return a message per violated invariant. Only custom rules can cause a violation."""
        messages = []
        if self.null_doc_ids:
            messages.append(f"{self.null_doc_ids} documents have a null doc_id")
        if self.output_rows > self.input_rows:
            messages.append(
                f"{self.output_rows} documents came from {self.input_rows} input rows"
            )
        return messages

    def enforce(self) -> "RowCounts":
        """Raise :class:`GateFailed` if an invariant is violated."""
        if self.violations():
            raise GateFailed(self)
        return self


class GateFailed(ValueError):
    """Raised when a run fails the quality gate, before anything is published."""

    def __init__(self, counts: RowCounts):
        super().__init__("Validation failed: " + "; ".join(counts.violations()))
        self.counts = counts


def count_columns() -> list[Column]:
    """Return the aggregates for :class:`RowCounts`, over rows with ``is_ok`` and ``is_valid``."""
    return [
        F.count("*").alias("input_rows"),
        F.count_if("is_valid").alias("output_rows"),
        F.count_if(F.col("is_ok") & ~F.col("is_valid")).alias("invalid_rows"),
        F.count_if(F.col("is_valid") & F.col("doc_id").isNull()).alias("null_doc_ids"),
    ]


@dataclass(frozen=True)
class ScreeningResult:
    """Per-row validation results: ``is_ok``, ``is_valid``, ``doc_id`` and any extra columns."""

    outcomes: DataFrame

    def counts(self) -> RowCounts:
        return RowCounts(**self.outcomes.agg(*count_columns()).first().asDict())

    def documents(self) -> DataFrame:
        """Return the valid rows with the ten columns of the document schema."""
        return self.outcomes.filter("is_valid").select("document.*")

    def rejected(self) -> DataFrame:
        """Return successful fetches that fail validation, with their input and derived columns."""
        return self.outcomes.filter("is_ok AND NOT is_valid").select("rejected.*")


def _input_columns(fetches: DataFrame) -> list[Column]:
    """Return the input columns to quarantine, excluding those replaced by a derived column."""
    return [
        named(name) for name in fetches.columns if name.lower() not in DERIVED_COLUMNS
    ]


def build_outcomes(
    fetches: DataFrame,
    rules: Sequence[Rule] | None = None,
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build the lazily evaluated DataFrame for a :class:`ScreeningResult`.

    The result is about as large as the output: valid rows drop their raw content, and rows with
    a non-200 status keep only their ``extra_columns``, which are expressions over the input.
    """
    fetches, extra_columns = prepare_input(fetches), extra_columns or {}
    (metadata_col,) = unique_column_names(fetches, "facts")
    status_ok = is_ok(fetches).eqNullSafe(True)
    masked_df = fetches.select(
        *[F.when(status_ok, named(name)).alias(name) for name in fetches.columns],
        F.struct(
            status_ok.alias("is_ok"),
            *[col.alias(name) for name, col in extra_columns.items()],
        ).alias(metadata_col),
    )
    status_ok = F.col(metadata_col)["is_ok"]
    passed = status_ok & F.col("is_valid")
    failed = status_ok & ~F.col("is_valid")
    document_struct = F.struct(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in DOCUMENT_SCHEMA]
    )
    rejected_struct = F.struct(*_input_columns(fetches), *DERIVED_COLUMNS)
    return validate(enrich(masked_df), rules).select(
        f"{metadata_col}.*",
        passed.alias("is_valid"),
        "doc_id",
        F.when(passed, document_struct).alias("document"),
        F.when(failed, rejected_struct).alias("rejected"),
    )


@contextmanager
def screen(
    fetches: DataFrame,
    rules: Sequence[Rule] | None = None,
    extra_columns: Mapping[str, Column] | None = None,
) -> Iterator[ScreeningResult]:
    """Enrich and validate a delivery or micro-batch once, for reuse across counts and writes.

    The results stay cached until the context exits. Blocks lost to an executor failure are
    recomputed from the input.
    """
    outcomes_df = build_outcomes(fetches, rules, extra_columns).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield ScreeningResult(outcomes_df)
    finally:
        outcomes_df.unpersist()


def get_rejected_rows(
    fetches: DataFrame, rules: Sequence[Rule] | None, observation: Observation
) -> DataFrame:
    """Return the rows to quarantine in a separate pass; ``observation`` records ``invalid_rows``.

    For valid rows, only the columns that the rules reference are derived, and the standard rules
    need no text extraction. The observation also blocks predicate pushdown, so Catalyst does not
    duplicate that work in the filter.
    """
    fetches = prepare_input(fetches)
    codes = error_codes(standard_rules_on_raw() if rules is None else rules)
    input_cols = _input_columns(fetches)
    has_errors = F.size("validation_errors") > 0
    errors = F.when(is_ok(fetches), codes).alias("validation_errors")
    validated_df = enrich(fetches).select(*input_cols, errors)
    rejected_df = validated_df.observe(
        observation, F.count_if(has_errors).alias("invalid_rows")
    ).filter(has_errors)
    return (
        enrich(rejected_df)
        .withColumn("is_valid", F.lit(False))
        .select(*input_cols, *DERIVED_COLUMNS)
    )
