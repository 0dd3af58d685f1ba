"""Per-row enrichment of fetches. All transformations are narrow, so none causes a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlprep.functions.text import content_hash, extract_text
from crawlprep.functions.times import utc_date
from crawlprep.functions.urls import domain
from crawlprep.operators.columns import prepare_input, fetch_time, is_ok
from crawlprep.operators.validate import (
    Rule,
    passes_standard_rules,
    standard_rules_on_raw,
    validate,
)
from crawlprep.schema import DOCUMENT_SCHEMA, conform_to_schema


def _add_derived_columns(fetches: DataFrame, text: Column) -> DataFrame:
    # Use two projections so the text is computed once and reused for the length and the hash.
    return fetches.withColumns(
        {"domain": domain(), "text": text, "fetch_date": utc_date(fetch_time(fetches))}
    ).withColumns(
        {
            "content_length": F.length("text"),
            "content_hash": content_hash(),
            "language_guess": F.lit(None).cast("string"),
        }
    )


def enrich(fetches: DataFrame) -> DataFrame:
    """Add the domain, text, fetch date, length and hash, and the reserved ``language_guess``."""
    return _add_derived_columns(prepare_input(fetches), extract_text())


def filter_successful(fetches: DataFrame) -> DataFrame:
    """Keep fetches with status 200. All others are dropped rather than quarantined."""
    return fetches.filter(is_ok(fetches))


def enrich_and_validate(
    fetches: DataFrame, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Enrich successful fetches and validate them with the standard rules, then ``extra_rules``."""
    return validate(
        enrich(filter_successful(fetches)), [*standard_rules_on_raw(), *extra_rules]
    )


def get_valid_rows(fetches: DataFrame) -> DataFrame:
    """Return valid, successful fetches with all input and derived columns and ``fetched_at``."""
    valid_df = filter_successful(prepare_input(fetches)).filter(passes_standard_rules())
    return validate(enrich(valid_df), rules=()).withColumn(
        "fetched_at", fetch_time(valid_df)
    )


def invalid_rows(fetches: DataFrame) -> DataFrame:
    """Return the successful fetches that fail a standard rule, with their error codes."""
    return enrich_and_validate(prepare_input(fetches).filter(~passes_standard_rules()))


def documents(fetches: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return fetches that pass ``rules`` (default: the standard rules) in the document schema."""
    if rules is None:
        return conform_to_schema(get_valid_rows(fetches), DOCUMENT_SCHEMA)
    return conform_to_schema(
        validate(enrich(filter_successful(fetches)), rules).filter("is_valid"),
        DOCUMENT_SCHEMA,
    )


def with_outcome(fetches: DataFrame) -> DataFrame:
    """Add non-null ``is_ok`` and ``is_valid`` flags and ``fetched_at`` to every fetch.

    The derived columns are added too, but text, length and hash are populated only for valid
    rows. Catalyst prunes any columns that a report does not read.
    """
    fetches = prepare_input(fetches)
    is_successful = is_ok(fetches).eqNullSafe(True)
    flagged_df = fetches.withColumns(
        {
            "is_ok": is_successful,
            "is_valid": is_successful & passes_standard_rules(),
            "fetched_at": fetch_time(fetches),
        }
    )
    return _add_derived_columns(flagged_df, F.when(F.col("is_valid"), extract_text()))
