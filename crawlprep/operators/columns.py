"""Validate input columns and normalize feeds to the standard fetch schema."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from crawlprep.functions.times import format_iso_time, parse_timestamp
from crawlprep.schema import (
    CONTENT_COLUMNS,
    FETCH_SCHEMA,
    REQUIRED_COLUMNS,
    STANDARD_COLUMNS,
    conform_to_schema,
)


class InputRefused(ValueError):
    """Raised when the input is missing required columns."""


def find_missing_columns(
    columns: Collection[str], required: Sequence[str] = REQUIRED_COLUMNS
) -> list[str]:
    """Return the missing required columns in declared order. Matching is case-sensitive."""
    return [name for name in required if name not in columns]


def has_content(columns: Collection[str]) -> bool:
    """Return whether at least one content column is present."""
    return any(name in columns for name in CONTENT_COLUMNS)


def require_columns(
    columns: Collection[str], required: Sequence[str] = REQUIRED_COLUMNS
) -> None:
    """Raise :class:`InputRefused` if any required columns are missing, listing all of them."""
    if missing := find_missing_columns(columns, required):
        raise InputRefused(f"Missing required columns: {', '.join(missing)}")


def require_content(columns: Collection[str]) -> None:
    """Raise :class:`InputRefused` unless there is a content column."""
    if not has_content(columns):
        raise InputRefused("No content column: raw_html or raw_text is needed")


def fill_content_columns(fetches: DataFrame) -> DataFrame:
    """Add any missing content column as a null string column."""
    missing = find_missing_columns(fetches.columns, CONTENT_COLUMNS)
    return fetches.withColumns({name: F.lit(None).cast("string") for name in missing})


def prepare_input(fetches: DataFrame) -> DataFrame:
    """Validate the input columns and ensure that all seven standard columns are present."""
    require_columns(fetches.columns)
    require_content(fetches.columns)
    return fill_content_columns(fetches)


def select_standard_columns(fetches: DataFrame) -> DataFrame:
    """Select the seven standard columns, dropping any crawler-specific ones."""
    return prepare_input(fetches).select(*STANDARD_COLUMNS)


def status_code(fetches: DataFrame) -> Column:
    """Return ``http_status`` as a number. Non-integer strings such as ``200 OK`` become null."""
    status = F.col("http_status")
    if isinstance(fetches.schema["http_status"].dataType, NumericType):
        return status
    return status.cast("string").try_cast("bigint")


def is_ok(fetches: DataFrame) -> Column:
    """Return whether the status is exactly 200, or null if it is missing or unparseable."""
    return status_code(fetches) == 200


def fetch_time(fetches: DataFrame) -> Column:
    """``fetch_timestamp`` as an instant, whichever type the feed gives it; null if unreadable."""
    return parse_timestamp(
        "fetch_timestamp", fetches.schema["fetch_timestamp"].dataType
    )


def cast_to_standard_types(fetches: DataFrame) -> DataFrame:
    """Return the seven standard columns cast to their standard types, so feeds can be unioned."""
    fetches = prepare_input(fetches)
    converted = {"http_status": status_code(fetches)}
    if not isinstance(fetches.schema["fetch_timestamp"].dataType, StringType):
        converted["fetch_timestamp"] = format_iso_time(fetch_time(fetches))
    return conform_to_schema(fetches.withColumns(converted), FETCH_SCHEMA)
