"""Fetch timestamps and their UTC dates. Nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType

from crawlprep.functions import ColumnOrName, as_column, as_text, built_once

SECONDS_PER_DAY = 86_400

# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_SECONDS = r"\d\d?(?:\.\d*+)?"
_WITH_ZONE = rf"\A\s*\d{{4}}-\d\d?-\d\d?[T ]\d\d?:\d\d?:{_SECONDS}\s*[A-Z+-]"
_WITHOUT_ZONE = (
    rf"\A\s*\d{{4}}(?:-\d\d?(?:-\d\d?(?:[T ]\d\d?(?::\d\d?(?::{_SECONDS})?)?)?)?)?\s*\z"
)


@built_once
def parse_iso_time(value: ColumnOrName) -> Column:
    """Parse an ISO 8601 string, complete or truncated after any field; null if invalid.

    Strings without a time zone are treated as UTC. A time without a date is invalid: Spark would
    default to the current date, so a rerun could publish the row under a different date.
    """
    value = as_text(value)
    utc_text = F.concat(value.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    zoned_text = F.when(value.rlike(_WITH_ZONE), value).when(
        value.rlike(_WITHOUT_ZONE), utc_text
    )
    return zoned_text.try_cast("timestamp")


def parse_epoch_seconds(value: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a timestamp; null outside the years 1 to 9999."""
    value = as_column(value)
    return F.when(value.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(value))


def parse_timestamp(value: ColumnOrName, data_type: DataType) -> Column:
    """Convert a column to a timestamp according to its data type.

    Timestamps pass through, numbers are epoch seconds, and anything else is parsed as ISO 8601.
    """
    if isinstance(data_type, TimestampType):
        return as_column(value)
    if isinstance(data_type, NumericType):
        return parse_epoch_seconds(value)
    return parse_iso_time(value)


def format_iso_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC. It round-trips through :func:`parse_iso_time`."""
    since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")
    utc_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))


def period_number(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole seconds, rounded toward negative infinity."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))
