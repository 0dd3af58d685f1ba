"""Column expressions. Everything here uses Spark's built-in functions and runs in the JVM."""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's functions do."""
    return F.col(value) if isinstance(value, str) else value


def as_text(value: ColumnOrName) -> Column:
    """Cast a column to string, whatever its source type. Catalyst removes redundant casts."""
    return as_column(value).cast("string")


def built_once(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for calls whose arguments are all column names.

    Every node of an expression costs several calls to the JVM, which adds up to a noticeable
    part of a small run or of a micro-batch.
    """
    cached_builder = functools.cache(builder)

    @functools.wraps(builder)
    def wrapper(*args, **kwargs) -> Column:
        is_cacheable = all(
            isinstance(value, str) for value in (*args, *kwargs.values())
        )
        return (cached_builder if is_cacheable else builder)(*args, **kwargs)

    return wrapper


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Prefix helper column names with enough underscores to avoid collisions with ``df``."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]
