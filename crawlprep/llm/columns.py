"""Column expressions shared by the operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def row_digest() -> Column:
    """Return a 64-bit hash of ``doc_id`` and ``text`` to distinguish rows that share an ID."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_bytes())
