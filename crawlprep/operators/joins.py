"""Many-to-one joins that broadcast small lookups and otherwise salt hot keys to handle skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from crawlprep.functions import named

BROADCAST_BYTES = 16 * 2**20
# Maximum number of keys to salt. Any other key accounts for under 0.1% of the rows.
HEAVY_KEYS = 1_000
ROWS_PER_SALT = 50_000
# Maximum Bloom filter size in 64-bit words, enough for about ten million keys.
FILTER_WORDS = 2**21


def byte_size(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the size in bytes of string and fixed-width data."""
    var_width_cols = [
        f.name for f in rows.schema if isinstance(f.dataType, (StringType, BinaryType))
    ]
    lengths = (
        F.coalesce(F.octet_length(named(name)), F.lit(0)) for name in var_width_cols
    )
    return F.coalesce(
        F.sum(sum(lengths, F.lit(16 * len(rows.columns)).cast("long"))), F.lit(0)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` (``left`` or ``inner``) to a ``lookup`` with one or a few rows per ``key``.

    A lookup of at most :data:`BROADCAST_BYTES` is broadcast. Measuring it runs one small job
    unless ``lookup_bytes`` gives an upper bound, so it should be materialized or cheap to compute.
    A larger lookup uses a shuffle join in which the most frequent keys of ``rows`` are salted.
    """
    if lookup_bytes is None:
        lookup_bytes = lookup.agg(byte_size(lookup)).first()[0]
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), key, how)
    return _salted_join(rows, lookup, key, how)


def semi_join(rows: DataFrame, keys: DataFrame, exact: bool = True) -> DataFrame:
    """Return the rows whose join key appears in ``keys``.

    ``keys`` has a single column, named after one in ``rows``, and should be materialized or cheap
    to compute. Rows are filtered before any shuffle: by a broadcast join if the keys are small
    enough, and otherwise by a Bloom filter followed by an exact join. With ``exact=False`` that
    last join is skipped, so ``rows`` is never shuffled but false positives may remain.
    """
    key, keys, can_broadcast = _prepare_join_keys(rows, keys)
    if can_broadcast:
        return rows.join(F.broadcast(keys), key, "left_semi")
    candidates_df = rows.join(*_build_bloom_filter(keys, key), "left_semi")
    return (
        _salted_join(candidates_df, keys.distinct(), key, "left_semi")
        if exact
        else candidates_df
    )


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that :func:`semi_join` drops. Only Bloom filter matches are shuffled."""
    key, keys, can_broadcast = _prepare_join_keys(rows, keys)
    if can_broadcast:
        return rows.join(F.broadcast(keys), key, "left_anti")
    unmatched_df, candidates_df = (
        rows.join(*_build_bloom_filter(keys, key), how) for how in ("anti", "semi")
    )
    return unmatched_df.unionByName(
        _salted_join(candidates_df, keys.distinct(), key, "left_anti")
    )


def _prepare_join_keys(rows: DataFrame, keys: DataFrame) -> tuple[str, DataFrame, bool]:
    """Return the key name, ``keys`` cast to its type in ``rows``, and whether to broadcast them."""
    (key,) = keys.columns
    keys = keys.select(named(key).cast(rows.schema[key].dataType).alias(key))
    return key, keys, keys.agg(byte_size(keys)).first()[0] <= BROADCAST_BYTES


def _build_bloom_filter(keys: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of at most :data:`FILTER_WORDS` rows and its join condition."""
    key_hash = F.xxhash64(named(key))
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(FILTER_WORDS))
    one = F.lit(1).cast("long")
    bit_offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, offset) for offset in bit_offsets
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return F.broadcast(bloom_df), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )


def _salted_join(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    hot_keys_df = F.broadcast(
        rows.groupBy(F.col(key).alias("_heavy"))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_heavy")
        .limit(HEAVY_KEYS)
        .select(
            "_heavy", F.ceil(F.col("count") / ROWS_PER_SALT).cast("int").alias("_salts")
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, F.col(key).eqNullSafe(F.col("_heavy")), "left")
        return joined_df.withColumn("_salt", salt).drop("_heavy", "_salts")

    # Salt by partition id: it separates exact duplicates and, unlike rand(), is stable on retry.
    salted_rows = add_salt(rows, F.spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
