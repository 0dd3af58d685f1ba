"""Generate a deterministic corpus of synthetic HTML fetches for load tests of any size.

Each random value is a hash of the seed, the row ID and a per-field salt. No state is shared
between rows, so a seed produces the same rows regardless of partitioning or task retries.
"""

import itertools
import math
import string
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlprep.functions.times import format_iso_time

DEFAULT_HOST_COUNT = 5
DEFAULT_ROWS = 10_000
DEFAULT_SEED = 13
SECONDS_BETWEEN_FETCHES = 5
NOT_FOUND_PERCENT = 5
PARAGRAPH_LENGTHS = (200, 4_000)

_HEADING_WORDS = (
    "anchor archive browser crawler domain fetch header index link markup page robots sitemap"
).split()
_LETTERS = string.ascii_lowercase + " "
_SYMBOLS_PER_DRAW = 3
# A row is about 5 kB, so this keeps each file close to 128 MB.
_ROWS_PER_FILE = 25_000


def generate_hosts(count: int = DEFAULT_HOST_COUNT) -> tuple[str, ...]:
    """Return ``count`` distinct hostnames under the reserved ``.example`` TLD."""
    return tuple(f"site-{number}.example" for number in range(1, count + 1))


def resolve_row_count(
    rows: int = DEFAULT_ROWS,
    target_mb: float | None = None,
    target_gb: float | None = None,
    avg_doc_kb: float = 2,
) -> int:
    """Return the row count from ``target_gb``, ``target_mb`` or ``rows``, in order of precedence.

    ``avg_doc_kb`` only converts a target size to a row count; it does not affect page size.
    """
    if target_gb is None and not target_mb:
        return rows
    target_bytes = target_mb * 2**20 if target_gb is None else target_gb * 2**30
    return max(1, int(target_bytes // max(256, avg_doc_kb * 1024)))


def _random_int_below(upper_bound: int, hash_col: Column) -> Column:
    return F.pmod(hash_col, F.lit(upper_bound)).cast("int")


def _random_string(
    symbols: Sequence[str], separator: str, count: Column, hash_col: Column
) -> Column:
    """Join at least ``count`` independent, uniform samples from ``symbols`` with ``separator``.

    Spark interprets the lambda once per array element, so sampling precomputed triples reduces
    the number of evaluations.
    """
    triples = [
        separator.join(t) for t in itertools.product(symbols, repeat=_SYMBOLS_PER_DRAW)
    ]
    lookup = F.split(F.lit(",".join(triples)), ",")
    # Halve the hash so that the sequence cannot overflow.
    start = F.shiftright(hash_col, 1)
    seeds = F.sequence(start, start + F.floor(count / _SYMBOLS_PER_DRAW))
    samples = F.transform(
        seeds, lambda n: F.get(lookup, _random_int_below(len(triples), F.xxhash64(n)))
    )
    return F.array_join(samples, separator)


def generate_fetches(
    spark: SparkSession,
    rows: int,
    hosts: Sequence[str] = generate_hosts(),
    start: datetime | None = None,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``rows`` fetches, five seconds apart from ``start`` (default now; UTC if naive)."""
    if not hosts:
        raise ValueError("A corpus needs at least one host")
    start = start or datetime.now(timezone.utc)
    start_epoch = int(start.replace(tzinfo=start.tzinfo or timezone.utc).timestamp())
    parallelism = spark.sparkContext.defaultParallelism
    partitions = partitions or max(parallelism, math.ceil(rows / _ROWS_PER_FILE))

    def hash_row(salt: str) -> Column:
        return F.xxhash64(F.lit(seed), "id", F.lit(salt))

    def random_int(salt: str, upper_bound: int) -> Column:
        return _random_int_below(upper_bound, hash_row(salt))

    min_length, max_length = PARAGRAPH_LENGTHS
    length = min_length + random_int("length", max_length - min_length + 1)
    word_count = F.greatest(F.floor(length / 6), F.lit(10)).cast("int")
    words = _random_string(_HEADING_WORDS, " ", word_count, hash_row("words"))
    heading = F.call_function("substring_index", words, F.lit(" "), word_count)
    paragraph = F.left(
        _random_string(_LETTERS, "", length, hash_row("letters")), length
    )
    host = F.get(F.lit(list(hosts)), random_int("host", len(hosts)))
    fetched_at = F.timestamp_seconds(
        start_epoch + SECONDS_BETWEEN_FETCHES * F.col("id")
    )
    status = F.when(random_int("status", 100) < NOT_FOUND_PERCENT, 404).otherwise(200)
    html_template = "<html><body><h1>%s</h1><p>%s</p></body></html>"
    return spark.range(rows, numPartitions=partitions).select(
        F.concat(F.lit("doc_"), "id").alias("doc_id"),
        F.concat(F.lit("https://"), host, F.lit("/article/"), "id").alias("url"),
        format_iso_time(fetched_at).alias("fetch_timestamp"),
        status.cast("bigint").alias("http_status"),
        F.lit("text/html").alias("content_type"),
        F.format_string(html_template, heading, paragraph).alias("raw_html"),
    )


def write_corpus(
    spark: SparkSession,
    output_path: str,
    rows: int,
    hosts: Sequence[str] = generate_hosts(),
    start: datetime | None = None,
    seed: int = DEFAULT_SEED,
) -> None:
    """Overwrite ``output_path`` with JSON Lines files that can be used as job input."""
    generate_fetches(spark, rows, hosts, start, seed).write.mode("overwrite").json(
        output_path
    )
