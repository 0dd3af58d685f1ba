"""Detect benchmark passages in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A
document can contain a window only if it contains all of its shingles, so the join prefix is just
the rarest shingle. A match on that shingle determines the window's start position. Candidates
that extend beyond the document bounds are dropped, and the rest are verified word by word. Only
built-in Spark expressions are used.

Windows are deduplicated across items before the join. Each occurrence includes the few context
words needed to verify it, so verification does not shuffle full document text.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlprep.functions import unique_column_names
from crawlprep.functions.text import fingerprint
from crawlprep.llm.columns import row_digest
from crawlprep.operators.joins import anti_join, lookup_join, semi_join
from crawlprep.storage.workspace import Workspace, leaves_only_its_result

_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def split_words(text: Column) -> Column:
    """Tokenize text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    normalized = F.translate(
        F.coalesce(text.cast("string"), F.lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _shingle_hash(words: Column, start: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, start + i) for i in range(size)])


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its item IDs as JSON (``items``) and their hash (``holders``)."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        split_words(F.col("text")).alias("words"),
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        items.withColumn("start", F.explode(starts))
        .groupBy(
            F.array_join(F.slice("words", F.col("start"), window_words), " ").alias(
                "window"
            )
        )
        .agg(F.to_json(F.sort_array(F.collect_set("item_id"))).alias("items"))
        .withColumn("holders", fingerprint("items"))
    )


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each window into one row per shingle, with the shingle's offset in the window."""
    tokenized = (
        windows.withColumn("words", F.split("window", " "))
        .withColumn("length", F.size("words"))
        .withColumn("size", F.least("length", F.lit(shingle_words)))
    )
    offsets = F.sequence(F.lit(0), F.col("length") - F.col("size"))
    shingle = _shingle_hash(F.col("words"), F.col("offset"), shingle_words).alias(
        "shingle"
    )
    return tokenized.withColumn("offset", F.explode(offsets)).select(
        "window", "holders", "length", "size", "offset", shingle
    )


def _find_shingle_occurrences(
    docs: DataFrame, shingles: DataFrame, window_words: int
) -> DataFrame:
    """Find candidate matches of benchmark shingles, with context words starting at ``first``."""
    sizes = [row.size for row in shingles.select("size").distinct().collect()] or [1]
    probe_hashes = F.array(
        *[_shingle_hash(F.col("words"), F.col("position"), size) for size in sizes]
    )
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
    doc_shingles = (
        docs.select(
            row_digest().alias("digest"), split_words(F.col("text")).alias("words")
        )
        .withColumn("position", F.explode(positions))
        .withColumn(
            "shingle", F.explode(probe_hashes) if len(sizes) > 1 else probe_hashes[0]
        )
    )
    context_start = F.greatest(
        F.col("position") - (window_words - max(sizes)), F.lit(0)
    )
    return semi_join(
        doc_shingles, shingles.select("shingle").distinct(), exact=False
    ).select(
        "digest",
        F.size("words").alias("n_words"),
        "position",
        "shingle",
        context_start.alias("first"),
        F.slice(
            "words", context_start + 1, F.col("position") - context_start + window_words
        ).alias("around"),
    )


def _select_rarest_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingle, dropping windows with a shingle that never occurs."""
    shingle_counts = shingles.join(
        occurrences.groupBy("shingle").count(), "shingle", "left"
    )
    sort_key = F.struct(F.zeroifnull("count").alias("count"), "offset", "shingle")
    rarest = shingle_counts.groupBy("window", "holders", "length").agg(
        F.min(sort_key).alias("rarest")
    )
    return rarest.filter("rarest.count > 0").select(
        "window", "holders", "length", "rarest.offset", "rarest.shingle"
    )


def _verified(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates and return one row per exact match of a window in a document."""
    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    candidate_words = F.slice("around", start - F.col("first") + 1, F.col("length"))
    return (
        lookup_join(occurrences, prefixes, "shingle", "inner")
        .filter(
            F.when(in_bounds, F.array_join(candidate_words, " ") == F.col("window"))
        )
        .select("digest", "n_words", start.alias("start"), "length", "holders")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of ``spans``, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        new_words = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    initial_state = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, initial_state, merge_span)["words"].cast("long")


@leaves_only_its_result
def _findings(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    min_hit_percent: int = 5,
    *,
    workspace: Workspace,
) -> DataFrame:
    """Compute ``hit_spans``, ``n_hit``, ``items`` and ``contaminated`` per matched ``digest``."""
    windows = workspace.save(_build_benchmark_windows(benchmark, window_words))
    shingles = workspace.save(_window_shingles(windows, shingle_words))
    occurrences = workspace.save(
        _find_shingle_occurrences(docs, shingles, window_words)
    )
    hits = workspace.save(
        _verified(
            occurrences, workspace.save(_select_rarest_shingles(shingles, occurrences))
        )
    )

    # The collected arrays are bounded: spans by document length, items by the benchmark ID count.
    spans = hits.groupBy("digest", "n_words").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("hit_spans")
    )
    item_lookup = windows.select("holders", "items").distinct()
    items = (
        lookup_join(
            hits.select("digest", "holders").distinct(), item_lookup, "holders", "inner"
        )
        .select(
            "digest",
            F.explode_outer(F.from_json("items", "array<string>")).alias("item"),
        )
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    hit_stats = spans.withColumn(
        "n_hit", _count_covered_words(F.col("hit_spans"))
    ).join(items, "digest")
    meets_threshold = 100 * F.col("n_hit") >= min_hit_percent * F.col("n_words").cast(
        "long"
    )
    return hit_stats.withColumn("contaminated", meets_threshold).drop("n_words")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    shingle_words: int = 5,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    The added columns are ``n_words``; ``n_hit``, the number of words covered by any window match;
    ``hit_spans``, the matches as zero-based start word and length; ``items``, the distinct IDs of
    the matched items, sorted as strings; and ``contaminated``, true if there is a match and at
    least ``min_hit_percent`` of the words are covered. ``shingle_words`` affects only performance.

    Null and empty texts have no words, in both documents and items, and text is never truncated.
    An item with a null ID still produces matches but is omitted from ``items``. Each row of
    ``docs`` is evaluated on its own text, regardless of its ID. An empty benchmark produces no
    matches, and empty ``docs`` produces no rows.
    """
    hits = _findings(docs, benchmark, window_words, shingle_words, min_hit_percent)
    hits_bytes = (
        hits.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    digest_col, hit_col = unique_column_names(docs, "digest", "found")
    hits = hits.select("digest", F.struct("*")).toDF(digest_col, hit_col)
    keyed_docs = docs.withColumns(
        {
            digest_col: row_digest(),
            "n_words": F.size(split_words(F.col("text"))).cast("long"),
        }
    )
    defaults = {
        "hit_spans": F.array(),
        "n_hit": 0,
        "items": F.array(),
        "contaminated": False,
    }
    output_cols = {
        name: F.coalesce(F.col(hit_col)[name], F.lit(value))
        for name, value in defaults.items()
    }
    joined = lookup_join(keyed_docs, hits, digest_col, lookup_bytes=hits_bytes)
    return joined.withColumns(output_cols).drop(digest_col, hit_col)


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving the input columns."""
    contaminated = (
        _findings(docs, benchmark, **settings).filter("contaminated").select("digest")
    )
    keyed_docs = docs.select(row_digest().alias("digest"), F.struct("*").alias("row"))
    return anti_join(keyed_docs, contaminated).select("row.*")
