"""Mine the top collocations per language, ranked by their minimum Dice coefficient.

A phrase with count ``a`` is split into two parts with counts ``l`` and ``r``. Each split is scored
by the Dice coefficient ``2a / (l + r)`` in millionths, and the phrase takes its lowest split score.
Counts come from :mod:`crawlprep.llm.phrase_counts`; the remaining steps are joins on word IDs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlprep.llm.phrase_counts import (
    ID_BYTES,
    PhraseCounts,
    SizingConfig,
    count_phrases,
)
from crawlprep.operators.joins import lookup_join
from crawlprep.operators.ordered import scan_groups, total
from crawlprep.settings import session_setting
from crawlprep.storage.workspace import Workspace

SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_percent: int = 80,
    top: int = 2_000,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Return the ``top`` highest-scoring phrases for each ``lang``.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the
    language's total word count) and ``score``.

    Text is lowercased (ASCII only), split into segments on ``.,;:!?`` and line breaks, and
    tokenized on spaces and tabs. A phrase is 2 to ``max_words`` words within one segment that
    occur at least ``min_count`` times, including overlaps. It is dropped if a single longer phrase
    containing it has at least ``absorbed_percent`` of its count. Ties between splits go to the
    first split, and ties in score are broken by count and then by the phrase's bytes.

    Rows are not deduplicated, and text is never truncated. A null ``lang`` is treated as ``und``.
    Null and empty texts contribute no words, other columns are ignored, and empty input produces
    no rows.
    """
    spark = docs.sparkSession
    with Workspace(spark, "phrases") as scratch:
        # Most stored word IDs are small, which Zstandard exploits and Snappy does not.
        with session_setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
            counts = count_phrases(docs, min_count, max_words, scratch, sizing)
        candidates = scratch.save(
            _drop_subsumed_phrases(counts.phrases, max_words, absorbed_percent)
        )
        scored = scratch.save(_score_candidates(candidates, counts, max_words))
        # Rank in slices to handle skew: one language may account for most of the phrases.
        ranked = scan_groups(
            scored.withColumns({"by_score": -F.col("score"), "by_count": -F.col("a")}),
            ["lang"],
            ["by_score", "by_count", "phrase"],
            earlier={"better": total(F.lit(1))},
            workspace=scratch,
        )
        top_phrases = lookup_join(
            ranked.filter(F.col("better") < top), counts.languages, "lang"
        ).select(
            F.col("lang").cast("string"),
            (F.col("better") + 1).alias("rank"),
            *["phrase", "a", "l", "r", "n", "score"],
        )
        return Workspace(spark, "collocations").save(top_phrases)


def _as_decimal(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def _n_words() -> Column:
    return (F.length("phrase") / ID_BYTES).cast("int")


def _subphrase(start: Column | int, n_words: Column | int) -> Column:
    return F.substr("phrase", F.lit(start * ID_BYTES + 1), F.lit(n_words * ID_BYTES))


def _proper_subphrases(min_words: int, max_words: int) -> Column:
    """Return the distinct subphrases of at least ``min_words`` words, excluding the full phrase."""
    subphrases = [
        F.when(_n_words() >= max(start, 1) + size, _subphrase(start, size))
        for size in range(min_words, max_words)
        for start in range(max_words - size + 1)
    ]
    return F.array_distinct(F.array_compact(F.array(*subphrases).cast("array<binary>")))


def _drop_subsumed_phrases(
    phrases: DataFrame, max_words: int, absorbed_percent: int
) -> DataFrame:
    subphrases = phrases.select(
        F.explode(_proper_subphrases(2, max_words)).alias("phrase"), "count"
    )
    superphrase_counts = subphrases.groupBy("phrase").agg(
        F.max("count").alias("longer")
    )
    is_subsumed = 100 * _as_decimal(F.col("longer")) >= absorbed_percent * _as_decimal(
        F.col("count")
    )
    candidates = phrases.join(superphrase_counts, "phrase", "left").filter(
        ~is_subsumed.eqNullSafe(True)
    )
    return candidates.select("phrase", F.col("count").alias("a"))


def dice_score(joint_count: Column, left_count: Column, right_count: Column) -> Column:
    """Compute the Dice coefficient in millionths, rounded down. Exact for any 64-bit counts."""
    return F.call_function(
        "div",
        2 * SCORE_SCALE * _as_decimal(joint_count),
        _as_decimal(left_count) + _as_decimal(right_count),
    )


def _score_candidates(
    candidates: DataFrame, counts: PhraseCounts, max_words: int
) -> DataFrame:
    """Score each candidate by its lowest-scoring split and decode its word IDs to text.

    Every subphrase of a frequent phrase is also frequent, so one join finds all counts and words.
    """
    ngram_counts = counts.words.unionByName(counts.phrases, allowMissingColumns=True)
    subphrases = candidates.withColumn(
        "part", F.explode(_proper_subphrases(1, max_words))
    )
    subphrase_counts = lookup_join(
        subphrases, ngram_counts.withColumnRenamed("phrase", "part"), "part", "inner"
    )
    map_entry = F.struct(F.hex("part"), F.struct("count", "word"))
    grouped = subphrase_counts.groupBy("phrase", "a").agg(
        F.max("lang").alias("lang"),
        F.map_from_entries(F.collect_list(map_entry)).alias("parts"),
    )

    def lookup_subphrase(start: Column | int, n_words: Column | int) -> Column:
        return F.col("parts")[F.hex(_subphrase(start, n_words))]

    def score_split(k: Column) -> Column:
        left = lookup_subphrase(0, k)["count"]
        right = lookup_subphrase(k, _n_words() - k)["count"]
        score = dice_score(F.col("a"), left, right)
        return F.struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    min_split = F.array_min(
        F.transform(F.sequence(F.lit(1), _n_words() - 1), score_split)
    )
    positions = F.sequence(F.lit(0), _n_words() - 1)
    phrase_text = F.array_join(
        F.transform(positions, lambda i: lookup_subphrase(i, 1)["word"].cast("string")),
        " ",
    )
    scored = grouped.withColumn("cut", min_split)
    return scored.select(
        "lang", phrase_text.alias("phrase"), "a", "cut.l", "cut.r", "cut.score"
    )
