"""Labelled training examples and cross-validation folds for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 50_000


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether CRC-32 of ``doc_id`` as text, modulo ``n_folds``, is ``fold``. False for null."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return F.coalesce(assigned_fold == fold, F.lit(False))


def select_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``label`` for documents whose ``label_col`` in ``labels`` is 0 or 1.

    At most ``max_examples`` ids are sampled by hash, which bounds the broadcast size.
    Null ids and other label values are ignored, and an id with both labels is labelled 1.
    """
    label = F.col(label_col).try_cast("int")
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
