"""Turn raw documents into training tokens in five sequential stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the auxiliary tables ``labels``
and ``benchmark``. All stages but the last preserve the input columns, and all of them accept an
empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlprep.llm import bpe, plans
from crawlprep.llm.decontamination import without_contaminated
from crawlprep.llm.jaccard_join import remove_near_duplicates
from crawlprep.llm.substring_dedup import deduplicate_substrings
from crawlprep.llm.toxicity import drop_toxic_documents
from crawlprep.sources.fetches import read_table
from crawlprep.storage.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the labels.

    Null and empty texts are kept. Long texts are not truncated, and duplicate rows are kept or
    dropped together.
    """
    lexicon = plans.train_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic_documents(docs, lexicon, plans.DECISION_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of duplicate rows.

    Texts without words and rows without an id are not clustered and are kept. Long texts are
    not truncated.
    """
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in a document with a smaller id.

    ``n_chars`` is recomputed if present. Every row is kept, even if its text becomes empty. Null
    texts stay null, and long texts are not truncated.
    """
    deduplicated_df = deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark text reaches 5%.

    Documents without words are kept. Long texts are not truncated, and duplicate rows are kept
    or dropped together.
    """
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null and empty texts have no tokens.

    Every row is kept, and long texts are not truncated.
    """
    return bpe.encode(docs, plans.load_standard_vocabulary(spark)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    An intermediate result is discarded once the next one has been written.
    """
    workspace = Workspace(spark, "corpus")
    docs = source_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_df = docs
        docs = workspace.save(stage(spark, docs, sf_dir), name)
        if previous_df is not source_df:
            workspace.discard(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the tokenized documents")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, arguments.tables).write.parquet(arguments.output)
