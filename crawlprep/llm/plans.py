"""Predefined pipelines that run the training-data operators over a directory of tables.

Each pipeline takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``:
``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text) and ``embeddings`` (vec_id, embedding). Large output values are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlprep.llm import bpe, lexicon_fit, neighbours, quality, sharding, toxicity
from crawlprep.llm.collocations import mine_collocations
from crawlprep.llm.columns import text_bytes
from crawlprep.llm.decontamination import find_contamination
from crawlprep.llm.jaccard_join import find_near_duplicate_groups
from crawlprep.llm.labels import in_fold, select_labelled_examples
from crawlprep.llm.substring_dedup import remove_duplicate_spans
from crawlprep.llm.suffix_tree_lm import fit_suffix_tree, score_with_suffix_tree
from crawlprep.llm.token_shards import write_token_shards
from crawlprep.sources.fetches import read_table
from crawlprep.storage import files
from crawlprep.storage.workspace import Workspace

DECISION_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored: DataFrame, score_col: str, held_out: Column, *extra_cols: str
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= DECISION_THRESHOLD).cast("int").alias("predicted"),
        *extra_cols,
    )


def train_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """Fit a toxicity lexicon on the labelled documents, holding out one of four folds."""
    return lexicon_fit.fit_lexicon(
        select_labelled_examples(docs, labels.filter(~in_fold(4, 2)), "toxic")
    )


def load_standard_vocabulary(
    spark: SparkSession, directory: str | None = None
) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from ``directory``, which defaults to $TOKENIZER_DIR."""
    return bpe.Vocabulary.load(
        spark, files.join(directory or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at a 5-word-shingle Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, and flag those whose labels were held out."""
    docs = _read_documents(spark, data_dir)
    lexicon = train_lexicon(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, lexicon)
    scored = scored.withColumn("terms", F.array_join("toxic_terms", ","))
    return _select_predictions(scored, "toxicity", in_fold(4, 2), "terms")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards by id, and report their shard after adding a 17th."""
    tree = sharding.ShardTree.regular(regions=2, racks=2, shards=4)
    sizes = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    assigned = sharding.assign_shards(sizes, tree, identity=sizes.columns)
    rebalanced = sharding.place(
        assigned, tree.grown(), names=("_region", "_rack", "grown_shard")
    )
    return rebalanced.select(
        *sizes.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, and flag the held-out fold (one of five)."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality.fit_quality_model(select_labelled_examples(docs, labels, "quality"))
    return _select_predictions(
        quality.score_quality(docs, model), "quality", held_out, "weakest_term"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=10)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, and return digests of the token ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    return bpe.encode(docs, load_standard_vocabulary(spark), and_decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix-tree language model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", in_fold(7, 2))
    model = fit_suffix_tree(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_with_suffix_tree(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and return per-document statistics."""
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_duplicate_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: words covered and items hit."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each one's offset and checksum."""
    tokenizer_path = files.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    output_dir = Workspace(spark, "tokens").root
    shards = write_token_shards(
        _read_documents(spark, data_dir), output_dir, tokenizer_path, END_OF_DOCUMENT
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 4 words with a minimum count of 30."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
