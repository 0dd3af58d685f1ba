"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

Rows = list[tuple[int | None, str | None]]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Rows, num_partitions: int = 3) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with output and internal names, plus a passthrough ``note``."""
    internal_columns = (
        "_computed",
        "_digest",
        "_found",
        "_row",
        "_slice",
        "_COPY",
        "row",
        "key",
        "count",
    )
    return docs.withColumns(
        {name: F.lit("extra") for name in (*names, *internal_columns, "note")}
    )


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_text(seed: int, length: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "Lo", "mé", "nu", "Él", "ß", "ti", "or", "en", "ap"]
    word_ids = (rng.randrange(vocabulary) for _ in range(length))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def apply_random_edits(
    text: str, seed: int, num_edits: int, vocabulary: int = 5_000
) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = generate_text(rng.random(), 1, vocabulary)
    return " ".join(tokens)


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, blanks, very long texts, duplicate rows and duplicate IDs."""
    long_text = generate_text(901, 40_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\v\f "),
        (9004, long_text),
        (9005, apply_random_edits(long_text, 1, 30)),
        (9006, "a" * 20_000),
        (9007, "a" * 9_000 + " b c \x00 \x1c 😀  \n\n don't <|endoftext|> ２２"),
        (9008, generate_text(902, 40)),
        (9008, generate_text(902, 40)),
        (9009, generate_text(903, 40)),
        (9009, generate_text(904, 40)),
        (None, generate_text(902, 40)),
        (None, None),
        (-5, "Two  WORDS"),
        (2**62, "two words\n"),
    ]
