from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlprep.llm.blocks import DocumentBlocks
from tests.helpers import collect_multiset
from tests.llm.corpora import documents, generate_text


@pytest.mark.parametrize("large", [False, True])
def test_duplicates_do_not_skew_blocks_and_each_gets_a_result(
    spark, workspace, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [(n, generate_text(n, 10)) for n in range(300)] + [(1, generate_text(1, 10))]
    rows += [(7, generate_text(0, 50))] * 300 + [(None, None)] * 300
    blocks = DocumentBlocks(documents(spark, rows), workspace, block_bytes=4_000)

    block_sizes = blocks.rows.groupBy("block").agg(
        F.sum(F.length("text") + 32).alias("size")
    )
    assert blocks.rows.count() == 303
    assert max(collect_multiset(block_sizes, "size")) < 8_000
    text_lengths = blocks.rows.select(
        "digest", "doc_id", F.length("text").alias("size")
    )
    expected = Counter((doc_id, len((text or "").encode())) for doc_id, text in rows)
    assert collect_multiset(blocks.for_every_copy(text_lengths)) == expected
