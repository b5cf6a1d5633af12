"""Lookup joins return the same rows whether they use a broadcast, a Bloom prefilter or a full shuffle."""

import pytest
from pyspark.sql import functions as F

from clubledger.llm import bloom, lookups
from tests.llm.corpus import make_df
from tests.support import assert_same_rows

ROWS = [
    *((doc_id, f"text {doc_id}") for doc_id in range(300)),
    (3, "again"),
    (4, None),
    (None, "no id"),
]
LOOKUP_VALUES = {doc_id: -doc_id for doc_id in range(0, 400, 3)}


@pytest.mark.parametrize(
    ("cells", "capacity"),
    [(1024, 1000), (4, 1000), (4, 0)],
    ids=["roomy filter", "crowded filter", "no filter"],
)
def test_bloom_prefilter_does_not_drop_or_duplicate_rows(
    spark, nothing_broadcast, monkeypatch, cells, capacity
):
    monkeypatch.setattr(bloom, "MAX_CELLS", cells)
    monkeypatch.setattr(bloom, "CAPACITY", capacity)
    docs = make_df(spark, ROWS).withColumn("doc_id", F.col("doc_id").cast("int"))
    lookup = make_df(spark, LOOKUP_VALUES.items(), "doc_id bigint, fact bigint")

    joined, struct_col = lookups.left_join_as_struct(
        docs, F.col("doc_id"), lookup, small=False
    )
    actual = joined.select("doc_id", "text", F.col(struct_col)["fact"]).collect()
    assert_same_rows(actual, [(*row, LOOKUP_VALUES.get(row[0])) for row in ROWS])
    assert_same_rows(
        lookups.semi_join_documents(docs, lookup).collect(),
        [row for row in ROWS if row[0] in LOOKUP_VALUES],
    )


@pytest.mark.parametrize(
    ("entries", "most_strangers"), [(256, 0.001), (16 * 1024, 0.2)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, entries, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_CELLS", 1024)
    might_contain = bloom.BloomFilter.of(spark.range(entries), F.xxhash64("id")).passes(
        F.xxhash64("id")
    )
    assert spark.range(entries).filter(might_contain).count() == entries
    assert (
        spark.range(-100_000, 0).filter(might_contain).count()
        < most_strangers * 100_000
    )
