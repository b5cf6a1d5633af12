"""Joins against materialized lookup tables of any size.

A table whose row count is small enough is broadcast. When a larger table is joined to documents, a Bloom filter on
its keys keeps most non-matching texts out of the shuffle. Above the filter's capacity, both sides are fully shuffled.
All three strategies return the same rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.llm import bloom
from clubledger.llm.tasks import get_unused_column_name
from clubledger.operators.joins import salted_join

MAX_BROADCAST_BYTES = 64 << 20
# Estimated size in Spark of a row with a few numeric or hash columns.
NARROW_ROW_BYTES = 64


def fits_broadcast(lookup_df: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    return lookup_df.count() * row_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    row_bytes: int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Join ``df``, which may be skewed, to a materialized table with no null keys and at most ``row_bytes`` per row.

    The table is broadcast if its row count is small enough. Otherwise both sides are shuffled, with hot keys salted.
    """
    if fits_broadcast(lookup_df, row_bytes):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, [key], how)


def row_key() -> Column:
    """Return a hash key that identifies a document even if ``doc_id`` is null or not unique. Duplicate rows share it."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text")


def semi_join_documents(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` appears in a materialized lookup table."""
    lookup_ids = lookup_df.select("doc_id")
    prefilter = (
        None
        if fits_broadcast(lookup_ids)
        else _build_key_prefilter(F.col("doc_id"), lookup_ids)
    )
    candidates = docs if prefilter is None else docs.filter(prefilter)
    return lookup_join(
        candidates.withColumn("doc_id", F.col("doc_id").cast("bigint")),
        lookup_ids,
        "doc_id",
        "left_semi",
    )


def left_join_as_struct(
    docs: DataFrame, key: Column, lookup_df: DataFrame, small: bool
) -> tuple[DataFrame, str]:
    """Left-join a materialized lookup table as one struct column, and return the result and that column's name.

    The first column of ``lookup_df`` must be its unique key. The columns of ``docs`` are preserved, whatever their
    names. If ``small`` is true, the lookup table is broadcast and texts aren't shuffled.
    """
    struct_col = get_unused_column_name(docs, "_facts")
    key_col = get_unused_column_name(docs, "_key")
    struct_df = lookup_df.select(F.struct(*lookup_df.columns).alias(struct_col))
    join_condition = F.col(key_col) == F.col(struct_col)[lookup_df.columns[0]]
    # Compute the join key first so that a text column used only for the key is pruned before any shuffle.
    keyed = docs.withColumn(key_col, key)
    if small:
        joined = keyed.join(F.broadcast(struct_df), join_condition, "left")
    elif (prefilter := _build_key_prefilter(F.col(key_col), lookup_df)) is None:
        joined = keyed.join(struct_df, join_condition, "left")
    else:
        unmatched = keyed.filter(~prefilter).withColumn(struct_col, F.lit(None))
        joined = (
            keyed.filter(prefilter)
            .join(struct_df, join_condition, "left")
            .union(unmatched)
        )
    return joined.drop(key_col), struct_col


def _build_key_prefilter(key: Column, lookup_df: DataFrame) -> Column | None:
    """Build a Bloom filter predicate on the table's first column, or return None if it exceeds the filter's capacity."""
    if lookup_df.count() > bloom.CAPACITY:
        return None
    key_col, key_type = lookup_df.dtypes[0]
    return bloom.BloomFilter.of(lookup_df, F.xxhash64(key_col)).passes(
        F.xxhash64(key.cast(key_type))
    )
