"""Exact similarity search within MinHash buckets whose members aren't all known to be connected yet.

A membership row represents one document in one bucket. Its ``label`` identifies the group that the document already
belongs to. A bucket with multiple labels is unresolved, or "open".

1. Merge unresolved buckets with the same main label, since they hold mostly the same documents across bands.
2. Prune members that share too few shingles with other groups to match any of their documents. This empties buckets
   caused by shared boilerplate and removes heavily edited copies from large clusters of duplicates.
3. Partition the rest of each bucket into blocks of bounded size and search block pairs in parallel. Blocks of the
   main label are never compared with each other, and only edges that connect two groups are emitted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.llm.arrays import to_list_array, sizes_to_offsets
from clubledger.llm.lookups import lookup_join
from clubledger.llm.minhash import MinHash
from clubledger.llm.tasks import with_computed_columns
from clubledger.operators.joins import salted_join
from clubledger.sources.scratch import materialize

EDGE_SCHEMA = "doc_id bigint, label bigint"

# Approximate maximum block weight. A document's weight is its shingle count plus a fixed cost, which also caps the
# documents per block. Blocks shrink by up to ``_FINEST`` times while a bucket has fewer block pairs than there are tasks.
BLOCK_WEIGHT = 500_000
DOCUMENT_WEIGHT = 2_000
_FINEST = 8


def find_remaining_edges(
    memberships: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough edges to connect every pair of similar documents that share a bucket but have different labels.

    ``memberships`` has ``bucket``, ``doc_id``, ``label``, and the minimum (``fewest``) and maximum (``most``) shingle
    counts of the document's texts.
    """
    # From here on, ``fewest`` is the size of the smallest shingle set in any of a document's unresolved buckets.
    unresolved = lookup_join(
        memberships.drop("fewest"),
        materialize(_find_unresolved_buckets(memberships)),
        "bucket",
    )
    merged = unresolved.groupBy(
        F.col("main_label").alias("bucket"), "doc_id", "label", "most"
    )
    memberships = materialize(merged.agg(_min_shingles_agg()))
    members = texts.join(
        memberships.groupBy("doc_id", "label").agg(_min_shingles_agg()), "doc_id"
    )
    candidate_ids = materialize(_find_candidate_ids(members, minhash))
    memberships, texts = (
        lookup_join(df, candidate_ids, "doc_id", "left_semi")
        for df in (memberships, texts)
    )

    def find_edges(block_pair: pa.Table) -> pa.Table:
        return _find_block_pair_edges(minhash, block_pair)

    return (
        _tiles(memberships)
        .join(texts, "doc_id")
        .groupBy("bucket", "low_block", "high_block")
        .applyInArrow(find_edges, EDGE_SCHEMA)
    )


def _find_unresolved_buckets(memberships: DataFrame) -> DataFrame:
    """Return multi-label buckets with their highest-weight label and the block counts for it and for the rest."""
    target_blocks = math.isqrt(
        2 * int(memberships.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def count_blocks(weight: Column) -> Column:
        return F.ceil(
            F.greatest(
                weight / BLOCK_WEIGHT,
                F.least(weight * _FINEST / BLOCK_WEIGHT, F.lit(target_blocks)),
            )
        )

    label_stats = memberships.groupBy("bucket", "label").agg(
        F.sum(F.col("most") + DOCUMENT_WEIGHT).alias("weight"), _min_shingles_agg()
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        F.count("*").alias("labels"),
        F.sum("weight").alias("weight"),
        F.max(F.struct("weight", "label")).alias("main"),
        _min_shingles_agg(),
    )
    return bucket_stats.filter(F.col("labels") > 1).select(
        "bucket",
        "fewest",
        F.col("main.label").alias("main_label"),
        count_blocks(F.col("weight") - F.col("main.weight")).alias("other_blocks"),
        F.when(
            count_blocks(F.col("weight")) > 1, count_blocks(F.col("main.weight"))
        ).alias("main_blocks"),
    )


def _find_candidate_ids(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ids of texts that could meet the similarity threshold with a text of another label.

    The Jaccard upper bound assumes that the other text contains all of this text's shingles that occur under any
    other label, and is as small as the smallest set in their buckets.
    """

    def compute_shingles(texts: pa.Array) -> dict:
        shingle_sets = minhash.shingles(texts)
        sizes = [len(shingle_set) for shingle_set in shingle_sets]
        return {
            "n_shingles": sizes,
            "shingles": to_list_array(
                np.concatenate(shingle_sets).view(np.int64), sizes_to_offsets(sizes)
            ),
        }

    group_cols = ["doc_id", "n_shingles", "fewest"]
    shingles = with_computed_columns(
        members, compute_shingles, "n_shingles bigint, shingles array<bigint>", "text"
    ).select(*group_cols, "label", F.explode("shingles").alias("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("crosses")
    )
    cross_label_shingles = materialize(
        shingle_flags.filter("crosses").select("shingle")
    )
    overlap_counts = (
        salted_join(
            shingles.drop("label"), cross_label_shingles, ["shingle"], "left_semi"
        )
        .groupBy(*group_cols)
        .count()
    )
    max_overlap = F.col("count")
    min_union = F.col("n_shingles") - max_overlap + F.greatest(max_overlap, "fewest")
    return overlap_counts.filter(minhash.reaches(max_overlap, min_union)).select(
        "doc_id"
    )


def _tiles(memberships: DataFrame) -> DataFrame:
    """Hash-partition unresolved buckets into blocks and replicate each member for every block pair it belongs to."""
    memberships = lookup_join(
        memberships,
        materialize(_find_unresolved_buckets(memberships).drop("fewest")),
        "bucket",
    )
    other_blocks = F.col("other_blocks")
    main_blocks = F.col("main_blocks")
    doc_hash = F.xxhash64("doc_id")
    is_main = main_blocks.isNotNull() & (F.col("label") == F.col("main_label"))
    block = F.when(is_main, other_blocks + F.pmod(doc_hash, main_blocks)).otherwise(
        F.pmod(doc_hash, other_blocks)
    )
    n_partners = F.when(is_main, other_blocks).otherwise(
        other_blocks + F.coalesce(main_blocks, F.lit(0))
    )
    replicated = memberships.withColumns(
        {"block": block, "partner": F.explode(F.sequence(F.lit(0), n_partners - 1))}
    )
    pair_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return replicated.withColumns(pair_cols).select(
        "bucket", *pair_cols, "block", "doc_id", "label"
    )


def _find_block_pair_edges(minhash: MinHash, block_pair: pa.Table) -> pa.Table:
    """Return the edges that connect different groups across two blocks, or within a single block."""
    shingle_sets = minhash.shingles(block_pair["text"].combine_chunks())
    signatures = minhash.signatures(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    doc_ids, blocks, labels = (
        block_pair[name].to_numpy().copy() for name in ("doc_id", "block", "label")
    )
    is_target = blocks == block_pair["high_block"][0].as_py()
    edges = []
    for row in np.flatnonzero(blocks == block_pair["low_block"][0].as_py()):
        passes_size_filter = minhash.reaches(
            np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
        )
        candidates = np.flatnonzero(
            is_target & passes_size_filter & (labels != labels[row])
        )
        match_counts = (signatures[candidates] == signatures[row]).sum(axis=1)
        for candidate in candidates[match_counts >= minhash.least_agreement]:
            if labels[candidate] != labels[row] and minhash.similar(
                shingle_sets[row], shingle_sets[candidate]
            ):
                edges.append((doc_ids[row], doc_ids[candidate]))
                labels[labels == labels[candidate]] = labels[row]
        is_target[row] = False
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "label"]
    )


def _min_shingles_agg() -> Column:
    return F.min("fewest").alias("fewest")
