"""Near-duplicate detection using MinHash LSH, candidate verification and connected components.

To avoid comparing all pairs within a bucket:

1. Documents with identical shingle sets are collapsed into one representative.
2. Each document is compared with one leader, the member of its buckets with the most collisions. This resolves a
   group of near-duplicates with one comparison per member, regardless of group size.
3. A bucket whose members don't all share a leader gets an exact search, as described in ``open_buckets``.

Every candidate edge is first filtered by signature and then verified on the full shingle sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clubledger.llm.arrays import to_list_array
from clubledger.llm.lookups import (
    left_join_as_struct,
    fits_broadcast,
    lookup_join,
    semi_join_documents,
)
from clubledger.llm.minhash import MinHash
from clubledger.llm.open_buckets import EDGE_SCHEMA, find_remaining_edges
from clubledger.llm.stars import find_connected_components
from clubledger.llm.tasks import flat_map
from clubledger.operators.joins import salted_join
from clubledger.session import run_in_parallel
from clubledger.sources.scratch import materialize

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_key binary, buckets array<bigint>, signature array<bigint>"
_BYTE_LSB_MASK = 0x0101010101010101


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document is the one kept.

    A null text or one without words matches nothing. Rows that share an id count as one document, which has the
    edges of all its texts. A row with a null id has no edges and no component, and is kept. Other columns are
    ignored, and empty input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        flat_map(
            texts, partial(_compute_sketches, minhash), _SKETCH_SCHEMA, "text", "doc_id"
        )
    )

    is_comparable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    identical_sets = (
        sketches.filter(is_comparable)
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("original"), _size_agg())
    )
    representatives = materialize(identical_sets.filter(F.col("size") > 1).drop("size"))
    doc_nodes = lookup_join(sketches, representatives, "set_key", "left").withColumn(
        "node", F.coalesce("original", "doc_id")
    )

    edges = _build_similarity_edges(
        texts,
        doc_nodes.filter(is_comparable & (F.col("node") == F.col("doc_id"))),
        minhash,
    )
    components = find_connected_components(
        edges.unionByName(_build_duplicate_id_edges(doc_nodes))
    )
    doc_components = lookup_join(
        doc_nodes.select("doc_id", "n_shingles", "node"), components, "node", "left"
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node"))
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return doc_components.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one full row per group from :func:`find_near_duplicate_groups`, plus all rows with a null id."""
    groups = find_near_duplicate_groups(docs, minhash).filter(
        F.col("doc_id").isNotNull()
    )
    status_by_id = groups.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), _size_agg()
    )
    duplicates = materialize(status_by_id.filter(~F.col("kept") | (F.col("size") > 1)))
    flagged, status_col = left_join_as_struct(
        docs, F.col("doc_id"), duplicates, fits_broadcast(duplicates)
    )
    deduplicated = flagged.filter(F.col(status_col).isNull())
    if not duplicates.filter("kept").isEmpty():
        min_text_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias(
            status_col
        )
        representatives = (
            flagged.filter(F.col(status_col)["kept"])
            .groupBy("doc_id")
            .agg(min_text_row)
        )
        deduplicated = deduplicated.union(representatives.select(f"{status_col}.*"))
    return deduplicated.drop(status_col)


def _build_similarity_edges(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough verified edges to connect every pair of similar documents that share a bucket."""
    members = materialize(_find_bucket_collisions(sketches))
    member_texts = semi_join_documents(texts.dropna(), members).distinct()
    texts, candidate_pairs = run_in_parallel(
        texts.sparkSession,
        lambda: materialize(member_texts),
        lambda: materialize(_select_candidate_leaders(members, minhash)),
    )
    leader_edges = materialize(_verify_candidate_pairs(candidate_pairs, texts, minhash))
    memberships = lookup_join(members, leader_edges, "doc_id", "left").select(
        F.explode("buckets").alias("bucket"),
        "doc_id",
        F.coalesce("label", "doc_id").alias("label"),
        "fewest",
        "most",
    )
    return leader_edges.unionByName(find_remaining_edges(memberships, texts, minhash))


def _build_duplicate_id_edges(doc_nodes: DataFrame) -> DataFrame:
    """Return edges that keep a duplicated id in one component when its texts map to different representatives."""
    edges = doc_nodes.select("doc_id", F.col("node").alias("label")).dropna()
    id_flags = edges.groupBy("doc_id").agg(
        (F.min("label") != F.max("label")).alias("divided")
    )
    return lookup_join(
        edges,
        materialize(id_flags.filter("divided").select("doc_id")),
        "doc_id",
        "left_semi",
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with those ``buckets`` and the sum of their sizes as ``popularity``."""
    memberships = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        memberships.groupBy("bucket").agg(_size_agg()).filter(F.col("size") > 1)
    )
    collisions_by_doc = lookup_join(memberships, shared_buckets, "bucket").groupBy(
        "doc_id"
    )
    # Join signatures last to avoid shuffling each one once per band.
    doc_summaries = sketches.groupBy("doc_id").agg(
        F.min("signature").alias("signature"),
        F.min("n_shingles").alias("fewest"),
        F.max("n_shingles").alias("most"),
    )
    members = collisions_by_doc.agg(
        F.collect_set("bucket").alias("buckets"), F.sum("size").alias("popularity")
    )
    return members.join(doc_summaries, "doc_id")


def _select_candidate_leaders(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Set each document's ``label`` to its highest-``popularity`` bucket leader with enough signature matches."""
    rank = F.struct("popularity", F.col("doc_id").alias("label"))
    memberships = members.select(
        "doc_id", "signature", rank.alias("rank"), F.explode("buckets").alias("bucket")
    )
    leaders = materialize(
        memberships.groupBy("bucket").agg(
            F.max(F.struct("rank", "signature")).alias("leader")
        )
    )
    is_match = (
        _count_signature_matches(F.col("signature"), F.col("leader.signature"), minhash)
        >= minhash.least_agreement
    )
    candidates = salted_join(memberships, leaders, ["bucket"]).filter(
        (F.col("leader.rank.label") != F.col("doc_id")) & is_match
    )
    return candidates.groupBy("doc_id").agg(
        F.max("leader.rank")["label"].alias("label")
    )


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def verify_batch(
        doc_texts: pa.Array, leader_texts: pa.Array, doc_ids: pa.Array, labels: pa.Array
    ) -> dict[str, pa.Array]:
        is_similar = list(
            map(
                minhash.similar,
                minhash.shingles(doc_texts),
                minhash.shingles(leader_texts),
            )
        )
        return {
            "doc_id": doc_ids.filter(is_similar),
            "label": labels.filter(is_similar),
        }

    text_pairs = salted_join(
        lookup_join(texts, candidate_pairs, "doc_id"),
        texts.toDF("label", "leading"),
        ["label"],
    )
    return flat_map(
        text_pairs, verify_batch, EDGE_SCHEMA, "text", "leading", "doc_id", "label"
    )


def _compute_sketches(minhash: MinHash, texts: pa.Array, doc_ids: pa.Array) -> dict:
    """Compute sketches, storing one byte per MinHash value, eight per bigint. The truncation can only add matches."""
    shingle_sets = minhash.shingles(texts)
    signatures = minhash.signatures(shingle_sets)
    packed = (
        np.pad(signatures.astype(np.uint8), ((0, 0), (0, -minhash.hashes % 8)))
        .ravel()
        .view(np.int64)
    )
    row_offsets = np.arange(len(texts) + 1)
    return {
        "doc_id": doc_ids,
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "set_key": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "buckets": to_list_array(
            minhash.buckets(signatures).ravel(), row_offsets * minhash.bands
        ),
        "signature": to_list_array(packed, row_offsets * (len(packed) // len(texts))),
    }


def _count_signature_matches(first: Column, second: Column, minhash: MinHash) -> Column:
    """Count the matching MinHash values in two packed signatures."""

    def count_differing_bytes(left: Column, right: Column) -> Column:
        bits = left.bitwiseXOR(right)
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(_BYTE_LSB_MASK))

    return F.aggregate(
        F.zip_with(first, second, count_differing_bytes),
        F.lit(minhash.hashes),
        lambda acc, x: acc - x,
    )


def _size_agg() -> Column:
    return F.count("*").alias("size")
