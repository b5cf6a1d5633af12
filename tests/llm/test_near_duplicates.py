"""Tests for near-duplicate detection against a brute-force pairwise reference."""

from collections.abc import Iterable
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clubledger.llm import jobs, open_buckets
from clubledger.llm.minhash import MinHash
from clubledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from clubledger.llm.stars import find_connected_components
from tests.llm.corpus import (
    lowercase_ascii,
    collect_by_id,
    make_df,
    split_words,
    generate_prose,
    read_texts,
    write_corpus,
)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def reference_near_dedup(texts: dict[int, str], threshold_pct: int) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(lowercase_ascii(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return {
        doc_id: (len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in reference_components(shingles, edges).items()
    }


def make_borderline_texts() -> list[str]:
    """Build a near-threshold cluster, an overlap chain, texts sharing a passage, and pairs at and below the threshold."""
    rng = Random(0)

    def replace_random_words(words: list[str], num_edits: int) -> str:
        replacements = dict.fromkeys(
            rng.sample(range(0, len(words), 6), num_edits), "other"
        )
        return " ".join(replacements.get(i, word) for i, word in enumerate(words))

    base_words = generate_prose(1, 150).split()
    chain_words = generate_prose(2, 400).split()
    texts = [replace_random_words(base_words, rng.randint(0, 5)) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_prose(3, 80)} {generate_prose(seed, 5 + seed % 20)}"
        for seed in range(100, 160)
    ]
    for seed, prefix_length in ((4, 89), (5, 88), (6, 84), (7, 83)):
        words = [f"w{seed}x{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    rng.shuffle(texts)
    return texts


def test_job_matches_brute_force_reference(spark, corpus_dir, tmp_path, scalable_plans):
    data_dir = write_corpus(
        tmp_path, [None, *make_borderline_texts(), *read_texts(corpus_dir).values()]
    )
    assert collect_by_id(jobs.near_duplicates(spark, data_dir)) == reference_near_dedup(
        read_texts(data_dir), 85
    )


def test_groups_match_reference_with_small_blocks_and_no_broadcast(
    spark, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(open_buckets, "BLOCK_WEIGHT", 12 * open_buckets.DOCUMENT_WEIGHT)
    texts = dict(enumerate(make_borderline_texts()))
    assert collect_by_id(
        find_near_duplicate_groups(make_df(spark, texts.items()))
    ) == reference_near_dedup(texts, 80)


def test_large_cluster_and_shared_passage_need_no_pairwise_search(spark, monkeypatch):
    original_tiles = open_buckets._tiles
    candidate_counts = []
    monkeypatch.setattr(
        open_buckets,
        "_tiles",
        lambda candidates: candidate_counts.append(candidates.count())
        or original_tiles(candidates),
    )
    cluster_texts = [f"{generate_prose(1, 200)} copy {i}" for i in range(1000)]
    paired_texts = [
        f"{generate_prose(2, 90)} {generate_prose(seed, 60)} {suffix}"
        for seed in range(100, 400)
        for suffix in ("one", "two")
    ]
    assert (
        find_near_duplicate_groups(
            make_df(spark, enumerate(cluster_texts + paired_texts))
        )
        .filter("kept")
        .count()
        == 1 + 300
    )
    assert candidate_counts == [0]


def test_null_and_duplicate_ids(spark):
    text_a = generate_prose(1, 60)
    text_b = generate_prose(2, 60)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, None),
        (7, f"{text_a} more"),
        (7, text_b),
        (3, f"{text_b} more"),
        (9, ""),
    ]
    groups = find_near_duplicate_groups(
        make_df(spark, rows).selectExpr("*", "0 AS kept", "0 AS node")
    ).collect()
    assert sorted(
        ((row.doc_id, row.component_id, row.kept) for row in groups), key=str
    ) == [
        (3, 3, True),
        *[(5, 3, False)] * 3,
        *[(7, 3, False)] * 2,
        (9, 9, True),
        (None, None, True),
    ]


def test_rows_with_same_id_share_component_when_one_is_an_exact_duplicate(spark):
    text_a = generate_prose(1, 60)
    text_b = generate_prose(2, 60)
    docs = make_df(
        spark,
        [
            (1, text_a),
            (5, text_a),
            (5, text_b),
            (3, f"{text_b} more"),
            (8, text_a),
            (8, None),
        ],
    )
    assert {row.component_id for row in find_near_duplicate_groups(docs).collect()} == {
        1
    }
    assert collect_by_id(drop_near_duplicates(docs)) == {1: (text_a,)}


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(0.5)
    words = [f"w{i}" for i in range(1004)]
    signature_a, signature_b = minhash.signatures(
        minhash.shingles(pa.array([" ".join(words), " ".join(words[:604])]))
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(0.6, abs=0.04)


@pytest.mark.parametrize("threshold", [0.8, 0.85, 1.0])
def test_lsh_bands_bound_false_negative_rate_at_threshold(threshold):
    minhash = MinHash(threshold)
    assert (1 - threshold**minhash.band_rows) ** minhash.bands <= minhash.miss
    assert 0.5 * minhash.hashes < minhash.least_agreement <= threshold * minhash.hashes


def test_connected_components_on_shuffled_chain_and_star_graph(spark, scalable_plans):
    chain = Random(0).sample(range(-10, 30), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    labels = reference_components({node for edge in edges for node in edge}, edges)
    components = find_connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert dict(components.collect()) == {
        node: label for node, label in labels.items() if node != label
    }
