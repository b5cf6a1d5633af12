"""Tests for segmentation sampling, checked against exhaustive enumeration."""

import math
from collections import Counter
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from clubledger.llm import jobs
from clubledger.llm.lattice import Vocabulary
from clubledger.llm.segmentations import decode_pieces, sample_segmentations
from clubledger.llm.tables import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    generate_prose,
    read_texts,
)


@cache
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


def reference_probabilities(text: str, alpha: float) -> dict[tuple[int, ...], float]:
    def enumerate_segmentations(suffix: str) -> Iterator[tuple[int, ...]]:
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := processor().piece_to_id(suffix[:length]):
                yield from (
                    (piece_id, *tail_ids)
                    for tail_ids in enumerate_segmentations(suffix[length:])
                )

    scores = Vocabulary(
        Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    ).log_probabilities
    weights = {
        ids: math.exp(alpha * scores[list(ids)].sum())
        for ids in enumerate_segmentations(f" {text}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def has_multiple_segmentations(text: str) -> bool:
    """Return whether the text contains a multi-character piece, which could also be encoded per character."""
    normalized = f" {text}".replace(" ", "▁")
    spans = (
        (start, end)
        for start in range(len(normalized))
        for end in range(start + 2, min(start + 16, len(normalized)) + 1)
    )
    return any(processor().piece_to_id(normalized[start:end]) for start, end in spans)


def collect_segmentations(docs_df, **options) -> dict[int, list]:
    encoded_df = sample_segmentations(
        docs_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), **options
    )
    return dict(encoded_df.select("doc_id", "segmentations").collect())


def test_job_samples_are_distinct_and_decode_to_original_text(spark, corpus_dir):
    results = collect_by_id(jobs.sampled_pieces(spark, corpus_dir))
    for doc_id, text in read_texts(corpus_dir).items():
        samples, round_trip = results[doc_id]
        assert round_trip and {
            processor().decode(sample.ids) for sample in samples
        } == {text}
        assert len({tuple(sample.ids) for sample in samples}) == len(samples)
        assert len(samples) == (2 if has_multiple_segmentations(text) else 1)
        assert all(
            sample.log_probability <= 0 and -math.inf < sample.log_inclusion <= 0
            for sample in samples
        )


def test_returns_all_segmentations_when_sample_size_exceeds_total(spark):
    expected = reference_probabilities("in the 7", alpha=0.5)
    samples = collect_segmentations(
        make_df(spark, [(1, "in the 7")]), samples=len(expected) + 5
    )[1]
    assert len(samples) == len(expected) > 20
    assert {
        tuple(sample.ids): math.exp(sample.log_probability) for sample in samples
    } == pytest.approx(expected)
    assert {sample.log_inclusion for sample in samples} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_scores(spark):
    expected = reference_probabilities("to an", alpha=0.1)
    trials = 12_000
    rows = collect_segmentations(
        spark.range(trials).selectExpr("id AS doc_id", "'to an' AS text"),
        samples=3,
        alpha=0.1,
    ).values()
    first_counts, second_counts = (
        Counter(tuple(samples[rank].ids) for samples in rows) for rank in (0, 1)
    )
    estimates = Counter()
    for sample in (sample for samples in rows for sample in samples):
        estimates[tuple(sample.ids)] += (
            math.exp(sample.log_probability - sample.log_inclusion) / trials
        )
    for ids, prob in expected.items():
        second_prob = sum(
            other_prob * prob / (1 - other_prob)
            for other_ids, other_prob in expected.items()
            if other_ids != ids
        )
        assert first_counts[ids] / trials == pytest.approx(prob, abs=0.015)
        assert second_counts[ids] / trials == pytest.approx(second_prob, abs=0.015)
        assert estimates[ids] == pytest.approx(prob, abs=0.015)


def test_samples_depend_on_key_and_seed_but_not_on_other_rows(spark):
    docs_df = make_df(
        spark, [(doc_id, generate_prose(doc_id // 2, 60)) for doc_id in range(12)]
    )
    baseline = collect_segmentations(docs_df.coalesce(1))
    assert collect_segmentations(docs_df.filter("doc_id > 2").repartition(3)) == {
        key: baseline[key] for key in range(3, 12)
    }
    assert (
        baseline[0] != baseline[1]
        and collect_segmentations(docs_df, seed=1)[0] != baseline[0]
    )


def test_decoding_matches_sentencepiece(spark):
    rows = [[1, *processor().encode(text), 2] for text in EDGE_CASE_TEXTS[1:]] + [
        [processor().piece_to_id("<0xFF>")]
    ]
    ids_df = spark.createDataFrame(
        [*enumerate(rows), (-1, None)], "doc_id bigint, ids array<int>"
    )
    decoded = dict(
        decode_pieces(ids_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
        .select("doc_id", "text")
        .collect()
    )
    assert decoded == {-1: None, **dict(enumerate(processor().decode(rows)))}
