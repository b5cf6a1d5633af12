"""Tests for PII detection. All names, addresses, numbers and credentials here are synthetic."""

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clubledger.llm import jobs
from clubledger.llm.pii import (
    default_model,
    find_personal_data,
    fit_entity_model,
    detect_pii_spans,
)
from clubledger.llm.pii_examples import generate_synthetic_examples
from clubledger.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from clubledger.llm.skip_chain import Graph, SkipChainCrf
from tests.llm.corpus import collect_by_id, make_df, generate_prose, read_texts


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.sub("[^0-9]", "", match)]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(
                int(char)
                for i, digit in enumerate(digits[::-1])
                for char in str(digit << i % 2)
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_mentions(
    text: str, model: SkipChainCrf | None = None
) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in detect_pii_spans(
            model or default_model(), pa.array([text])
        )[0]
    ]


def test_pattern_spans_match_reference_regexes():
    rng = Random(0)
    parts = [
        "1",
        "0",
        "25",
        "256",
        "4111 1111 1111 1111",
        "1.2.",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "@",
        "a.b",
        "_",
        "é٣",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(5000)]
    assert {kind for text in texts for kind, _, _ in reference_spans(text)} == set(
        PATTERN_KINDS
    )
    for text in texts:
        assert sorted(find_pattern_spans(text)) == sorted(reference_spans(text)), text


def test_pattern_matching_stays_linear_on_long_runs():
    assert find_pattern_spans("7" * 300_000 + ".1.1.1 " + "a" * 300_000 + "@") == []


def test_job_reports_pattern_spans_with_few_false_positives(spark, corpus_dir):
    results = collect_by_id(jobs.personal_data(spark, corpus_dir))
    false_positives = 0
    for doc_id, text in read_texts(corpus_dir).items():
        spans = reference_spans(text)
        expected_spans = [":".join(map(str, span)) for span in spans]
        *counts, digest, all_spans = results[doc_id]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in all_spans.split(",") if span.startswith(PATTERN_KINDS)
        ] == expected_spans
        assert "secret:" in all_spans or 'token = "' not in text
        false_positives += (
            all_spans != ",".join(expected_spans) and "token" not in text.lower()
        )
    assert false_positives <= len(results) // 100


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions():
    uncued_text = f"The board asked Okafor about Lisbon.\n{generate_prose(1, 500)}\nThey thanked OKAFOR for the trip to Lisbon."
    text = f"We met Dr. Okafor in the hall.\n{generate_prose(2, 500)}\n{uncued_text}"
    assert detect_mentions(text) == [
        ("name", "Okafor"),
        ("name", "Okafor"),
        ("name", "OKAFOR"),
    ]
    assert detect_mentions(uncued_text) == []
    assert detect_mentions(
        text, replace(default_model(), skip=np.zeros_like(default_model().skip))
    ) == [("name", "Okafor")]
    assert detect_pii_spans(default_model(), pa.array([text, uncued_text]))[1] == []


@pytest.mark.parametrize(
    ("before", "after"), [(0, 50), (25, 25), (50, 0), (1000, 1000)]
)
@pytest.mark.parametrize(
    ("cue", "kind", "subject", "bystander"),
    [
        ("We met Dr. {} in the hall.", "name", "Okafor", "Lisbon"),
        # These identifiers and keys are synthetic test data.
        ("Her passport number is {}.", "identifier", "X1234567", "Y7654321"),
        (
            'We set token = "{}" there.',
            "secret",
            "0a1b2c3d4e5f60718297",
            "f9e8d7c6b5a403122137",
        ),
    ],
)
def test_single_cue_labels_all_mentions_of_only_the_cued_entity(
    cue, kind, subject, bystander, before, after
):
    uncued_text = (
        f"They asked about {subject} again. They asked about {bystander} again."
    )
    text = " ".join(
        [*[uncued_text] * before, cue.format(subject), *[uncued_text] * after]
    )
    assert detect_mentions(text) == [(kind, subject)] * (before + 1 + after)


def test_label_propagates_through_nearby_mentions():
    text = (
        "We met Dr. Okafor in the hall. It was Okafor, yes Okafor, who spoke. "
        + "They asked Okafor again. " * 3
    )
    assert detect_mentions(text) == [("name", "Okafor")] * 6


def test_evidence_propagates_along_long_chain():
    model = SkipChainCrf(
        np.array([[0.0, 0.0], [0.0, 5.0]]), 20 * np.eye(2), np.zeros((2, 2))
    )
    nodes = np.arange(40)
    graph = Graph(
        (nodes == 0).astype(int)[None],
        np.stack([nodes[:-1], nodes[1:]]),
        np.zeros((2, 0), int),
    )
    assert model.propagate(graph)[0][1] == pytest.approx(
        np.full(40, 1 / (1 + np.exp(-5)))
    )


def test_spans_are_independent_of_batching():
    texts = [text for text, _ in generate_synthetic_examples(50, seed=2)]
    unbatched_spans = [
        detect_pii_spans(default_model(), pa.array([text]))[0] for text in texts
    ]
    assert detect_pii_spans(default_model(), pa.array(texts)) == unbatched_spans


@pytest.mark.parametrize(
    "refrain",
    ["Lisbon ", "We flew to Lisbon again. ", "IT!! WAS!! LISBON!! ", "see 7654321, "],
)
def test_repetition_alone_is_not_flagged_as_pii(refrain):
    assert detect_mentions(refrain * 200) == []


def test_detects_addresses_identifiers_and_names():
    text = "She lives at 42 Maple Street, and her passport number is X1234567. Ask for John Smith or Mr J. Doe."
    assert detect_mentions(text) == [
        ("address", "42 Maple Street"),
        ("identifier", "X1234567"),
        ("name", "John Smith"),
        ("name", "J. Doe"),
    ]


def test_precision_and_recall_on_held_out_examples():
    def to_char_labels(rows) -> set[tuple]:
        return {
            (i, kind, pos)
            for i, row_spans in enumerate(rows)
            for kind, start, end in row_spans
            for pos in range(start, end)
        }

    texts, spans = zip(*generate_synthetic_examples(200, seed=1))
    expected = to_char_labels(spans)
    predicted = to_char_labels(detect_pii_spans(default_model(), pa.array(texts)))
    assert len(expected & predicted) >= 0.95 * len(predicted) and len(
        expected & predicted
    ) >= 0.85 * len(expected)


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([(0, 3)], 1e-9), ([(0, 3), (2, 4)], 0.02)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_cycles(
    skips, tolerance
):
    rng = np.random.default_rng(0)
    chain = [(0, 1), (1, 2), (3, 4)]
    model = SkipChainCrf(
        rng.normal(size=(3, 5)), rng.normal(size=(3, 3)), rng.normal(size=(3, 3))
    )
    marginals = np.zeros((3, 5))
    pair_counts = np.zeros((2, 3, 3))
    for labels in product(range(3), repeat=5):
        edge_labels = [
            (kind, labels[a], labels[b])
            for kind, edges in enumerate((chain, skips))
            for a, b in edges
        ]
        edge_score = sum(
            (model.chain, model.skip)[kind][a, b] for kind, a, b in edge_labels
        )
        weight = np.exp(model.weights[labels, range(5)].sum() + edge_score)
        marginals[labels, range(5)] += weight
        np.add.at(pair_counts, tuple(zip(*edge_labels)), weight)
    normalizer = marginals[:, 0].sum()
    beliefs, inferred_pair_counts = model.propagate(
        Graph(np.arange(5)[None], np.array(chain).T, np.array(skips).T)
    )
    assert beliefs == pytest.approx(marginals / normalizer, abs=tolerance)
    assert np.array(inferred_pair_counts) == pytest.approx(
        pair_counts / normalizer, abs=tolerance
    )


def test_training_on_custom_annotations(spark):
    def make_text(name: str) -> str:
        return f"seat taken | {name} | paid"

    rows = [
        (make_text(name), [("name", 13, 18)]) for name in ("Abcde", "Fghij", "Klmno")
    ] * 100
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    assert detect_mentions(make_text("Zorbek")) == []
    assert detect_mentions(make_text("Zorbek"), fit_entity_model(annotated_df)) == [
        ("name", "Zorbek")
    ]


def test_redacts_overlapping_spans_once(spark):
    docs_df = make_df(
        spark, [(1, "😀 ask Dr. Okafor at 10.0.0.1@example.com or +1 (555) 010-0199.")]
    )
    assert (
        find_personal_data(docs_df, redact=True).first().text
        == "😀 ask Dr. <NAME> at <EMAIL> or <PHONE>."
    )
