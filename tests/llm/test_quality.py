"""Tests for document quality metrics and the line classification CRF."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from clubledger.llm import jobs
from clubledger.llm.line_crf import LineCrf
from clubledger.llm.line_features import FEATURES
from clubledger.llm.quality import fit_line_model, score_quality
from clubledger.llm.tables import read_table
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    split_words,
    generate_prose,
    read_texts,
)


def reference_quality_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_job_metrics_match_python_reference(spark, corpus_dir):
    results = collect_by_id(jobs.quality_verdicts(spark, corpus_dir))
    for doc_id, text in read_texts(corpus_dir).items():
        *metrics, kept, content_ratio = results[doc_id]
        assert tuple(metrics) == reference_quality_metrics(text)
        assert kept == (not metrics[-1] and content_ratio >= 0.5)


def test_base_rule_thresholds(spark):
    repeated_phrase = " ".join("abcdefghijkl")
    filler = [f"w{i}" for i in range(56)]
    texts = [
        filler[:19],
        filler[:20],
        [repeated_phrase, *filler, repeated_phrase],
        [repeated_phrase, *filler[1:], repeated_phrase],
    ]
    scored_df = score_quality(
        make_df(spark, enumerate(map(" ".join, texts))), LineCrf.prior()
    )
    assert collect_by_id(
        scored_df.select("doc_id", "n_words", "n_repeat_words", "base_failed")
    ) == {
        0: (19, 0, True),
        1: (20, 0, False),
        2: (80, 24, False),
        3: (79, 24, True),
    }


def test_short_lines_inherit_neighbour_labels_and_content_ratio_sets_verdict(spark):
    menu = "Home | About | Login\nSubscribe to our newsletter\nSome other things\nCOPYRIGHT 2024 | TERMS"
    article = f"{generate_prose(1, 25)}\nSome other things\n\n{generate_prose(2, 25)}"
    docs_df = make_df(
        spark, enumerate([f"Menu\n{article}", f"{menu}\n{generate_prose(3, 9)}"])
    )
    assert collect_by_id(
        score_quality(docs_df, LineCrf.prior()).select(
            "doc_id", "content_lines", "base_failed", "kept"
        )
    ) == {
        0: ([False, True, True, True], False, True),
        1: ([False, False, False, False, True], False, False),
    }


def test_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for n_lines in [1, 2, 7] * 10:
        model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(n_lines, 3))
        labellings = np.array(list(product((0, 1), repeat=n_lines)))
        scores = labellings @ features @ model.weights + model.transitions[
            labellings[:, :-1], labellings[:, 1:]
        ].sum(1)
        assert (
            model.decode(features, np.array([0, 0, n_lines])).tolist()
            == labellings[scores.argmax()].tolist()
        )
        probs = np.exp(scores) / np.exp(scores).sum()
        assert model.marginals(features[None])[0][0] == pytest.approx(
            probs @ labellings
        )


def test_training_overrides_prior():
    rng = np.random.default_rng(0)
    digits_index = FEATURES.index("digits")
    labels = rng.integers(2, size=(100, 1)).repeat(6, axis=1)
    features = np.zeros((100, 6, len(FEATURES)))
    features[:, :, 0], features[:, :, digits_index] = 1, labels
    model = LineCrf.fit(features, labels)
    assert (
        model.decode(features.reshape(600, -1), np.arange(0, 601, 6)).tolist()
        == labels.ravel().tolist()
    )


def test_training_lines_are_sampled_across_whole_document(spark, monkeypatch):
    def make_text(doc_id: int) -> str:
        """Build 40 equal-length lines, each with a digit count equal to its zero-based index."""
        return "\n".join(("7" * i).ljust(40, chr(ord("a") + doc_id)) for i in range(40))

    docs_df = make_df(spark, [(doc_id, make_text(doc_id)) for doc_id in range(26)])
    labels_df = make_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(26)],
        "doc_id bigint, quality bigint",
    )
    monkeypatch.setattr(
        LineCrf,
        "fit",
        lambda features, labels: features[:, :, FEATURES.index("digits")].ravel(),
    )
    relative_positions = fit_line_model(docs_df, labels_df)
    assert (
        np.histogram(relative_positions, bins=4, range=(0, 1))[0].min()
        >= len(relative_positions) / 8
    )
    assert (
        fit_line_model(docs_df.repartition(5), labels_df).tolist()
        == relative_positions.tolist()
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    labels_df = read_table(spark, medium_dir, "labels")
    scored_df = score_quality(
        docs_df, fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
