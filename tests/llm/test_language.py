"""Tests for language identification."""

import pickle
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from clubledger.llm import jobs
from clubledger.llm.language import fit_language_profiles, identify_language
from tests.llm.corpus import collect_by_id, make_df, read_rows

SIZE = 400


def ngrams(text: str | None) -> Counter:
    letters = "".join(
        character.lower()[0] if character.isalpha() else " " for character in text or ""
    )
    words = [f" {word} " for word in letters.split()]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return counts


def ranks(counts: Counter) -> dict[str, int]:
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda gram: (-counts[gram], gram))[:SIZE]
        )
    }


def test_job_matches_python_reference(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents")
    counts_by_lang = defaultdict(Counter)
    held_out = {row[0]: crc32(str(row[0]).encode()) % 4 == 2 for row in docs}
    for doc_id, text, lang, *_ in docs:
        if lang and not held_out[doc_id]:
            counts_by_lang[lang] += ngrams(text)
    profiles = {lang: ranks(counts) for lang, counts in counts_by_lang.items()}

    actual = collect_by_id(jobs.languages(spark, corpus_dir))
    for doc_id, text, *_ in docs:
        doc_ranks = ranks(ngrams(text))
        distance, lang = min(
            (
                sum(
                    abs(profile[ngram] - rank) if ngram in profile else SIZE
                    for ngram, rank in doc_ranks.items()
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        expected = (
            (lang, pytest.approx(1 - distance / (len(doc_ranks) * SIZE)))
            if doc_ranks
            else ("und", 0)
        )
        assert actual[doc_id] == (held_out[doc_id], *expected)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predicted = collect_by_id(
        jobs.languages(spark, medium_dir)
        .filter("held_out")
        .select("doc_id", "lang_pred")
    )
    is_correct = [
        predicted[row[0]] == (row[2],)
        for row in read_rows(medium_dir, "documents")
        if row[0] in predicted
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)


def test_tie_breaking_and_empty_profiles(spark):
    docs = make_df(
        spark,
        [("same words", "zz"), ("same words", "aa"), ("123", "00")],
        "text string, lang string",
    )
    assert identify_language(docs, fit_language_profiles(docs)).first()[2:] == (
        "aa",
        1.0,
    )
    assert identify_language(
        docs, fit_language_profiles(docs.filter("lang = '00'"))
    ).first()[2:] == ("und", 0.0)


def test_distinguishes_thousands_of_languages_in_linear_space(spark):
    # Each synthetic language has one unique letter and one word shared by all languages.
    rows = [(i, f"{chr(0x4E00 + i) * 3} ok", f"l{i}") for i in range(2500)]
    docs = make_df(spark, rows, "doc_id bigint, text string, lang string")
    profiles = fit_language_profiles(docs)
    predicted = collect_by_id(
        identify_language(docs, profiles).select("doc_id", "lang_pred", "score")
    )
    assert predicted == {doc_id: (lang, 1.0) for doc_id, _, lang in rows}
    assert len(pickle.dumps(profiles)) <= 22 * sum(
        len(ngrams(text)) for _, text, _ in rows
    )
