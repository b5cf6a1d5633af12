"""Tests for licence notice detection."""

import re

import pyarrow as pa
import pytest

from clubledger.llm import jobs
from clubledger.llm.licence_notices import NOTICES, Notice
from clubledger.llm.licences import LicenceIndex, scan_licences
from tests.llm.corpus import (
    lowercase_ascii,
    collect_by_id,
    make_df,
    generate_prose,
    read_texts,
    write_corpus,
)

BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MIT_GRANT = next(
    notice.text for notice in NOTICES if notice.text.startswith("Permission is")
)


def labels(text: str) -> set[str]:
    (matches,) = LicenceIndex(NOTICES, 0.7).scan(
        pa.array([f"{generate_prose(1, 50)} {text} {generate_prose(2, 50)}"])
    )["licences"]
    return {match["label"] for match in matches if not match["superseded"]}


def test_each_notice_matches_only_its_own_label():
    assert [notice for notice in NOTICES if labels(notice.text) != {notice.label}] == []


def test_edited_notice_matches_unless_key_phrase_is_missing():
    edited = (
        MIT_GRANT.replace("any person", "anyone at all who is")
        .replace("merge, ", "")
        .replace(" to ", "\n * to ")
    )
    assert labels(edited) == {"mit"}
    assert (
        labels(MIT_GRANT.replace("free of charge", "free of worry but at a charge"))
        == set()
    )


def test_reordered_or_scattered_words_do_not_match():
    assert labels(" ".join(sorted(MIT_GRANT.split()))) == set()
    assert labels(f"under the MIT {generate_prose(3, 9)} license") == set()


def test_rejects_key_phrase_not_in_notice():
    with pytest.raises(ValueError, match="not part of its notice"):
        LicenceIndex([Notice("own", "free for all", ("all free",))], 0.7)


def test_missing_rare_word_lowers_score_more_than_missing_common_word(spark):
    notice = Notice("own", "you may share the quokka with care", ("you may share",))
    texts = [
        "you may share a quokka with care",
        "you may share the thing with care",
        *["the end"] * 20,
    ]
    scores = collect_by_id(
        scan_licences(make_df(spark, enumerate(texts)), [notice]).select(
            "doc_id", "licences.score"
        )
    )
    assert [1] > scores[0][0] > scores[1][0] > [0.7]


def test_job_finds_all_occurrences_of_base_phrases(spark, corpus_dir, tmp_path):
    edge_case_texts = [
        "CC BY-NC cc by nc cc by cc_by_nc-sa 4.0",
        "under the under the MIT\nlicense; apache license,version 2.0 under the mit licenses",
        "cc by\u2011nc, apache license version 20, cc by",
        "nc",
    ]
    data_dir = write_corpus(
        tmp_path, [*edge_case_texts, *read_texts(corpus_dir).values()]
    )
    actual = collect_by_id(jobs.licence_labels(spark, data_dir))
    for doc_id, text in read_texts(data_dir).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        matches = {
            offset: label
            for phrase, label in BASE_NOTICES.items()
            for offset in range(len(words))
            if words[offset : offset + phrase.count(" ") + 1] == phrase.split()
        }
        expected_labels = ",".join(sorted(set(matches.values())))
        *base_fields, all_labels, score = actual[doc_id]
        assert base_fields == [
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            expected_labels,
        ]
        assert set(matches.values()) <= set(all_labels.split(",")) and 0 <= score <= 1
    assert actual[0][-2] == "cc-by-nc,cc-by-nc-sa"
