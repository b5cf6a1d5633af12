"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest

from clubledger.llm import jobs
from clubledger.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from clubledger.llm.templates import tokenise
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    generate_prose,
    read_rows,
    read_texts,
)

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market and buys {k} melons for {sign}{price} apiece. On the way back {a} gives "
    "{b} half of the melons. How many melons does {b} carry for the remaining {n} {unit}?"
)
ORIGINAL = QUESTION_TEMPLATE.format(
    a="Tomas", b="Ingrid", n=12, unit="miles", k="eight", sign="$", price="2.50"
)
VARIANT = QUESTION_TEMPLATE.format(
    a="Priya", b="Élodie", n="1,300", unit="meters", k=44, sign="€", price=7
)
VERBOSE_VARIANT = QUESTION_TEMPLATE.format(
    a="Mary Jane Okafor",
    b="Jean-Luc",
    n="one hundred and five",
    unit="yards",
    k="forty-four",
    sign="£",
    price="3/4",
)
SHORT_QUESTION = "Name the smallest odd perfect square"
UNCONTAMINATED = (False, None, False)

CASES = {
    "word for word": (ORIGINAL, (True, 7, False)),
    "other names, numbers and units": (VARIANT, (True, 7, True)),
    "values of several words": (VERBOSE_VARIANT, (True, 7, True)),
    "in small letters": (ORIGINAL.lower(), (True, 7, False)),
    "in capitals": (ORIGINAL.upper(), (True, 7, False)),
    "in title case": (ORIGINAL.title(), (True, 7, False)),
    "rewrapped": (
        ORIGINAL.replace(" the ", "\n  the ").replace("?", ""),
        (True, 7, False),
    ),
    "with a word added": (
        VARIANT.replace("way back", "long way back"),
        (True, 7, True),
    ),
    "only its first sentence": (ORIGINAL.partition(" On ")[0], (True, 7, False)),
    "twice, with different values": (
        f"{VARIANT} {VARIANT.replace('Priya', 'Omar')}",
        (True, 7, True),
    ),
    "a short item": (SHORT_QUESTION, (True, 8, False)),
    "roles mixed up": (
        VARIANT.replace("does Élodie", "does Priya").replace("ng 1,300", "ng 9"),
        UNCONTAMINATED,
    ),
    "everyone the same person": (
        VARIANT.replace("Élodie", "Priya").replace("44", "7"),
        UNCONTAMINATED,
    ),
    "the same full name twice": (
        VERBOSE_VARIANT.replace("Jean-Luc", "Mary Jane Okafor").replace(
            "3/4", "forty-four"
        ),
        UNCONTAMINATED,
    ),
    "a common phrase": (
        "to the market and buys eight melons for lunch",
        UNCONTAMINATED,
    ),
    "the same words in another order": (
        " ".join(sorted(ORIGINAL.split())),
        UNCONTAMINATED,
    ),
    "most of a short item": (SHORT_QUESTION.replace("square", "cube"), UNCONTAMINATED),
}


@pytest.fixture(scope="module")
def tables(spark):
    texts = [
        f"{generate_prose(i, 30)} {text} {generate_prose(-i, 30)}"
        for i, (text, _) in enumerate(CASES.values())
    ]
    items = [
        (7, ORIGINAL),
        (7, ORIGINAL),
        (9, ORIGINAL),
        (8, SHORT_QUESTION),
        (10, None),
        (11, ""),
        (12, "4 + 4"),
    ]
    return make_df(spark, enumerate(texts)), make_df(
        spark, items, "item_id bigint, text string"
    )


@pytest.fixture(scope="module")
def verdicts(tables):
    return collect_by_id(
        flag_contamination(*tables).select(
            "doc_id", "contaminated", "item_id", "reparameterised"
        )
    )


@pytest.mark.parametrize(("number", "case"), list(enumerate(CASES)))
def test_contamination_verdict(verdicts, number, case):
    assert verdicts[number] == CASES[case][1]


def test_match_offsets_are_in_code_points(spark, tables):
    text = f"😀 é\n{VARIANT} Then more."
    match = (
        find_benchmark_matches(make_df(spark, [(1, text)]), tables[1])
        .filter("item_id = 7")
        .first()
    )
    assert (text[match.start : match.end + 1], match.coverage, match.consistency) == (
        VARIANT,
        1,
        1,
    )


def test_short_values_fully_cover_item_with_multiword_values(spark):
    items = make_df(spark, [(1, VERBOSE_VARIANT)], "item_id bigint, text string")
    docs = make_df(
        spark,
        [
            (1, ORIGINAL),
            (2, VERBOSE_VARIANT),
            (3, re.sub(r"[-./?]", " ", VERBOSE_VARIANT.lower())),
        ],
    )
    matches = find_benchmark_matches(docs, items).select(
        "doc_id", "coverage", "consistency", "reparameterised"
    )
    assert collect_by_id(matches) == {
        1: (1, 1, True),
        2: (1, 1, False),
        3: (1, 1, False),
    }


def test_items_with_few_literals_match_on_original_values(spark):
    median = "Find the median of 12, 45, 7, 88, 23, 56, 91, 34, 67, 18, 72, 5, 39, 60"
    scores = "Tomas wrote down all of the scores: 3, 14, 15, 92, 65, 35, 89, 79, 32, 38, 46, 26"
    items = [
        median,
        "What is 4821 * 377 + 9150?",
        "6113 * 829",
        scores,
        "Add up " + "0, " * 20,
    ]
    cases = [
        *((item, (item_id, 1, False)) for item_id, item in enumerate(items)),
        (median.upper().replace(",", ""), (0, 1, False)),
        (scores.replace("Tomas", "Priya"), (3, 1, True)),
        ("What is 4821 * 377 + 9151?", (None, 0, False)),
        ("829 * 6113", (None, 0, False)),
        (f"Find the median of {list(range(100, 114))}", (None, 0, False)),
        ("0, " * 8, (None, 0, False)),
    ]
    docs = make_df(
        spark,
        enumerate(
            f"{generate_prose(1, 30)} {text} {generate_prose(2, 30)}"
            for text, _ in cases
        ),
    )
    flagged = flag_contamination(
        docs, make_df(spark, enumerate(items), "item_id bigint, text string")
    )
    actual = collect_by_id(
        flagged.select("doc_id", "item_id", "coverage", "reparameterised")
    )
    assert actual == {doc_id: expected for doc_id, (_, expected) in enumerate(cases)}


def test_template_values_respect_punctuation_text_boundaries_and_max_length():
    expected_part_counts = {
        "Ann Lee": 1,
        "Ann, Lee": 2,
        "1 2 3 4 5": 1,
        "1 2 3 4 5 6": 6,
        "": 0,
        "a hundred": 2,
        "and five": 2,
    }
    template, _ = tokenise(pa.array(list(expected_part_counts))).templates()
    assert np.diff(template.parts.bounds).tolist() == list(
        expected_part_counts.values()
    )


def test_drop_contaminated_without_broadcast(tables, nothing_broadcast):
    clean_ids = {
        doc_id
        for doc_id, (_, (contaminated, _, _)) in enumerate(CASES.values())
        if not contaminated
    }
    assert collect_by_id(drop_contaminated(*tables)).keys() == clean_ids


def test_job_flags_exactly_the_documents_with_13gram_overlap(spark, medium_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for _, text in read_rows(medium_dir, "benchmark"))
    )
    expected = {
        doc_id: (bool(extract_ngrams(text) & benchmark_ngrams),)
        for doc_id, text in read_texts(medium_dir).items()
    }
    assert (
        collect_by_id(
            jobs.benchmark_contamination(spark, medium_dir).select(
                "doc_id", "contaminated"
            )
        )
        == expected
    )
    assert (True,) in expected.values()
