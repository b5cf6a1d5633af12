"""Contract tests for each operator on nulls, duplicate rows, column name collisions and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from clubledger.llm.decontamination import flag_contamination
from clubledger.llm.jobs import URL_RULES
from clubledger.llm.language import fit_language_profiles, identify_language
from clubledger.llm.licences import scan_licences
from clubledger.llm.line_dedup import deduplicate_lines
from clubledger.llm.pii import find_personal_data
from clubledger.llm.quality import fit_line_model, score_quality
from clubledger.llm.segmentations import sample_segmentations
from clubledger.llm.tables import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from clubledger.llm.url_filter import filter_urls
from tests.llm.corpus import make_df, generate_prose
from tests.scale import inspecting_plans

# The email address is synthetic.
TEXT = f"{generate_prose(1, 40)}\nWrite to ann@example.com. Released under the MIT License."
URL = "http://example.org/es/"
ROWS = [
    (1, TEXT, "xx", URL),
    (1, TEXT, "xx", URL),
    (None, TEXT, None, URL),
    (2, None, "xx", None),
    (None,) * 4,
]
PASSTHROUGH_COLUMNS = [
    "_result",
    "_RESULT_",
    "_facts",
    "_salt",
    "_0",
    "row_key",
    "line",
    "window",
    "a.b",
]

# Each entry is (operator, (output column, expected value for TEXT, expected value for null input)).
OPERATORS = {
    "decontamination": (
        lambda docs: flag_contamination(
            docs, docs.select(F.col("doc_id").alias("item_id"), "text")
        ),
        ("contaminated", True, False),
    ),
    "pii": (
        find_personal_data,
        ("spans", [("email", TEXT.index("ann@"), TEXT.index(". Released"))], []),
    ),
    "licences": (scan_licences, ("n_words", 50, 0)),
    "urls": (lambda docs: filter_urls(docs, URL_RULES), ("verdict", "block", "allow")),
    "quality": (
        lambda docs: score_quality(
            docs, fit_line_model(docs, docs.withColumn("quality", F.col("doc_id") % 2))
        ),
        ("kept", True, False),
    ),
    "lines": (deduplicate_lines, ("n_lines", 3, 1)),
    "language": (
        lambda docs: identify_language(docs, fit_language_profiles(docs)),
        ("lang_pred", "xx", "und"),
    ),
    "pieces": (
        lambda docs: sample_segmentations(
            docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
        ),
        ("round_trip", True, True),
    ),
}


@pytest.fixture(scope="module")
def results(spark) -> dict[tuple[str, int], Future]:
    """Run each operator on the edge-case table and an empty one, concurrently because tiny jobs are latency-bound."""

    def run_operator(name: str, num_rows: int) -> list:
        operator, (output_col, _, _) = OPERATORS[name]
        docs = make_df(
            spark,
            ROWS[:num_rows],
            "doc_id bigint, text string, lang string, url string",
        ).coalesce(1)
        return operator(
            docs.select(
                "*",
                *(
                    F.lit("mine").alias(column)
                    for column in [*PASSTHROUGH_COLUMNS, output_col.upper()]
                ),
            )
        ).collect()

    with inspecting_plans(spark), ThreadPoolExecutor(4) as pool:
        return {
            (name, num_rows): pool.submit(run_operator, name, num_rows)
            for name in OPERATORS
            for num_rows in (len(ROWS), 0)
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(results, name):
    rows, (_, (output_col, expected_for_text, expected_for_null)) = (
        results[name, len(ROWS)].result(),
        OPERATORS[name],
    )
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row[0]) for row in ROWS
    )
    for row in rows:
        assert row[output_col] == (expected_for_text if row.url else expected_for_null)
        assert output_col.upper() not in row and all(
            row[column] == "mine" for column in PASSTHROUGH_COLUMNS
        )
    first, duplicate = (row for row in rows if row.doc_id == 1)
    assert first == duplicate


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(results, name):
    assert results[name, 0].result() == []
