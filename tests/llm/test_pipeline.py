"""End-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clubledger.llm.tables import read_table
from tests.llm.corpus import collect_by_id, generate_prose, write_corpus

FOOTER = "Written for the monthly letter of the rowing club."
BENCHMARK_ITEM = generate_prose(50, 30, line_words=99)
BODY = generate_prose(9, 200, line_words=999)
TEXTS = {
    0: generate_prose(0, 20_000),
    1: "Too short.",
    2: " | ".join(generate_prose(2, 80).split()),
    3: f"{generate_prose(3, 80)}\n{FOOTER}",
    4: f"{FOOTER}\n{generate_prose(4, 80)}",
    5: f"{generate_prose(5, 80)}\n{FOOTER}",
    6: f"{'spam ' * 50}\n{FOOTER}",
    7: BODY,
    8: f"{BODY} And a little more.",
    9: f"{generate_prose(10, 80)} {BENCHMARK_ITEM} {generate_prose(11, 80)}",
    10: None,
    11: "",
    None: generate_prose(12, 80),
}


@pytest.fixture
def data_dir(tmp_path) -> str:
    rows = [
        (doc_id, text, None, "club", len(text or "")) for doc_id, text in TEXTS.items()
    ]
    return write_corpus(
        tmp_path / "data", documents=[*rows, rows[7]], benchmark=[(1, BENCHMARK_ITEM)]
    )


def test_each_stage_consumes_previous_stage_output(
    spark, data_dir, tmp_path, scalable_plans
):
    encoded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, data_dir, "documents").dtypes for df in stage_dfs
    )
    assert [
        sorted((row.doc_id for row in df.collect()), key=str) for df in stage_dfs
    ] == [
        [0, 3, 4, 5, 7, 7, 8, 9, None],
        [0, 3, 4, 5, 7, 7, 8, 9, None],
        [0, 3, 4, 5, 7, 9, None],
        [0, 3, 4, 5, 7, None],
    ]
    texts = collect_by_id(stage_dfs[-1].select("doc_id", "text", "n_chars"))
    expected_texts = TEXTS | {3: generate_prose(3, 80), 4: generate_prose(4, 80)}
    assert texts == {
        doc_id: (expected_texts[doc_id], len(expected_texts[doc_id]))
        for doc_id in texts
    }
    assert collect_by_id(
        encoded_df.select("doc_id", "source", "round_trip")
    ) == dict.fromkeys(texts, ("club", True))


def test_every_stage_preserves_columns_with_conflicting_names(spark, data_dir):
    extra_cols = [
        "kept",
        "n_words",
        "n_lines",
        "row",
        "size",
        "contaminated",
        "item_id",
        "_facts",
        "_result",
    ]
    docs_df = (
        read_table(spark, data_dir, "documents")
        .filter("doc_id > 0")
        .withColumns(dict.fromkeys(extra_cols, F.lit("mine")))
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        assert set(result_df.select(*extra_cols).collect()) == {
            ("mine",) * len(extra_cols)
        }, name
        assert (
            result_df.columns == docs_df.columns
            or stage is corpus_pipeline.encode_pieces
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
