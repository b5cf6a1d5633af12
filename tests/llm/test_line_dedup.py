"""Tests for line deduplication, line index inserts and deletes, and the index's cuckoo filters."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import duckdb
import numpy as np
import pytest

from clubledger.llm import jobs
from clubledger.llm.cuckoo import CuckooFilter, FilterFullError
from clubledger.llm.line_dedup import LineIndex, LineDedupRule
from clubledger.llm.statements import REPEATED_LINES_SQL
from tests.faults import failing
from tests.llm.corpus import (
    lowercase_ascii,
    collect_by_id,
    make_df,
    read_texts,
    write_corpus,
)
from tests.support import assert_same_rows

BANNER = "Accept all our cookies"
EXAMPLE_TEXTS = [
    f"{BANNER}\nfirst\n \t{BANNER.upper()}\r\n",
    f"{BANNER}",
    f"third\n{BANNER}\n{BANNER}",
    *["é" * 19 + "\n" + "é" * 20] * 3,
    "É" * 20,
    *["Only two documents have this line\n" * 2] * 2,
]


def reference_line_dedup(texts: dict[int, str]) -> dict[int, tuple[str, int, int]]:
    def normalise(line: str) -> str:
        return lowercase_ascii(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    results = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalise(line), doc_id) == doc_id
        ]
        results[doc_id] = (
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return results


@pytest.mark.parametrize("paths", ["scalable_plans", "nothing_broadcast"])
def test_job_matches_python_and_sql_references(
    spark, corpus_dir, tmp_path, request, paths
):
    request.getfixturevalue(paths)
    data_dir = write_corpus(
        tmp_path, [*EXAMPLE_TEXTS, None, *read_texts(corpus_dir).values()]
    )
    actual = collect_by_id(jobs.repeated_lines(spark, data_dir))
    assert [actual[doc_id][1] for doc_id in range(len(EXAMPLE_TEXTS))] == [
        2,
        1,
        0,
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    assert actual == {
        doc_id: (num_lines, num_dropped, sha256(text.encode()).hexdigest())
        for doc_id, (text, num_lines, num_dropped) in reference_line_dedup(
            read_texts(data_dir)
        ).items()
    }
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(REPEATED_LINES_SQL).fetchall()
    assert_same_rows([(doc_id, *row) for doc_id, row in actual.items()], expected)


def test_index_stays_consistent_after_inserts_and_deletes(spark, tmp_path):
    rng = Random(0)
    rule = LineDedupRule(shards=2)
    indexed_texts = {}
    line_pool = [f"This is line {i} of a small pool" for i in range(60)]

    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), rule)

    def insert_docs(doc_ids: range) -> None:
        texts = {doc_id: "\n".join(rng.choices(line_pool, k=8)) for doc_id in doc_ids}
        open_index().insert(make_df(spark, texts.items()))
        indexed_texts.update(texts)

    def assert_matches_reference() -> None:
        assert collect_by_id(
            open_index().remove_repeated_lines(make_df(spark, indexed_texts.items()))
        ) == reference_line_dedup(indexed_texts)

    insert_docs(range(10, 20))
    initial_counts = open_index().counts().collect()
    # These documents exceed the initial filter capacity, and their higher IDs make them the owners of most lines.
    insert_docs(range(20, 60))
    assert_matches_reference()

    ids_to_delete = make_df(
        spark, [(doc_id,) for doc_id in [*range(20, 70), None]], "doc_id bigint"
    )
    with failing(LineIndex, "_update_filters"):
        open_index().delete(ids_to_delete)
    assert_matches_reference()
    open_index().delete(ids_to_delete)
    assert_same_rows(open_index().counts().collect(), initial_counts)

    for doc_id in range(20, 60):
        del indexed_texts[doc_id]
    insert_docs(range(5, 15))
    assert_matches_reference()
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path), LineDedupRule(min_docs=2))


def test_cuckoo_filter_removes_only_deleted_keys():
    retained_keys, deleted_keys, unseen_keys = np.random.default_rng(0).integers(
        2**64, size=(3, 20_000), dtype=np.uint64
    )
    cuckoo = CuckooFilter.of(np.concatenate([retained_keys, deleted_keys]))
    cuckoo.insert(retained_keys[:100])
    cuckoo.delete(np.concatenate([deleted_keys, retained_keys[:100]]))
    cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
    assert cuckoo.contains(retained_keys).all() and np.count_nonzero(
        cuckoo.table
    ) == len(retained_keys)
    assert cuckoo.contains(np.concatenate([deleted_keys, unseen_keys])).mean() < 0.001
    with pytest.raises(KeyError):
        cuckoo.delete(unseen_keys)
    with pytest.raises(FilterFullError):
        CuckooFilter.of(retained_keys[:10]).insert(unseen_keys[:100])
