"""Tests comparing the array helpers with pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clubledger.llm.arrays import (
    sizes_to_offsets,
    hash_spans,
    hash_windows,
    concat_ranges,
    row_sums,
)
from clubledger.llm.text import Texts, is_space
from tests.llm.corpus import split_words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 9), max_size=4), max_size=6))
def test_sums_and_ranges_on_ragged_rows(rows):
    sizes = np.array([len(row) for row in rows], np.int64)
    values = np.array([value for row in rows for value in row], np.int64)
    assert row_sums(values, sizes_to_offsets(sizes)).tolist() == [
        sum(row) for row in rows
    ]
    assert concat_ranges(3, sizes).tolist() == [
        3 + i for row in rows for i in range(len(row))
    ]


@deterministic_settings
@given(st.lists(st.text("ab\0", max_size=26), max_size=30))
def test_span_hashes_are_equal_iff_spans_are_equal(spans):
    spans = spans * 2
    offsets = sizes_to_offsets([len(span) for span in spans])
    hashes = hash_spans(
        np.frombuffer("".join(spans).encode(), np.uint8), offsets[:-1], offsets[1:]
    ).tolist()
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans)))


def test_window_hashes_are_order_sensitive():
    first_hash, _, reversed_hash, _, repeated_hash, _ = hash_windows(
        np.array([5, 9, 9, 5, 5, 9], np.uint64), 2
    )
    assert first_hash == repeated_hash != reversed_hash


@deterministic_settings
@given(st.lists(st.text("aé😀 \n\t\x1c", max_size=8), min_size=1, max_size=5))
def test_words_do_not_cross_text_boundaries(texts):
    batch = Texts.of_bytes(pa.array(["skipped", *texts])[1:])
    words = batch.words(~is_space(batch.units))
    actual = [
        batch.units[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    expected = [
        (row, word) for row, text in enumerate(texts) for word in split_words(text)
    ]
    assert list(zip(words.texts, actual)) == expected
