"""Tests for token ID encoding and the binary token file format."""

from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clubledger.llm import jobs, simple8b, token_files, token_ids
from clubledger.llm.tables import BYTE_TOKENIZER_FILE, resolve_tokenizer_path
from clubledger.llm.token_files import read_frames, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    read_texts,
    write_corpus,
)


def reference_token_ids(
    texts: list[str], tokenizer_file: str = BYTE_TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_simple8b_round_trips_all_selectors_and_escapes():
    rng = np.random.default_rng(0)
    runs = [rng.integers(1 << width, size=700) for width in [0, *range(1, 17), 32]]
    ids = np.concatenate(
        [*runs, [simple8b.ESCAPE - 1, simple8b.ESCAPE, 2**32 - 1]]
    ).astype(np.uint32)
    packed = simple8b.pack(ids)
    assert set((packed.words >> np.uint64(60)).tolist()) == set(range(16))
    for start, stop in [
        (0, len(ids)),
        (0, 0),
        (479, 481),
        *np.sort(rng.integers(len(ids), size=(50, 2))).tolist(),
    ]:
        assert simple8b.unpack(packed, start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 9, 239, 240, 480, 481])
def test_simple8b_round_trips_short_and_block_sized_inputs(size):
    for value in (0, 1, 50_000):
        assert (
            simple8b.unpack(
                simple8b.pack(np.full(size, value, np.uint32)), 0, size
            ).tolist()
            == [value] * size
        )


def test_simple8b_packs_expected_bit_layout():
    packed = simple8b.pack(np.array([1, 2, 40_000, 4], np.uint32))
    assert packed.words.tolist() == [
        12 << 60 | 4 << 45 | simple8b.ESCAPE << 30 | 2 << 15 | 1
    ]
    assert (packed.escapes.tolist(), packed.offsets.tolist()) == (
        [40_000],
        [[0, 0], [1, 1]],
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_CACHE_BYTES", 10_000)
    rng = Random(0)
    parts = [
        *"aaZ1'''s.,-  \n\t\r",
        "ll",
        "é",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x1c",
        "’",
        "語",
        "😀",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(6000)
    ] + EDGE_CASE_TEXTS[1:]
    encoder = token_ids.WordCachingEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    for batch in ([""], texts[:3000], texts[:10], texts[3000:]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == reference_token_ids(batch, name)


def test_job_writes_globally_ordered_stream_across_shards(
    spark, corpus_dir, tmp_path, monkeypatch, scalable_plans
):
    monkeypatch.setattr(token_files, "FRAME_TEXT_BYTES", 8000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = dict(sorted(read_texts(corpus_dir).items()))
    sequences = [[*ids, 2] for ids in reference_token_ids(list(texts.values()))]
    expected = {
        doc_id: (start, len(ids), crc32(np.array(ids, "<u4")))
        for doc_id, ids, start in zip(
            texts, sequences, accumulate(map(len, sequences), initial=0)
        )
    }
    assert (
        collect_by_id(jobs.packed_token_ids(session, corpus_dir, str(tmp_path)))
        == expected
    )

    files = sorted((tmp_path / "shards").glob("part-*"))
    assert len(files) > len({file.name[:10] for file in files}) > 1
    frames = [frame for file in files for frame in read_frames(file.read_bytes())]
    assert [
        frame.ids(i).tolist() for frame in frames for i in range(len(frame.doc_ids))
    ] == sequences
    # Simulate a truncated file and a file with a corrupted tail.
    for corrupted in (
        files[0].read_bytes()[:-8],
        files[0].read_bytes()[:-8] + bytes(8),
    ):
        with pytest.raises(ValueError):
            list(read_frames(corrupted))


def test_handles_null_and_duplicate_ids_and_conflicting_column_names(spark, tmp_path):
    docs_df = make_df(spark, [(5, "b"), (None, "a"), (5, "b"), (-1, None)]).selectExpr(
        "*", "0 AS tie", "0 AS frame"
    )
    write_token_files(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=50_256,
    )
    a_ids, b_ids = ([*ids, 50_256] for ids in reference_token_ids(["a", "b"]))
    stored_df = read_token_files(spark, str(tmp_path)).select("start", "doc_id", "ids")
    assert collect_by_id(stored_df) == {
        0: (None, a_ids),
        2: (-1, [50_256]),
        3: (5, b_ids),
        5: (5, b_ids),
    }


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert jobs.packed_token_ids(spark, write_corpus(tmp_path)).collect() == []
