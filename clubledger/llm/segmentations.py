"""Sample multiple distinct SentencePiece segmentations per text for subword regularisation."""

import random
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mix64,
    offsets_to_row_indices,
    row_sums,
)
from clubledger.llm.gumbel_search import GumbelSearch
from clubledger.llm.lattice import Lattice, Vocabulary
from clubledger.llm.tasks import with_computed_columns, prepare_workers

_RESULT_SCHEMA = "segmentations array<struct<ids: array<int>, log_probability: double, log_inclusion: double>>, round_trip boolean"


def sample_segmentations(
    docs_df: DataFrame,
    model_path: str,
    samples: int = 2,
    alpha: float = 0.5,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full ``text`` without replacement. Does not shuffle.

    Adds two columns, replacing any with the same names. ``segmentations`` lists the samples in draw order. Each has
    its piece ``ids``, its ``log_probability`` over all segmentations of the text, and ``log_inclusion``, its log
    inclusion probability. Weighting samples by probability / inclusion probability gives unbiased estimates.
    ``round_trip`` is true if every sample decodes to the text. Higher ``alpha`` favours the best segmentation.

    Sampling is deterministic given the text, the row's ``key`` and ``seed``, so task retries and duplicate rows give
    the same result. Null keys are treated like any other key. A text with fewer than ``samples`` segmentations
    returns all of them, each with inclusion probability 1. Null or empty text has one segmentation with no ids.
    Empty input gives empty output.
    """
    if samples < 1:
        raise ValueError("At least one sample is needed")
    model_bc = docs_df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def segment_batch(texts: pa.Array, seeds: pa.Array) -> dict[str, pa.Array]:
        return _sample_batch(
            _vocabulary(model_bc.value),
            texts,
            seeds.to_numpy().view(np.uint64),
            samples,
            alpha,
        )

    return with_computed_columns(
        docs_df,
        segment_batch,
        _RESULT_SCHEMA,
        "text",
        F.xxhash64(F.lit(seed), F.col(key).cast("string")),
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Decode a column of SentencePiece ids to text.

    Null arrays stay null, null and control ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    prepare_workers(df.sparkSession)
    model_bc = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets = sizes_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            texts = _vocabulary(model_bc.value).decode(batch.flatten(), offsets)
            yield pc.if_else(batch.is_valid(), texts, None).cast(pa.binary())

    return df.withColumn(
        output_col, F.make_valid_utf8(decode_ids(ids_col).cast("string"))
    )


@lru_cache(maxsize=1)
def _vocabulary(model_bytes: bytes) -> Vocabulary:
    return Vocabulary(model_bytes)


def _sample_batch(
    vocabulary: Vocabulary,
    texts: pa.Array,
    seeds: np.ndarray,
    samples: int,
    alpha: float,
) -> dict:
    lattice = Lattice(vocabulary, texts, alpha)
    searches = [
        GumbelSearch(lattice, start, random.Random(seed))
        for start, seed in zip(lattice.text_bounds.tolist(), seeds.tolist())
    ]
    for sample_index in range(samples):
        edges, starts = lattice.sample(mix64(seeds + np.uint64(sample_index)))
        edge_offsets = starts.searchsorted(lattice.text_bounds).tolist()
        for search, low, high in zip(searches, edge_offsets, edge_offsets[1:]):
            search.advance(edges[low:high], starts[low:high])

    paths = [path for search in searches for path in search.paths]
    path_offsets = sizes_to_offsets([len(search.paths) for search in searches])
    ids = lattice.piece.take(np.concatenate([path.edges for path in paths]))
    id_offsets = sizes_to_offsets([len(path.edges) for path in paths])
    fields = {
        "ids": to_list_array(ids, id_offsets),
        "log_probability": pa.array([path.log_probability for path in paths]),
        "log_inclusion": pa.array(
            [value for search in searches for value in search.log_inclusions()]
        ),
    }
    original_texts = texts.take(offsets_to_row_indices(path_offsets)).cast(
        pa.large_binary()
    )
    is_mismatch = pc.not_equal(
        vocabulary.decode(ids, id_offsets), original_texts
    ).to_numpy(zero_copy_only=False)
    return {
        "segmentations": to_list_array(
            pa.StructArray.from_arrays(fields.values(), list(fields)), path_offsets
        ),
        "round_trip": row_sums(is_mismatch, path_offsets) == 0,
    }
