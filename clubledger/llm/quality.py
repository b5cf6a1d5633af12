"""Document quality filtering, using a conditional random field (CRF) to classify lines as content or boilerplate."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)
from clubledger.llm.line_crf import LineCrf
from clubledger.llm.line_features import FEATURES, extract_line_features
from clubledger.llm.tasks import with_computed_columns, flat_map

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "content_lines array<boolean>, content_share double"
)
_LINES_PER_SEQUENCE = 12
_SWITCH_PROBABILITY = 0.2


def score_quality(
    docs_df: DataFrame,
    model: LineCrf,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics and filter flags to every row, replacing columns with the same names. Does not shuffle.

    - ``n_words``, ``word_chars``: word count and code points in words. ``n_symbols``: count of ``#*$%&|<>``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by 8-grams that occur more than once.
    - ``content_lines``: for each line containing a word, whether the best label sequence marks it as content.
    - ``content_share``: the fraction of ``word_chars`` in content lines.
    - ``base_failed``: too few words or too many repeated words. ``kept``: not failed and meets ``min_content_share``.

    Null or empty text gets zero counts and share, and fails. Each row is scored independently on its full text, so
    duplicate rows get the same result, ids may be null, and empty input gives empty output. The
    ``min_content_share`` threshold is inclusive.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("content_share") >= min_content_share),
    }
    return with_computed_columns(
        docs_df, partial(_classify_lines, model), _METRICS_SCHEMA, "text"
    ).withColumns(flags)


def fit_line_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 2000,
    max_lines: int = 8,
) -> LineCrf:
    """Train the line model on documents with a ``quality`` of 1 (good) or 0 (bad) in ``labels_df``.

    Samples at most ``max_documents`` documents by id hash, and at most ``max_lines`` lines from each. Lines are
    sampled by hash across the full text to avoid position bias.

    Lines from good documents are labelled as content. Bad documents often contain some good lines, so only lines
    of at least the document's mean line length are labelled as boilerplate. Runs of both classes are interleaved
    into training sequences to mimic a real page. Returns the prior model if either class has no examples.
    """
    valid_df = (
        labels_df.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels_df = valid_df.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    sampled_docs_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sampler = partial(_sample_training_lines, max_lines)
    columns = ("text", F.col("quality") == 1, F.xxhash64("text"))
    lines_df = flat_map(
        sampled_docs_df, sampler, "good boolean, features array<double>", *columns
    )
    # The limit only takes effect with duplicate ids. Sorting by content makes the fit independent of partitioning.
    rows = lines_df.orderBy(F.xxhash64("features"), "good").take(
        max_documents * max_lines
    )
    class_examples = [
        np.array([row.features for row in rows if row.good == good])
        for good in (False, True)
    ]
    if not all(len(examples) for examples in class_examples):
        return LineCrf.prior()

    rng = np.random.default_rng(0)
    shape = (-(-len(rows) // _LINES_PER_SEQUENCE), _LINES_PER_SEQUENCE)
    labels = (
        rng.integers(2, size=(shape[0], 1))
        + np.cumsum(rng.random(shape) < _SWITCH_PROBABILITY, axis=1)
    ) % 2
    bad, good = (
        examples[rng.integers(len(examples), size=shape)] for examples in class_examples
    )
    return LineCrf.fit(np.where(labels[:, :, None], good, bad), labels)


def _classify_lines(model: LineCrf, texts: pa.Array) -> dict:
    lines = extract_line_features(texts)
    is_content = model.decode(lines.features, lines.bounds)
    content_chars = row_sums(lines.sizes * is_content, lines.bounds)
    return lines.counts | {
        "content_lines": to_list_array(is_content, lines.bounds),
        "content_share": content_chars / np.maximum(lines.counts["word_chars"], 1),
    }


def _sample_training_lines(
    max_lines: int, texts: pa.Array, good: pa.Array, seeds: pa.Array
) -> dict:
    lines = extract_line_features(texts)
    doc_indices = offsets_to_row_indices(lines.bounds)
    is_good = good.to_numpy(zero_copy_only=False)
    is_long = (
        lines.sizes * np.diff(lines.bounds)[doc_indices]
        >= lines.counts["word_chars"][doc_indices]
    )
    candidates = np.flatnonzero(is_good[doc_indices] | is_long)
    sort_keys = mix64(
        seeds.to_numpy().view(np.uint64)[doc_indices]
        + concat_ranges(0, np.diff(lines.bounds)).view(np.uint64) * GOLDEN_GAMMA
    )
    permuted = candidates[np.lexsort((sort_keys[candidates], doc_indices[candidates]))]
    sampled = permuted[concat_ranges(0, np.bincount(doc_indices[permuted])) < max_lines]
    features = to_list_array(
        lines.features[sampled].ravel(), np.arange(len(sampled) + 1) * len(FEATURES)
    )
    return {"good": is_good[doc_indices[sampled]], "features": features}
