"""Detect benchmark items in a corpus, either verbatim or with different numbers, names and units substituted.

Documents and items are converted to templates, split into sliding windows and joined on the window hash. A
size-capped Bloom filter discards nearly all non-matching corpus windows before they are emitted as rows. Matches with
a similar offset between document and item positions are grouped into one occurrence, which is then checked for slot
consistency: values repeated in the item must also repeat in the document, and distinct values must remain distinct.
Each text has two template variants (the ``reading`` column); the one that covers more of the item is used.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubledger.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    hash_windows,
    mix64,
    concat_ranges,
)
from clubledger.llm.bloom import BloomFilter
from clubledger.llm.lookups import (
    NARROW_ROW_BYTES,
    left_join_as_struct,
    fits_broadcast,
    lookup_join,
    row_key,
)
from clubledger.llm.tasks import flat_map
from clubledger.llm.templates import Template, tokenise
from clubledger.sources.scratch import materialize

# ``place`` is a token index, so it is the same in both template variants. ``part`` indexes the literals and slots
# of a single variant.
_ITEM_WINDOW_SCHEMA = (
    "item_id bigint, item_key bigint, reading int, n_parts int, part int, item_place int, window bigint, "
    "item_values array<bigint>"
)
_DOCUMENT_WINDOW_SCHEMA = "row_key bigint, doc_id bigint, place int, start int, end int, window bigint, values array<bigint>"


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that determine whether a document contains a benchmark item.

    Each window spans ``window`` tokens, or the whole item if it is shorter. A window with fewer than ``min_literals``
    non-placeholder tokens is too generic as a template, so its slot values must also match the item's. An occurrence
    must cover at least ``min_tokens`` tokens or a ``min_coverage`` fraction of the item, however short the item is.
    Each insertion or deletion may be up to ``max_drift`` tokens long. Unless verbatim matches alone provide that
    coverage, slot consistency must be at least ``min_consistency``. A slot counts as one token, even if it holds a
    full name.
    """

    window: int = 8
    min_literals: int = 3
    min_tokens: int = 13
    min_coverage: float = 0.8
    max_drift: int = 4
    min_consistency: float = 0.85


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` item (``item_id``, ``text``) in a document.

    Output columns: ``row_key`` and ``doc_id``; ``item_id``; ``start`` and ``end`` as code point offsets; ``coverage``,
    the fraction of the item's tokens matched; ``consistency``, which is 1 if the slot values map one-to-one; and
    ``reparameterised``, which is true if any slot value differs from the item's.
    """
    item_cols = (F.col("item_id").cast("bigint"), F.xxhash64("text"))
    items_df = materialize(
        flat_map(
            benchmark,
            partial(_extract_item_windows, rule),
            _ITEM_WINDOW_SCHEMA,
            "text",
            *item_cols
        ).distinct()
    )
    widths = [
        width
        for (width,) in items_df.select(F.size("item_values")).distinct().collect()
    ] or [rule.window]
    bloom = BloomFilter.of(items_df, F.col("window"))

    doc_cols = (F.col("doc_id").cast("bigint"), row_key())
    extract_windows = partial(_extract_document_windows, rule, bloom, widths)
    candidates_df = materialize(
        flat_map(docs, extract_windows, _DOCUMENT_WINDOW_SCHEMA, "text", *doc_cols)
    )
    hits_df = lookup_join(
        candidates_df.distinct(),
        items_df,
        "window",
        row_bytes=2 * NARROW_ROW_BYTES + 8 * rule.window,
    )
    return _group_hits_into_occurrences(hits_df, rule)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and the number of matched benchmark items, ``n_items``, to every row.

    ``item_id``, ``coverage`` and ``reparameterised`` describe the best match, and are null, 0 and false for a clean
    row. Ties are broken by preferring a verbatim match, then the smaller id. Existing columns with these names are
    overwritten.

    Null or empty texts on either side produce no matches, nor does an empty benchmark. Each row is evaluated on its
    own full text, even when ids are null or duplicated. Items with a null id count as a single item.
    """
    sort_key = F.struct(
        (-F.col("coverage")).alias("order"), "reparameterised", "item_id", "coverage"
    )
    matches_df = (
        find_benchmark_matches(docs, benchmark, rule)
        .groupBy("row_key", "item_id")
        .agg(F.min(sort_key).alias("best"))
    )
    summary_df = materialize(
        matches_df.groupBy("row_key").agg(
            F.count("*").alias("n_items"), F.min("best").alias("best")
        )
    )
    joined_df, struct_name = left_join_as_struct(
        docs, row_key(), summary_df, fits_broadcast(summary_df, 2 * NARROW_ROW_BYTES)
    )
    summary_col = F.col(struct_name)
    columns = {
        "contaminated": summary_col.isNotNull(),
        "n_items": F.coalesce(summary_col["n_items"], F.lit(0)),
        "item_id": summary_col["best"]["item_id"],
        "coverage": F.coalesce(summary_col["best"]["coverage"], F.lit(0.0)),
        "reparameterised": F.coalesce(
            summary_col["best"]["reparameterised"], F.lit(False)
        ),
    }
    return joined_df.withColumns(columns).drop(struct_name)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows that :func:`flag_contamination` considers clean, preserving the input schema."""
    matched_keys_df = materialize(
        find_benchmark_matches(docs, benchmark, rule).select("row_key").distinct()
    )
    joined_df, struct_name = left_join_as_struct(
        docs, row_key(), matched_keys_df, fits_broadcast(matched_keys_df)
    )
    return joined_df.filter(F.col(struct_name).isNull()).drop(struct_name)


def _group_hits_into_occurrences(hits_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Group matching windows into occurrences and filter by ``rule``. Each group is bounded by a single document."""
    pair_keys = ["row_key", "doc_id", "item_id", "item_key"]
    shift_window = Window.partitionBy(*pair_keys).orderBy("shift")
    drift = F.col("shift") - F.lag("shift").over(shift_window)
    hits_df = hits_df.withColumn(
        "shift", F.col("place") - F.col("item_place")
    ).withColumn("jumps", drift > rule.max_drift)
    tokens_df = hits_df.withColumn(
        "occurrence", F.count_if("jumps").over(shift_window)
    ).select(
        "*",
        F.posexplode(F.arrays_zip("item_values", "values")).alias("offset", "filling"),
    )

    def count_covered_tokens(condition: Column) -> Column:
        """Take the smaller of the item and document counts, as a window like "0, 0, 0" can match at many positions."""
        positions = (
            F.when(condition, F.col(start_col) + F.col("offset"))
            for start_col in ("part", "place")
        )
        return F.least(*(F.size(F.collect_set(position)) for position in positions))

    variants_df = tokens_df.groupBy(*pair_keys, "occurrence", "reading", "n_parts").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        count_covered_tokens(F.lit(True)).alias("covered"),
        count_covered_tokens(F.col("item_values") == F.col("values")).alias(
            "covered_exactly"
        ),
        F.collect_set(
            F.when(F.col("filling.item_values") != 0, F.col("filling"))
        ).alias("fillings"),
    )
    best_df = (
        variants_df.groupBy(*pair_keys, "occurrence")
        .agg(F.max(_score_occurrence(rule)).alias("best"))
        .select(*pair_keys, "best.*")
    )
    is_match = F.col("verbatim") | (
        F.col("enough") & (F.col("consistency") >= rule.min_consistency)
    )
    match_cols = ("start", "end", "coverage", "consistency", "reparameterised")
    return best_df.filter(is_match).select("row_key", "doc_id", "item_id", *match_cols)


def _score_occurrence(rule: MatchRule) -> Column:
    """Score an occurrence for one template variant, returning a struct that sorts the strongest match last."""

    def has_min_coverage(count_col: str) -> Column:
        return (F.col(count_col) >= rule.min_tokens) | (
            F.col(count_col) / F.col("n_parts") >= rule.min_coverage
        )

    distinct_counts = (
        F.size(F.array_distinct(F.col("fillings")[field]))
        for field in ("item_values", "values")
    )
    return F.struct(
        has_min_coverage("covered_exactly").alias("verbatim"),
        has_min_coverage("covered").alias("enough"),
        (F.col("covered") / F.col("n_parts")).alias("coverage"),
        F.coalesce(
            F.try_divide(F.least(*distinct_counts), F.size("fillings")), F.lit(1.0)
        ).alias("consistency"),
        F.exists("fillings", lambda slot: slot["item_values"] != slot["values"]).alias(
            "reparameterised"
        ),
        "start",
        "end",
    )


def _extract_item_windows(
    rule: MatchRule, texts: pa.Array, ids: pa.Array, keys: pa.Array
) -> dict:
    tokens, batches = tokenise(texts), []
    for variant, template in enumerate(tokens.templates()):
        parts = template.parts
        n_parts = np.diff(parts.bounds)[parts.texts]
        for width in range(1, rule.window + 1):
            window_starts = np.flatnonzero(
                parts.followed_by(width - 1)
                & (np.minimum(n_parts, rule.window) == width)
            )
            row_indices = parts.texts[window_starts]
            columns = {
                "item_id": ids.take(row_indices),
                "item_key": keys.take(row_indices),
                "reading": np.full(len(row_indices), variant),
                "n_parts": n_parts[window_starts],
                "part": window_starts - parts.bounds[row_indices],
                "item_place": parts.starts[window_starts]
                - tokens.words.bounds[row_indices],
                "window": _hash_template_windows(rule, template, variant, width)[
                    window_starts
                ],
                "item_values": _get_window_values(template, window_starts, width),
            }
            batches.append(pa.record_batch(columns))
    return _concat_batches(batches)


def _extract_document_windows(
    rule: MatchRule,
    bloom: BloomFilter,
    widths: list[int],
    texts: pa.Array,
    ids: pa.Array,
    keys: pa.Array,
) -> dict:
    tokens, batches = tokenise(texts), []
    for variant, template in enumerate(tokens.templates()):
        parts, words = template.parts, tokens.words
        for width in widths:
            window_hashes = _hash_template_windows(rule, template, variant, width)
            window_starts = bloom.places(window_hashes)
            row_indices = words.texts[parts.starts[window_starts]]
            within_text = window_starts + width <= parts.bounds[row_indices + 1]
            window_starts = window_starts[within_text]
            row_indices = row_indices[within_text]
            columns = {
                "row_key": keys.take(row_indices),
                "doc_id": ids.take(row_indices),
                "place": parts.starts[window_starts] - words.bounds[row_indices],
                "start": words.starts[parts.starts[window_starts]]
                - tokens.text_starts[row_indices],
                "end": words.ends[parts.ends[window_starts + width - 1] - 1]
                - tokens.text_starts[row_indices],
                "window": window_hashes[window_starts],
                "values": _get_window_values(template, window_starts, width),
            }
            batches.append(pa.record_batch(columns))
    return _concat_batches(batches)


def _hash_template_windows(
    rule: MatchRule, template: Template, variant: int, width: int
) -> np.ndarray:
    """Hash the window starting at each template part. Windows from different variants never match.

    For windows with fewer than ``rule.min_literals`` literals, the hash also includes the slot values.
    """
    hashes = hash_windows(template.hashes, width)
    literal_cumsum = sizes_to_offsets(template.values == 0)
    generic_indices = np.flatnonzero(
        literal_cumsum[width:] - literal_cumsum[:-width] < rule.min_literals
    )
    for offset in range(width):
        hashes[generic_indices] = mix64(
            hashes[generic_indices] + template.values[generic_indices + offset]
        )
    return hashes.view(np.int64) + variant


def _get_window_values(
    template: Template, window_starts: np.ndarray, width: int
) -> pa.Array:
    sizes = np.full(len(window_starts), width)
    return to_list_array(
        template.values[concat_ranges(window_starts, sizes)].view(np.int64),
        sizes_to_offsets(sizes),
    )


def _concat_batches(batches: list[pa.RecordBatch]) -> dict[str, pa.Array]:
    combined = pa.concat_batches(batches)
    return dict(zip(combined.column_names, combined.columns))
