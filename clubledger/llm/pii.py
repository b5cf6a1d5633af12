"""PII detection: regexes for fixed formats, and a skip-chain CRF for names, addresses, identifiers and secrets.

A name may be clear from context in one mention ("Dr. Okafor") and appear later without any cue. Skip edges connect
such mentions so that message passing assigns them the same label.
"""

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.llm.pii_examples import generate_synthetic_examples
from clubledger.llm.pii_features import LABELS, N_FEATURES, extract_candidates
from clubledger.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from clubledger.llm.skip_chain import SkipChainCrf
from clubledger.llm.tasks import with_computed_columns

KINDS = (*PATTERN_KINDS, *LABELS[1:])

# PII is far rarer in a corpus than in the training examples, so a label needs a probability well above 0.5.
MIN_CONFIDENCE = 0.9

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int>>"
_NUM_SYNTHETIC_EXAMPLES = 400


def find_personal_data(
    docs: DataFrame, model: SkipChainCrf | None = None, redact: bool = False
) -> DataFrame:
    """Add or replace a ``spans`` column with the PII found in each full ``text``, without a shuffle.

    A span has a ``kind`` from ``KINDS``, and ``start`` and exclusive ``end`` offsets in code points. Spans are sorted
    by start and then by kind. Pattern matches of different kinds may overlap; model spans never overlap them. With
    ``redact``, each run of overlapping spans in ``text`` is replaced by a tag for its first kind, such as ``<EMAIL>``.

    A null text is treated as empty and has no spans. Rows are labelled independently, so duplicate rows get the same
    spans, other columns may hold anything, and empty input produces an empty result. A token whose labels tie is
    left unlabelled.
    """
    batch_fn = partial(_label_batch, model or default_model(), redact)
    return with_computed_columns(
        docs,
        batch_fn,
        f"{_SPANS_SCHEMA}, text string" if redact else _SPANS_SCHEMA,
        "text",
    )


def fit_entity_model(annotated: DataFrame, max_documents: int = 1000) -> SkipChainCrf:
    """Train on the synthetic examples plus at most ``max_documents`` rows of ``text`` and ``spans``, sampled by hash."""
    rows = (
        annotated.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text", "spans"))
        .take(max_documents)
    )
    user_examples = [
        (row.text, [Span(span.kind, span.start, span.end) for span in row.spans])
        for row in rows
    ]
    return _fit_crf(
        [*generate_synthetic_examples(_NUM_SYNTHETIC_EXAMPLES), *user_examples]
    )


@cache
def default_model() -> SkipChainCrf:
    """Return the model trained only on the built-in synthetic examples."""
    return _fit_crf(generate_synthetic_examples(_NUM_SYNTHETIC_EXAMPLES))


def detect_pii_spans(model: SkipChainCrf, texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans for each text in a batch."""
    strings = texts.to_pylist()
    has_digit_or_at = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    spans = [
        find_pattern_spans(text) if may_match else []
        for text, may_match in zip(strings, has_digit_or_at)
    ]
    tokens = extract_candidates(strings, spans)
    labels = model.decode(tokens.graph, tokens.rows, MIN_CONFIDENCE)
    extends_span = tokens.continues & (labels == np.roll(labels, 1))
    first_tokens = np.flatnonzero((labels > 0) & ~extends_span)
    last_tokens = np.flatnonzero((labels > 0) & ~np.roll(extends_span, -1))
    span_columns = (
        tokens.rows[first_tokens],
        labels[first_tokens],
        tokens.starts[first_tokens],
        tokens.ends[last_tokens],
    )
    for row, label, start, end in zip(*(column.tolist() for column in span_columns)):
        spans[row].append(Span(LABELS[label], start, end))
    return [
        sorted(text_spans, key=lambda span: (span.start, KINDS.index(span.kind)))
        for text_spans in spans
    ]


def _fit_crf(examples: Sequence[tuple[str, Sequence[Span]]]) -> SkipChainCrf:
    texts = [text for text, _ in examples]
    tokens = extract_candidates(texts, [find_pattern_spans(text) for text in texts])
    labels = np.zeros(len(tokens.rows), np.int64)
    offsets = tokens.rows.searchsorted(np.arange(len(texts) + 1))
    for (_, spans), token_slice in zip(examples, map(slice, offsets, offsets[1:])):
        for kind, start, end in spans:
            if kind in LABELS:
                labels[token_slice][
                    (tokens.starts[token_slice] < end)
                    & (tokens.ends[token_slice] > start)
                ] = LABELS.index(kind)
    return SkipChainCrf.fit(tokens.graph, labels, (len(LABELS), N_FEATURES))


def _label_batch(model: SkipChainCrf, redact: bool, texts: pa.Array) -> dict:
    spans = detect_pii_spans(model, texts)
    return {"spans": spans} | (
        {"text": list(map(_redact_spans, texts.to_pylist(), spans))} if redact else {}
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
