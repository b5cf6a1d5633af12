"""Data directory and configuration fixtures for the corpus operators."""

import pytest

from clubledger.llm import line_dedup, lookups
from clubledger.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, read_rows, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    """Copy the realistic tables, adding edge-case documents and one that is longer than a slice."""
    tables = {name: read_rows(small_dir, name) for name in SCHEMAS}
    extra_texts = [*EDGE_CASE_TEXTS, generate_prose(0, 90_000)]
    tables["documents"] += [
        (-i, text, None, None, None) for i, text in enumerate(extra_texts, 1)
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture
def nothing_broadcast(as_if_large, monkeypatch):
    """Force the code paths used when lookup tables and filters are too large to broadcast."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(line_dedup, "MAX_FILTER_BYTES", 64)
