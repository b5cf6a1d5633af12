"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clubledger.llm.tables import SCHEMAS

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}
_SYLLABLES = [
    "an",
    "ble",
    "cho",
    "dé",
    "er",
    "fi",
    "go",
    "ßu",
    "li",
    "mo",
    "ne",
    "pra",
    "qui",
    "st",
    "tion",
    "vu",
]


def generate_prose(seed: int, num_words: int, line_words: int = 25) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng, text = Random(seed), ""
    for count in range(1, num_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        text += word.capitalize() if text[-2:-1] in ("", ".") else word
        text += (
            ".\n"
            if count % line_words == 0 or count == num_words
            else rng.choices([" ", ". "], [9, 1])[0]
        )
    return text.rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n",
    "a",
    "One two",
    "one  TWO\n",
    "12345 67",
    "\0 nul\x1c\x85\xa0 and\u2003wide\u3000spaces \x0b\x0c",
    "ÉCOLE école İstanbul ǅ ẞ ﬁ Σίσυφος ΟΔΟΣ",
    "日本語のテキスト、句読点つき。😀👩‍👩‍👧 𝔘𝔫𝔦 \U00013000",
    "it's  they'll\n\n  don't <|endoftext|> <s> ▁mark▁ ...!?",
    "x" * 3000,
    "la " * 400,
    "#$% | &&& <>\n" * 30,
]


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(_table(list(rows), schema))


def write_corpus(
    data_dir: Path, texts: Sequence[str | None] = (), **tables: Sequence[Sequence]
) -> str:
    """Write the corpus tables as Parquet. ``texts`` become documents with IDs from 0; omitted tables are empty."""
    tables.setdefault(
        "documents",
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    columns = [column.split()[0] for column in SCHEMAS[table_name].split(", ")]
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns)
            .to_pydict()
            .values()
        )
    )


def read_texts(data_dir: str) -> dict[int, str]:
    """Return document texts keyed by ID, replacing nulls with empty strings."""
    return {row[0]: row[1] or "" for row in read_rows(data_dir, "documents")}


def collect_by_id(df: DataFrame) -> dict[int, tuple]:
    """Collect a mapping from the first column, which must be unique, to the remaining columns."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def split_words(text: str) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text)


def lowercase_ascii(text: str) -> str:
    return text.encode().lower().decode()


def _table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )
