"""Inputs for the corpus jobs: tables with explicit schemas, and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clubledger.operators.joins import estimate_size_bytes
from clubledger.sources.inputs import InputReader

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint",
    "pages": "page_id bigint, url string",
}

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Spark's minimum file split size, and the table size below which repartitioning isn't worth the shuffle.
_SPLIT_BYTES, _TRIVIAL_BYTES = 4 << 20, 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Documents are expensive to process, so they are repartitioned if the input is too small for one split per core.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(
        InputReader(spark, data_dir).locate(name).uri
    )
    n_cores = spark.sparkContext.defaultParallelism
    should_repartition = (
        name == "documents"
        and _TRIVIAL_BYTES < estimate_size_bytes(df) < n_cores * _SPLIT_BYTES
    )
    return df.repartition(n_cores, "doc_id") if should_repartition else df


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The file is only read on the machine that submits the job. Its contents are broadcast to the executors.
    """
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename)
