"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubledger.llm.decontamination import drop_contaminated
from clubledger.llm.line_dedup import deduplicate_lines
from clubledger.llm.near_duplicates import drop_near_duplicates
from clubledger.llm.quality import fit_line_model, score_quality
from clubledger.llm.segmentations import sample_segmentations
from clubledger.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    resolve_tokenizer_path,
)
from clubledger.sources.scratch import scratch_scope
from clubledger.sources.store import TableStore


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or mostly boilerplate."""
    model = fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(_wrap_row(docs), model).filter("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them in only one, and recompute ``n_chars``.

    All rows are retained, even if their text becomes empty.
    """
    deduped_df = deduplicate_lines(_wrap_row(docs)).select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    return deduped_df.select("row.*").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on five-word shingles), keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with substituted values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece segmentations, each verified by round-trip decoding."""
    return sample_segmentations(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).drop("text")


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet, under ``output`` if given, and read back."""
    store = TableStore(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest all columns in a ``row`` struct so operators can't overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
