"""Jobs that run each corpus operator on the full tables in a data directory and return a per-document summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubledger.llm.decontamination import flag_contamination
from clubledger.llm.language import fit_language_profiles, identify_language
from clubledger.llm.licence_notices import NOTICES, Notice
from clubledger.llm.licences import scan_licences
from clubledger.llm.line_dedup import deduplicate_lines
from clubledger.llm.minhash import MinHash
from clubledger.llm.near_duplicates import find_near_duplicate_groups
from clubledger.llm.pii import find_personal_data
from clubledger.llm.pii_patterns import PATTERN_KINDS
from clubledger.llm.quality import fit_line_model, score_quality
from clubledger.llm.segmentations import sample_segmentations
from clubledger.llm.tables import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    resolve_tokenizer_path,
)
from clubledger.llm.token_files import read_token_files, write_token_files
from clubledger.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from clubledger.sources.scratch import create_scratch_folder

END_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Licence mentions whose counts and positions appear in the licence report.
BASE_MENTIONS = (
    Notice.phrase("mit", "under the MIT License"),
    Notice.phrase("apache-2", "Apache License, Version 2"),
    Notice.phrase("cc-by-nc", "CC BY-NC"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, even with different numbers, names or units."""
    flagged = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "reparameterised"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels, base mention positions and best match score."""
    notices = list(dict.fromkeys([*BASE_MENTIONS, *NOTICES]))
    base_matches = F.filter(
        "licences", lambda match: match["notice"] < len(BASE_MENTIONS)
    )
    active_matches = F.filter("licences", lambda match: ~match["superseded"])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scan_licences(read_table(spark, data_dir, "documents"), notices).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.concat(base_matches, active_matches)).alias("labels"),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule. Unmatched pages are allowed."""
    classified = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(similarity)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents with enough content, using a line model trained on the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_line_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "content_share")


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token id files and read back each document's position, length and checksum."""
    output_dir = output or create_scratch_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        END_ID,
    )
    return read_token_files(spark, output_dir, with_ids=False)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and report dropped line counts and a digest of each cleaned text."""
    cleaned = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on a 75% training split and predict the language of every document."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    profiles = fit_language_profiles(docs.filter(~F.col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece segmentations per document and check that each decodes to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = sample_segmentations(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return encoded.select("doc_id", "segmentations", "round_trip")
