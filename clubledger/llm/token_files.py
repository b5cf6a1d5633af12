"""Store a corpus as binary files of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

``shards/`` holds the files, and the Parquet table ``manifest/`` records each file's global token offset. A file
is a sequence of frames. All numbers are little-endian, and every section is padded to a multiple of 8 bytes:

    header    uint32 x 4: counts of documents, block offset rows, words and escapes
    doc ids   int64 per document
    validity  uint8 per document, 0 where the doc id is null
    lengths   uint32 per document, its token count
    offsets   uint32 x 2 per block (first word, first escape), plus a final row with the totals
    words     uint64 each, see ``simple8b``
    escapes   uint32 each
    trailer   the 8 bytes ``S8B1-END``

Frames are written with Spark's text writer, which copies bytes verbatim and uses the ``.txt`` extension. This
works on any storage Spark supports, and keeps output from failed or duplicate task attempts out of the result.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from pathlib import Path
from typing import Any
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubledger.llm import simple8b
from clubledger.llm.arrays import to_list_array, sizes_to_offsets
from clubledger.llm.lookups import lookup_join
from clubledger.llm.tasks import flat_map, prepare_workers
from clubledger.llm.token_ids import WordCachingEncoder
from clubledger.sources.scratch import materialize

TRAILER = "S8B1-END"
FRAME_TEXT_BYTES = 1 << 20

_MANIFEST_SCHEMA = (
    "file string, first_token bigint, n_documents bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class Frame:
    """A batch of consecutive documents, with their packed token ids and per-document token offsets."""

    doc_ids: pa.Array
    bounds: np.ndarray
    packed: simple8b.PackedIds

    def ids(self, document: int | None = None) -> np.ndarray:
        """Decode all token ids in the frame, or only those of the document at the given index."""
        start, stop = self.bounds[
            [0, -1] if document is None else [document, document + 1]
        ].tolist()
        return simple8b.unpack(self.packed, start, stop)

    def to_bytes(self) -> bytes:
        """Serialise the frame, excluding the trailer."""
        packed = self.packed
        sections = [
            np.array(
                [
                    len(self.doc_ids),
                    len(packed.offsets),
                    len(packed.words),
                    len(packed.escapes),
                ],
                "<u4",
            ),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False),
            np.diff(self.bounds).astype("<u4"),
            packed.offsets.astype("<u4"),
            packed.words.astype("<u8"),
            packed.escapes.astype("<u4"),
        ]
        return b"".join(
            section.tobytes() + bytes(-section.nbytes % 8) for section in sections
        )


def read_frames(content: bytes | memoryview) -> Iterator[Frame]:
    """Parse the frames of a file, which may be memory-mapped. Raise ``ValueError`` on a corrupt or truncated frame."""
    position = 0

    def read_section(dtype: str, count: int) -> np.ndarray:
        nonlocal position
        values = np.frombuffer(content, dtype, count, position)
        position += values.nbytes + -values.nbytes % 8
        return values

    while position < len(content):
        n_documents, n_offset_rows, n_words, n_escapes = read_section("<u4", 4).tolist()
        doc_ids = pa.array(
            read_section("<i8", n_documents), mask=read_section("u1", n_documents) == 0
        )
        doc_offsets = sizes_to_offsets(read_section("<u4", n_documents))
        block_offsets = read_section("<u4", 2 * n_offset_rows).reshape(-1, 2)
        packed = simple8b.PackedIds(
            read_section("<u8", n_words), read_section("<u4", n_escapes), block_offsets
        )
        if read_section("u1", len(TRAILER)).tobytes() != TRAILER.encode():
            raise ValueError(f"No frame ends at byte {position}")
        yield Frame(doc_ids, doc_offsets, packed)


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    frames_per_file: int = 8,
) -> None:
    """Tokenize the ``text`` of every row, append ``end_id``, and write the token ids to a new directory.

    A null or empty text produces only ``end_id``. Every row is written: null doc ids sort first, and rows with the
    same doc id are ordered by text hash. Other columns are ignored, and an empty input produces files with no
    frames. The texts are shuffled once for range partitioning; the token ids are never shuffled.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_frame(texts: pa.Array, doc_ids: pa.Array) -> dict[str, list[bytes]]:
        ids, offsets = _get_encoder(tokenizer_broadcast.value).encode(texts)
        packed = simple8b.pack(np.insert(ids, offsets[1:], end_id))
        return {
            "frame": [
                Frame(doc_ids, offsets + np.arange(len(offsets)), packed).to_bytes()
            ]
        }

    # The two extra keys avoid skew by letting a heavily repeated doc id, or even an identical row, span partitions.
    keys = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "tie": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    sorted_docs = (
        docs.select("doc_id", "text")
        .withColumns(keys)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    frames = flat_map(
        sorted_docs,
        encode_frame,
        "frame binary",
        "text",
        "doc_id",
        slice_bytes=FRAME_TEXT_BYTES,
    )
    writer = frames.select(F.col("frame").cast("string")).write.option(
        "maxRecordsPerFile", frames_per_file
    )
    writer.text(f"{location}/shards", compression="none", lineSep=TRAILER)
    _build_manifest(spark, location).write.parquet(f"{location}/manifest")


def read_token_files(
    spark: SparkSession, location: str, with_ids: bool = True
) -> DataFrame:
    """Decode the files into one row per document.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, ``ids_crc32`` (a checksum of
    the ids as little-endian 32-bit values) and, if ``with_ids`` is true, ``ids``.
    """

    def decode_frame(frame: Frame, token_offset: int) -> dict[str, Any]:
        ids = frame.ids().astype("<u4", copy=False)
        offsets = frame.bounds
        columns = {
            "doc_id": frame.doc_ids,
            "start": token_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
            ],
        }
        return columns | (
            {"ids": to_list_array(ids.view("<i4"), offsets)} if with_ids else {}
        )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{location}/manifest")
        .select("file", "first_token")
    )
    docs = lookup_join(
        _map_frames(spark, location, decode_frame, schema), manifest, "file"
    )
    return docs.withColumn("start", F.col("first_token") + F.col("start")).drop(
        "file", "first_token"
    )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> WordCachingEncoder:
    """Return one encoder per worker, so that its word cache is reused across tasks."""
    return WordCachingEncoder(tokenizer_json)


def _map_frames(
    spark: SparkSession,
    location: str,
    func: Callable[[Frame, int], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each frame and its token offset within the file, and add a ``file`` column to the output."""
    prepare_workers(spark)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            token_offset = 0
            for frame in read_frames(memoryview(content.as_buffer())):
                rows = pa.record_batch(func(frame, token_offset))
                yield rows.append_column(
                    "file", pa.repeat(file_name.as_py(), len(rows))
                )
                token_offset += frame.bounds[-1]

    files = spark.read.format("binaryFile").load(f"{location}/shards")
    return files.select("_metadata.file_name", "content").mapInArrow(
        map_batches, f"{schema}, file string"
    )


def _build_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Compute each file's token offset with a two-level prefix sum: within each write task, then over task totals."""

    def get_frame_counts(frame: Frame, _: int) -> dict[str, Any]:
        return {"n_documents": [len(frame.doc_ids)], "n_tokens": frame.bounds[-1:]}

    frames = _map_frames(
        spark, location, get_frame_counts, "n_documents bigint, n_tokens bigint"
    )
    files = frames.groupBy("file").agg(
        *(F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    )
    files = materialize(
        files.withColumn(
            "task", F.regexp_extract("file", r"^part-(\d+)", 1).cast("bigint")
        )
    )
    task_totals = dict(sorted(files.groupBy("task").sum("n_tokens").collect()))
    offsets = {
        "task": list(task_totals),
        "task_start": list(accumulate(task_totals.values(), initial=0))[:-1],
    }
    tasks = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in offsets.items()}
        )
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("task").orderBy(F.length("file"), "file")
    )
    first_token = F.col("task_start") + running_total - F.col("n_tokens")
    return files.join(tasks, "task").select(
        "file", first_token.alias("first_token"), "n_documents", "n_tokens"
    )
