"""Cross-document line deduplication, backed by an index that supports incremental inserts and deletes.

The index consists of three versioned tables:

- ``references``: maps documents to their lines, so that a document can be deleted by id alone.
- ``counts``: for each line, the exact number of documents containing it and their maximum id.
- ``filters``: one cuckoo filter of repeated lines per shard. A line is inserted when its count reaches the
  threshold, and deleted when the count drops below it.

Texts are checked against the filters without a shuffle. Only the few candidate lines are joined to the exact counts.
"""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clubledger.llm.arrays import from_binary_array
from clubledger.llm.cuckoo import CuckooFilter, FilterFullError
from clubledger.llm.lookups import (
    left_join_as_struct,
    fits_broadcast,
    lookup_join,
    row_key,
)
from clubledger.llm.tasks import with_computed_columns, flat_map, prepare_workers
from clubledger.operators.frames import union_by_name
from clubledger.sources.scratch import materialize, scratch_scope
from clubledger.sources.store import TableStore
from clubledger.sources.versioned import VersionedTable

# Maximum total size of the broadcast filters. Lines in the remaining shards are joined directly to the exact counts.
MAX_FILTER_BYTES = 64 << 20

_LINE_REFERENCE_SCHEMA = "doc_id bigint, line binary"
_COUNTS = "line binary, n_docs bigint, owner bigint"
_FILTER_SCHEMA = "shard int, size int, content binary"


@dataclass(frozen=True)
class LineDedupRule:
    """A line is repeated if its key has at least ``min_length`` code points and is in at least ``min_docs`` documents.

    The key is the line with surrounding ASCII whitespace trimmed and A-Z lowercased, stored as a 128-bit hash.
    Choose ``shards`` so that each has at most a few million repeated lines.
    """

    min_length: int = 20
    min_docs: int = 3
    shards: int = 256

    def keys(self, text: bytes) -> list[bytes | None]:
        """Return the hashed key of each line, or None for keys that are too short."""
        keys = (line.strip() for line in text.lower().split(b"\n"))
        min_len = self.min_length
        return [
            (
                xxh3_128_digest(key)
                if len(key) >= 4 * min_len or len(key.decode()) >= min_len
                else None
            )
            for key in keys
        ]


class LineIndex:
    """An incremental index of line counts, persisted at ``location`` if given, or else scoped to this application.

    Deleting documents gives the same index as never having inserted them. An interrupted update has no effect and
    is safe to retry. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        rule: LineDedupRule = LineDedupRule(),
    ):
        self.rule = rule
        self._store = store = TableStore(spark, location)
        self._references = VersionedTable(
            store, "references", _LINE_REFERENCE_SCHEMA, ["doc_id"]
        )
        self._counts = VersionedTable(store, "counts", _COUNTS, ["line"])
        self._filters = VersionedTable(store, "filters", _FILTER_SCHEMA, ["shard"])
        stored_rule = (store.root / "rule.json").read_json()
        if stored_rule is None:
            (store.root / "rule.json").write_json(asdict(rule))
        elif stored_rule != asdict(rule):
            raise ValueError(f"The index at {store.root} was built with {stored_rule}")

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents by ``doc_id``. Rows that share an id count as one document, and null ids are ignored."""
        rule = self.rule

        def extract_references(texts: pa.Array, doc_ids: pa.Array) -> dict:
            row_indices, keys = _extract_distinct_keys(rule, texts)
            return {"doc_id": doc_ids.take(row_indices), "line": keys}

        valid_docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
            F.col("doc_id").isNotNull()
        )
        self._change(
            valid_docs.select("doc_id"),
            flat_map(
                valid_docs, extract_references, _LINE_REFERENCE_SCHEMA, "text", "doc_id"
            ).distinct(),
        )

    def delete(self, docs: DataFrame) -> None:
        """Delete documents by ``doc_id``. Ids that aren't in the index are ignored."""
        self._change(
            docs.select(F.col("doc_id").cast("bigint")).dropna(),
            self._store.empty(_LINE_REFERENCE_SCHEMA),
        )

    def counts(self) -> DataFrame:
        """Return each hashed ``line`` with its document count and maximum document id (``owner``)."""
        # The filters are written last, so their version is the latest fully committed one.
        return self._counts.read(before=self._filters.next_version())

    def remove_repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Drop repeated lines from ``text``, except in their owner document, and add ``n_lines`` and ``n_dropped``.

        Lines are split on line feeds. A null or empty text counts as one empty line and is returned as an empty
        string. All rows and other columns are preserved, but existing columns with the output names are replaced.
        Every row with the owner's id keeps the line, and a row with a null id owns no lines.
        """
        rule = self.rule
        candidates = materialize(self._suspects(docs))
        repeated = materialize(
            self.counts()
            .filter(F.col("n_docs") >= rule.min_docs)
            .select("line", "owner")
        )
        duplicates = lookup_join(candidates, repeated, "line").filter(
            ~F.col("doc_id").eqNullSafe(F.col("owner"))
        )
        duplicates_by_row = materialize(
            duplicates.groupBy("row_key").agg(F.collect_set("line").alias("lines"))
        )
        joined, struct_col = left_join_as_struct(
            docs, row_key(), duplicates_by_row, fits_broadcast(candidates)
        )

        def drop_lines(texts: pa.Array, drop_keys: pa.Array) -> dict:
            rows = [
                _remove_lines(rule, text, keys)
                for text, keys in zip(_to_bytes_list(texts), drop_keys.to_pylist())
            ]
            return dict(zip(("text", "n_lines", "n_dropped"), zip(*rows)))

        schema = "text string, n_lines bigint, n_dropped bigint"
        return with_computed_columns(
            joined, drop_lines, schema, "text", F.col(struct_col)["lines"]
        ).drop(struct_col)

    def _change(self, doc_ids: DataFrame, references: DataFrame) -> None:
        """Replace the references for ``doc_ids`` and propagate the changes to the counts and filters."""
        version = self._filters.next_version()
        with scratch_scope():
            if not version:
                self._references.replace(references, version)
                self._counts.replace(
                    _count_documents_per_line(self._references.read()), version
                )
                self._update_filters(
                    self._counts.read().withColumn("n_before", F.lit(0)), version
                )
                return
            doc_ids, added = materialize(doc_ids.distinct()), materialize(references)
            removed = lookup_join(
                self._references.read(version), doc_ids, "doc_id", "left_semi"
            )
            self._references.upsert(added, version, removed=doc_ids)
            changed = self._recount(added, removed, version)
            self._counts.upsert(
                changed.filter(F.col("n_docs") > 0),
                version,
                changed.filter(F.col("n_docs") == 0),
            )
            self._update_filters(changed, version)

    def _recount(self, added: DataFrame, removed: DataFrame, version: int) -> DataFrame:
        """Recompute each affected line's count and owner, querying the references only if its owner was removed."""
        signed_references = union_by_name(
            [added.withColumn("step", F.lit(1)), removed.withColumn("step", F.lit(-1))]
        )
        deltas = signed_references.groupBy("line").agg(
            F.sum("step").alias("delta"),
            F.max(F.when(F.col("step") > 0, F.col("doc_id"))).alias("newcomer"),
            F.max(F.when(F.col("step") < 0, F.col("doc_id"))).alias("leaver"),
        )
        deltas = materialize(deltas)
        previous_counts = lookup_join(
            self._counts.read(version), deltas.select("line"), "line", "left_semi"
        )
        n_before = F.coalesce("n_docs", F.lit(0))
        owner = F.greatest("owner", "newcomer")
        owner_removed = owner.eqNullSafe(F.col("leaver")) & ~owner.eqNullSafe(
            F.col("newcomer")
        )
        changed = materialize(
            deltas.join(previous_counts, "line", "left").select(
                "line",
                n_before.alias("n_before"),
                (n_before + F.col("delta")).alias("n_docs"),
                F.when(~owner_removed, owner).alias("owner"),
            )
        )
        orphaned_lines = changed.filter(
            F.col("owner").isNull() & (F.col("n_docs") > 0)
        ).select("line")
        if orphaned_lines.isEmpty():
            return changed
        new_owners = _count_documents_per_line(
            lookup_join(self._references.read(), orphaned_lines, "line", "left_semi")
        )
        joined = changed.join(
            new_owners.select("line", F.col("owner").alias("heir")), "line", "left"
        )
        return materialize(
            joined.withColumn("owner", F.coalesce("owner", "heir")).drop("heir")
        )

    def _update_filters(self, changed: DataFrame, version: int) -> None:
        """Update the filters incrementally. Any that overflow are rebuilt from the exact counts with more capacity."""
        is_repeated = F.col("n_docs") >= self.rule.min_docs
        crossed_threshold = changed.filter(
            is_repeated != (F.col("n_before") >= self.rule.min_docs)
        )
        filters = materialize(
            self._edited(self._filters.read(version), self._edits(crossed_threshold))
        )
        full_shards = filters.filter(F.col("size").isNull()).select("shard")
        if not full_shards.isEmpty():
            entries = lookup_join(
                self._edits(self._counts.read().filter(is_repeated)),
                full_shards,
                "shard",
                "left_semi",
            )
            filters = filters.dropna().union(
                self._edited(self._store.empty(_FILTER_SCHEMA), entries)
            )
        self._filters.upsert(filters, version)

    def _edits(self, counts: DataFrame) -> DataFrame:
        shard = (
            F.conv(F.hex(F.substring("line", 1, 4)), 16, 10).cast("bigint")
            % self.rule.shards
        )
        is_insert = F.col("n_docs") >= self.rule.min_docs
        return counts.select(
            shard.cast("int").alias("shard"), "line", is_insert.alias("enters")
        )

    def _edited(self, filters: DataFrame, edits: DataFrame) -> DataFrame:
        prepare_workers(edits.sparkSession)
        return (
            edits.groupBy("shard")
            .cogroup(filters.groupBy("shard"))
            .applyInArrow(_update_shard_filter, _FILTER_SCHEMA)
        )

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Return each row's candidate duplicates: the lines that the filters can't rule out."""
        rule, stored = self.rule, self._filters.read()
        sizes = dict(sorted(stored.select("shard", "size").collect()))
        unfiltered = {
            shard
            for shard, total in zip(sizes, np.cumsum([*sizes.values()]))
            if total > MAX_FILTER_BYTES
        }
        filter_rows = stored.filter(
            F.col("shard") < min(unfiltered, default=rule.shards)
        ).collect()
        filters_by_shard = {
            row.shard: CuckooFilter.from_bytes(row.content) for row in filter_rows
        }
        broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters_by_shard)

        def probe(texts: pa.Array, doc_ids: pa.Array, row_keys: pa.Array) -> dict:
            rows, keys = _extract_distinct_keys(rule, texts)
            prefixes, hashes = _split_keys(keys)
            shards = prefixes % rule.shards
            is_candidate = np.isin(shards, list(unfiltered))
            for shard, cuckoo_filter in broadcast_filters.value.items():
                indices = np.flatnonzero(shards == shard)
                is_candidate[indices] = cuckoo_filter.contains(hashes[indices])
            rows = rows[is_candidate]
            return {
                "row_key": row_keys.take(rows),
                "doc_id": doc_ids.take(rows),
                "line": keys.filter(is_candidate),
            }

        columns = ("text", F.col("doc_id").cast("bigint"), row_key())
        return flat_map(
            docs,
            probe,
            f"row_key bigint, {_LINE_REFERENCE_SCHEMA}",
            *columns,
            slice_bytes=8 << 20,
        )


def deduplicate_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Index ``docs`` and remove its repeated lines. See :meth:`LineIndex.remove_repeated_lines`."""
    index = LineIndex(docs.sparkSession, rule=rule)
    index.insert(docs)
    return index.remove_repeated_lines(docs)


def _count_documents_per_line(references: DataFrame) -> DataFrame:
    return references.groupBy("line").agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("owner")
    )


def _update_shard_filter(edits: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply edits to a shard's filter. Return a null filter on overflow, or no rows if there are no edits."""
    if not len(edits):
        return stored[:0]
    _, hashes = _split_keys(edits["line"].combine_chunks())
    is_insert = edits["enters"].to_numpy()
    if len(stored):
        cuckoo_filter = CuckooFilter.from_bytes(stored["content"][0].as_py())
        cuckoo_filter.delete(hashes[~is_insert])
        try:
            cuckoo_filter.insert(hashes[is_insert])
        except FilterFullError:
            cuckoo_filter = None
    else:
        cuckoo_filter = CuckooFilter.of(hashes[is_insert])
    content = cuckoo_filter and cuckoo_filter.to_bytes()
    columns = [
        edits["shard"][:1],
        pa.array([content and len(content)], pa.int32()),
        pa.array([content], pa.binary()),
    ]
    return pa.table(columns, ["shard", "size", "content"])


def _split_keys(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into its shard prefix (first four bytes) and its filter hash (last eight bytes)."""
    data, _ = from_binary_array(keys)
    return data.view(">u4")[::4], data.view("<u8")[1::2]


def _extract_distinct_keys(
    rule: LineDedupRule, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of row indices and line keys, deduplicated within each text."""
    keys = [
        [key for key in dict.fromkeys(rule.keys(text)) if key]
        for text in _to_bytes_list(texts)
    ]
    row_indices = np.repeat(
        np.arange(len(texts)), [len(text_keys) for text_keys in keys]
    )
    return row_indices, pa.array(
        [key for text_keys in keys for key in text_keys], pa.binary()
    )


def _remove_lines(
    rule: LineDedupRule, text: bytes, drop_keys: list[bytes] | None
) -> tuple[bytes, int, int]:
    if not drop_keys:
        return text, text.count(b"\n") + 1, 0
    lines = text.split(b"\n")
    drop_key_set = set(drop_keys)
    retained_lines = [
        line for line, key in zip(lines, rule.keys(text)) if key not in drop_key_set
    ]
    return b"\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)


def _to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
