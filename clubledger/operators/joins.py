"""Joins on nullable or skewed keys.

Most jobs handle skew from shared accounts by aggregating to one row per day or month before joining. This module
is for joins that have to keep every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate row count at which a key is considered hot and split across tasks.
HEAVY_ROWS = 50_000
# Fraction of rows sampled to detect hot keys. Sampling only affects partitioning, never results.
PROBE_FRACTION = 0.001
# Any key outside the top thousand holds under 0.1% of the rows and is still handled correctly by the regular path.
MAX_HOT_KEYS = 1000
# Spark estimates broadcast size from compressed bytes, but the in-memory hash table is tens of times larger.
MAX_BROADCAST_BYTES = 512 * 1024


def heavy_share(rows: DataFrame, *keys: str) -> Column:
    """Eagerly sample ``rows`` to find hot keys, which have too many rows for one task.

    The returned column is a hot key's share of all hot-key rows, or 0 for any other key.
    """
    key_hash = F.xxhash64(*keys)
    sample_counts = (
        rows.select(*keys).sample(PROBE_FRACTION, seed=0).groupBy(key_hash).count()
    )
    hot_keys = sample_counts.filter(
        F.col("count") >= HEAVY_ROWS * PROBE_FRACTION
    ).orderBy(F.desc("count"))
    hot_key_counts = dict(hot_keys.take(MAX_HOT_KEYS))
    if not hot_key_counts:
        return F.lit(0.0)
    key_count = F.map_from_arrays(
        F.lit(list(hot_key_counts)), F.lit(list(hot_key_counts.values()))
    )[key_hash]
    return F.when(
        key_hash.isin(*hot_key_counts), key_count / sum(hot_key_counts.values())
    ).otherwise(0.0)


def detect_hot_keys(rows: DataFrame, *keys: str) -> Column:
    """Eagerly sample ``rows`` and return a predicate matching keys that have too many rows for one task."""
    return heavy_share(rows, *keys) > 0


def hint_shuffle_if_large(
    lookup: DataFrame, strategy: str = "shuffle_hash"
) -> DataFrame:
    """Add a shuffle join hint unless ``lookup`` is tiny. Use this for a join side that scales with the input data.

    A warehouse build runs many joins concurrently, and all their broadcasts would have to fit in one process. The
    default shuffle hash join suits a few narrow rows per key. Pass ``merge`` to sort-merge join anything larger.
    """
    return (
        lookup
        if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
        else lookup.hint(strategy)
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null matches null. The keys appear once in the result."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(other_key))
        for key, other_key in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    share: Column | None = None,
    grows: bool = False,
) -> DataFrame:
    """Perform a :func:`null_safe_join` of skewed ``rows`` to a ``lookup`` that has one or a few rows per key.

    Hot-key rows are salted with a hash of their content and source partition id. This spreads even exact duplicates
    and, unlike a random salt, is deterministic across task retries. Only the lookup rows of hot keys are
    replicated, with about one salt per shuffle partition across all hot keys. Neither side has to fit in memory.

    Pass a precomputed :func:`heavy_share` as ``share`` to avoid sampling ``rows``. A lookup small enough to
    broadcast needs no sampling or salting. Set ``grows`` if the lookup scales with the input data, to apply the
    broadcast limit and join hint of :func:`hint_shuffle_if_large`.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"The join keys {list(keys)} must have the same types on both sides"
        )
    broadcast_threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    if estimate_size_bytes(lookup) <= (
        min(broadcast_threshold, MAX_BROADCAST_BYTES) if grows else broadcast_threshold
    ):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    if share is None:
        share = heavy_share(rows, *keys)
    max_salt = F.floor(
        share * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).cast("int")
    row_hash = F.hash(F.spark_partition_id(), *rows.columns)
    salted = rows.withColumn(
        "_salt", F.when(max_salt > 0, F.pmod(row_hash, max_salt + 1)).otherwise(0)
    )
    replicated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return null_safe_join(
        salted,
        hint_shuffle_if_large(replicated) if grows else replicated,
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, without reading its underlying files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
