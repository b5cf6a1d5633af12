"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clubledger.sources.scratch import scratch_scope
from clubledger.sources.store import TableStore

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_query_start_lock = Lock()


class TableStream(ABC):
    """Base class for streams that write one version of their output tables per micro-batch.

    Spark replays an unfinished batch with the same ID and rows. ``apply`` reads only earlier versions and
    overwrites its own, so replays are idempotent. The checkpoint is stored alongside the tables.
    """

    name: str
    # Whether to materialise each batch first, so that its stateful operators run once however often it is read.
    stores_batch = True

    def __init__(self, store: TableStore):
        self.store = store

    @abstractmethod
    def updates(self, *sources: DataFrame) -> DataFrame:
        """Transform the source streams into the streaming DataFrame whose batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Merge one batch into the tables. Versions start at 1, leaving 0 for an initial load."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger at interval ``every`` (e.g. ``"1 minute"``), or run until caught up."""
        writer = (
            self.updates(*sources)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", (self.store.root / "_checkpoints" / self.name).uri
            )
            .foreachBatch(self._run_batch)
        )
        with _query_start_lock, _default_state_settings(self.store.spark):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(*sources).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), _enable_aqe(batch.sparkSession):
            prepared_batch = (
                TableStore(self.store.spark).write("batch", batch)
                if self.stores_batch
                else batch
            )
            self.apply(prepared_batch, batch_id + 1)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch in which it first arrives.

    Built-in streaming deduplication would shuffle every duplicate of a row to the same task. An aggregation combines
    duplicates before the shuffle, so a heavily repeated message doesn't cause skew. A row is new if all its
    occurrences have the same batch timestamp, which is preserved when the batch is replayed.
    """
    grouped = stream.withColumn("_batch", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def deduplicate_checkins(feed: DataFrame) -> DataFrame:
    """Deduplicate the door feed and drop null check-in times. Rows sharing a ``message_id`` are exact duplicates."""
    return deduplicate_stream(feed.filter(F.col("checked_in_at").isNotNull()))


def expand_day_numbers(days: Iterable[int], before: int, after: int) -> set[int]:
    """Expand each day number to the inclusive range from ``before`` days earlier to ``after`` days later."""
    return {day + offset for day in days for offset in range(-before, after + 1)}


@contextmanager
def _enable_aqe(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable adaptive query execution for batch processing. Spark disables it for stateful streaming."""
    previous_value = spark.conf.get(_AQE_ENABLED_KEY)
    spark.conf.set(_AQE_ENABLED_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_AQE_ENABLED_KEY, previous_value)


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a query copies them at startup."""
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 state stores is excessive on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
