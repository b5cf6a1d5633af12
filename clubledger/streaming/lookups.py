"""Static lookup tables for streaming jobs, keyed by user."""

from pyspark.sql import DataFrame

from clubledger.sources.store import TableStore
from clubledger.sources.versioned import VersionedTable, key_bucket


class UserLookup:
    """A copy of a static table bucketed by ``user_id``, so that a batch reads only its users' buckets.

    ``origin`` is a source fingerprint: any string that changes when the data does. A restarted stream reuses its copy
    if the fingerprint is unchanged. Without a fingerprint, the copy is rebuilt on every start.
    """

    def __init__(self, store: TableStore, name: str, df: DataFrame, origin: str | None):
        schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        self._table = VersionedTable(
            store,
            f"_state/{name}_lookup",
            schema,
            partition=key_bucket(store, "user_id"),
        )
        metadata_path = store.root / "_progress" / f"{name}_lookup.json"
        if origin is None or metadata_path.read_json() != [
            origin,
            self._table.next_version(),
        ]:
            self._table.replace(df)
            metadata_path.write_json([origin, self._table.next_version()])

    def near(self, batch: DataFrame) -> DataFrame:
        """Read the buckets containing the batch's users, including any other users in those buckets."""
        return self._table.read(partitions=self._table.partitions_of(batch))
