"""Incremental membership updates from a streaming billing feed."""

from datetime import date

from pyspark.sql import DataFrame

from clubledger.feeds.billing import MembershipTable
from clubledger.session import run_in_parallel
from clubledger.sources.store import TableStore
from clubledger.streaming.base import TableStream
from clubledger.streaming.lookups import UserLookup


class MembershipUpdates(TableStream):
    """Merges each batch of billing changes, using stored sequencing values to ignore redelivered and stale ones."""

    name = "streamed_memberships"
    stores_batch = False

    def __init__(
        self,
        store: TableStore,
        subscriptions: DataFrame,
        users: DataFrame,
        snapshot: date,
        origin: str | None = None,
    ):
        super().__init__(store)
        self.snapshot = snapshot
        self.memberships = MembershipTable(store, self.name)
        self.users, _ = run_in_parallel(
            store.spark,
            lambda: UserLookup(store, self.name, users.select("user_id"), origin),
            lambda: self.memberships.seed(subscriptions),
        )

    def updates(self, changes: DataFrame) -> DataFrame:
        return changes

    def apply(self, batch: DataFrame, version: int) -> None:
        self.memberships.merge(batch, self.users.near(batch), version)

    def result(self) -> DataFrame:
        return self.memberships.read(self.snapshot)
