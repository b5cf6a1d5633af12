"""Track completed tables so that an interrupted build can be resumed."""

import uuid

from clubledger.sources.store import TableStore


class BuildJournal:
    """Records each completed table with the id of the build that wrote it.

    A table counts as complete only if this build recorded it and its file fingerprint is unchanged. A partially
    written table, or one left by an earlier build, is therefore never treated as complete.
    """

    def __init__(self, store: TableStore, recipe: dict[str, str], resume: bool):
        """Resume the previous build if ``resume`` is set and ``recipe`` (its inputs and settings) is unchanged."""
        self._store = store
        self._folder = store.root / "_journal"
        build_path = self._folder / "build.json"
        build = build_path.read_json() if resume else None
        if not build or build["recipe"] != recipe:
            build = {"id": uuid.uuid4().hex, "recipe": recipe}
            build_path.write_json(build)
        self._build_id = build["id"]

    def is_finished(self, table: str) -> bool:
        return self._store.has(table) and (
            self._folder / f"{table}.json"
        ).read_json() == self._entry(table)

    def record(self, table: str) -> None:
        (self._folder / f"{table}.json").write_json(self._entry(table))

    def _entry(self, table: str) -> dict[str, str]:
        return {
            "build": self._build_id,
            "files": (self._store.root / table).fingerprint(),
        }
