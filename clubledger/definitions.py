"""Reference SQL for verifying job results with DuckDB.

Each package keeps its statements in a ``sql`` directory. They favour clarity over performance, and so share no
logic with the Spark code. A statement declares its dependencies on other statements in a ``-- uses:`` line.
"""

import re
from datetime import date
from functools import cache
from pathlib import Path

# Source overrides for running a statement on valid staged rows, after the billing feed merge, or after all feed merges.
STAGING_SOURCES = {
    "gym_users": "stg_users",
    "gym_subscriptions": "accepted_subscriptions",
    "gym_workouts": "accepted_workouts",
}
MERGED_BILLING_SOURCES = {"gym_subscriptions": "merge_subscriptions"}
MERGED_FEED_SOURCES = {
    "gym_users": "merged_users",
    **MERGED_BILLING_SOURCES,
    "gym_workouts": "all_workouts",
}

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DATE_LITERAL_PATTERN = re.compile(r"DATE '[0-9-]+'")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_statement_names() -> list[str]:
    """Return the names of all reference SQL statements."""
    return list(_load_statements())


def definition(name: str, snapshot: date | None = None, **source_overrides: str) -> str:
    """Build a self-contained DuckDB query over the input tables, which must be registered under their names.

    ``snapshot`` replaces all date literals, since the only date a statement hard-codes is its job's default snapshot.
    ``source_overrides`` maps an input table to the statement whose result replaces it in all subsequent CTEs.
    """
    ctes = []
    for table, source in source_overrides.items():
        ctes += [
            f"{table}_stand_in AS (\n{definition(source)})",
            f"{table} AS (SELECT * FROM {table}_stand_in)",
        ]
    for cte_name in dict.fromkeys(_resolve_dependencies(name)):
        statement = (
            _DATE_LITERAL_PATTERN.sub(
                f"DATE '{snapshot}'", _load_statements()[cte_name]
            )
            if snapshot
            else _load_statements()[cte_name]
        )
        ctes.append(f"{cte_name} AS (\n{statement})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *(
            resolved_dep
            for dep in direct_deps
            for resolved_dep in _resolve_dependencies(dep)
        ),
        name,
    ]
