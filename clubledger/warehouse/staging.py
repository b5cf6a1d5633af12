"""Load raw string-typed exports into typed staging tables. Every raw row is either staged or quarantined."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.operators.frames import union_by_name
from clubledger.operators.joins import salted_join
from clubledger.operators.keys import with_dense_keys, with_row_ids
from clubledger.session import run_in_parallel
from clubledger.sources.schemas import RAW_TABLES, column_names
from clubledger.sources.scratch import materialize
from clubledger.sources.store import TableStore
from clubledger.warehouse import rules


@dataclass(frozen=True)
class StagingTable:
    """A staging table definition: its source export, fields and optional surrogate key replacing the source key."""

    name: str
    raw_name: str
    fields: tuple[rules.FieldSpec, ...]
    new_key: str | None = None

    @property
    def quarantine(self) -> str:
        return f"quarantine/{self.raw_name}"


USERS = StagingTable("stg_users", "raw_users", rules.USER_FIELDS)
SUBSCRIPTIONS = StagingTable(
    "stg_subscriptions",
    "raw_subscriptions",
    rules.SUBSCRIPTION_FIELDS,
    "subscription_id",
)
WORKOUTS = StagingTable(
    "stg_workouts", "raw_workouts", rules.WORKOUT_FIELDS, "workout_id"
)
TABLES = (USERS, SUBSCRIPTIONS, WORKOUTS)


class RejectedRowsError(ValueError):
    """Raised when a strict load encounters invalid rows."""


class ValidatedExport:
    """All rows of an export with their raw values, parsed values and per-field violation columns."""

    def __init__(self, table: StagingTable, rows: DataFrame):
        self.table = table
        self.rows = rows
        self._columns = [field.name for field in table.fields]

    def violations(self) -> DataFrame:
        """Count violations per column and rule."""
        return (
            self.rows.filter(~rules.is_clean(self.table.fields))
            .select(
                F.lit(self.table.raw_name).alias("table_name"),
                F.inline(rules.rule_violations(self.table.fields)),
            )
            .groupBy("table_name", "column_name", "rule")
            .agg(F.count("*").alias("violations"))
        )

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their raw values and invalid column names."""
        return self._describe(self.rows.filter(~rules.is_clean(self.table.fields)))

    def tally(self) -> DataFrame:
        """Return a single row with the total and invalid row counts."""
        counts = self._sorted_out.agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~F.col("accepted")).alias("bad_rows"),
        )
        return counts.select(F.lit(self.table.name).alias("table_name"), "*")

    def split(self, keys_after: int = 0) -> tuple[DataFrame, DataFrame]:
        """Split the export in a single pass into valid rows, with surrogate keys if configured, and rejected rows."""
        valid_df = self._sorted_out.filter(F.col("accepted")).select(*self._columns)
        if self.table.new_key:
            valid_df = with_dense_keys(valid_df, self.table.new_key, keys_after)
        return valid_df, self._describe(self._sorted_out.filter(~F.col("accepted")))

    def load(self, store: TableStore) -> DataFrame:
        """Overwrite the staging and quarantine tables, and return the staging table."""
        valid_df, rejected_df = self.split()
        return run_in_parallel(
            store.spark,
            lambda: store.write(self.table.name, valid_df),
            lambda: store.write(self.table.quarantine, rejected_df),
        )[0]

    @cached_property
    def _sorted_out(self) -> DataFrame:
        """The rows, materialized and partitioned by ``accepted``. Only rejected rows retain their raw values."""
        is_valid = rules.is_clean(self.table.fields)
        flagged_df = self.rows.withColumns(
            {"raw_values": F.when(~is_valid, F.col("raw_values")), "accepted": is_valid}
        )
        return materialize(flagged_df, partition_by="accepted")

    def _describe(self, rejected_df: DataFrame) -> DataFrame:
        return rejected_df.select(
            F.lit(self.table.raw_name).alias("table_name"),
            "raw_values",
            rules.rule_violations(self.table.fields)["column_name"].alias(
                "bad_columns"
            ),
        )


def validate_users(raw_users: DataFrame) -> ValidatedExport:
    """Validate the user export. If rows sharing an ID are identical, keep one; if they conflict, reject them all.

    Duplicates are distinguished by their position in the export, so ``raw_users`` must be a plain file scan.
    """
    parsed_df = _parse_export(USERS, with_row_ids(raw_users, "row_id"), "row_id")
    duplicate_ids = (
        parsed_df.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "raw_values")
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("first_copy"))
        .groupBy("user_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.when(F.count("*") == 1, F.min("first_copy")).alias("spared_row"),
        )
        .filter(F.col("copies") > 1)
    )
    is_duplicate = F.col("copies").isNotNull() & ~F.col("row_id").eqNullSafe(
        F.col("spared_row")
    )
    validated_df = salted_join(
        parsed_df, duplicate_ids, ["user_id"], "left"
    ).withColumn(
        "user_id_breach",
        F.when(is_duplicate, "unique").otherwise(F.col("user_id_breach")),
    )
    return ValidatedExport(USERS, validated_df.drop("row_id", "copies", "spared_row"))


def accepted_user_ids(raw_users: DataFrame) -> DataFrame:
    """Return the IDs that :func:`validate_users` accepts, without the cost of tracking each rejected duplicate."""
    return (
        _parse_export(USERS, raw_users.distinct())
        .groupBy("user_id")
        .agg(
            ((F.count("*") == 1) & F.bool_and(rules.is_clean(USERS.fields))).alias(
                "accepted"
            )
        )
        .filter(F.col("accepted"))
        .select("user_id")
    )


def validate_records(
    table: StagingTable, raw_df: DataFrame, users: DataFrame
) -> ValidatedExport:
    """Validate the billing or check-in export. Each ``user_id`` must be null or exist in ``users``."""
    return ValidatedExport(
        table, rules.validate_user_ids(_parse_export(table, raw_df), users)
    )


def validate_exports(raw_tables: Mapping[str, DataFrame]) -> list[ValidatedExport]:
    """Validate all three exports, keyed by raw table name. The user export is first in the result."""
    raw_users = raw_tables[USERS.raw_name]
    valid_user_ids = accepted_user_ids(raw_users)
    return run_in_parallel(
        raw_users.sparkSession,
        lambda: validate_users(raw_users),
        lambda: validate_records(
            SUBSCRIPTIONS, raw_tables[SUBSCRIPTIONS.raw_name], valid_user_ids
        ),
        lambda: validate_records(
            WORKOUTS, raw_tables[WORKOUTS.raw_name], valid_user_ids
        ),
    )


def require_valid_exports(raw_tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`RejectedRowsError` listing every violated rule if any export contains invalid rows."""
    violations = sorted(
        union_by_name(
            export.violations() for export in validate_exports(raw_tables)
        ).collect()
    )
    if violations:
        messages = (
            f"{table}.{column} breaks {rule} in {count} rows"
            for table, column, rule, count in violations
        )
        raise RejectedRowsError(f"Nothing was loaded: {'; '.join(messages)}")


def load_all_or_nothing(
    raw_tables: Mapping[str, DataFrame], store: TableStore
) -> DataFrame:
    """Load only exports with no invalid rows, and return a status report for all three.

    A table with any invalid row is ``refused``. A valid table is ``blocked`` if the user table it references was
    refused. In both cases the stored table is left unchanged.
    """
    exports = validate_exports(raw_tables)
    row_counts = run_in_parallel(store.spark, *(export.tally for export in exports))
    has_invalid_users = row_counts[0].select("bad_rows").scalar() > 0
    status = (
        F.when(F.col("bad_rows") > 0, "refused")
        .when(has_invalid_users, "blocked")
        .otherwise("loaded")
    )
    report = materialize(union_by_name(row_counts).withColumn("status", status))

    is_loaded = F.col("status") == "loaded"
    tables_to_load = {row.table_name for row in report.filter(is_loaded).collect()}
    for export in exports:
        if export.table.name in tables_to_load:
            export.load(store)
    return report.withColumn(
        "loaded_rows", F.when(is_loaded, F.col("raw_rows")).otherwise(0)
    )


def _parse_export(
    table: StagingTable, raw_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    raw_columns = column_names(RAW_TABLES[table.raw_name])
    parsed_df = raw_df.select(
        *passthrough_columns,
        F.struct(*raw_columns).alias("text"),
        *(field.parse(F.col(field.name)).alias(field.name) for field in table.fields),
    )
    return parsed_df.withColumns(
        {
            "raw_values": F.array(*(f"text.{name}" for name in raw_columns)),
            **{
                field.breach_column: field.breach(F.col(f"text.{field.name}"))
                for field in table.fields
            },
        }
    ).drop("text")
