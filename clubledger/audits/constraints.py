"""Validate stored tables against the staging rules, since Parquet does not enforce constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.operators.frames import union_by_name
from clubledger.warehouse.rules import FieldSpec


def build_constraint_report(
    table_name: str,
    df: DataFrame,
    key: str,
    fields: Sequence[FieldSpec],
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the violation count for each rule, including zeros so that passing checks are recorded too.

    The ``unique`` count excludes the first row of each key. If ``users`` is given, also check the referential
    integrity of ``user_id``.
    """
    violation_counts = {
        (field.name, rule): F.count_if(is_violated)
        for field in fields
        for rule, is_violated in field.conditions().items()
    }
    violation_counts[key, "not_null"] = F.count_if(F.isnull(key))
    reports = [
        _unpivot_counts(df, violation_counts),
        _unpivot_counts(df, {(key, "unique"): F.count(key) - F.count_distinct(key)}),
    ]
    if users is not None:
        orphan_counts = (
            df.groupBy("user_id").count().dropna().join(users, "user_id", "left_anti")
        )
        reports.append(
            _unpivot_counts(
                orphan_counts, {("user_id", "reference"): F.zeroifnull(F.sum("count"))}
            )
        )
    return union_by_name(reports).select(F.lit(table_name).alias("table_name"), "*")


def _unpivot_counts(
    df: DataFrame, violation_counts: dict[tuple[str, str], Column]
) -> DataFrame:
    rule_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            count.alias("violations"),
        )
        for (column, rule), count in violation_counts.items()
    )
    return df.select(F.array(*rule_structs).alias("rows")).select(F.inline("rows"))
