"""Validation rules for the staging tables, shared by bulk loads, change feeds and streaming jobs.

At most one violation is reported per field:

``not_null``       a required field is null
``type``           the string cannot be parsed as an integer, date, time or price
``length``         the string exceeds the maximum length
``allowed_value``  the plan is not one of the allowed values
``reference``      the user ID does not match a known user
``unique``         the user ID is duplicated
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.config import PLANS
from clubledger.functions.text import parse_date, parse_integer, parse_price, parse_time
from clubledger.operators.joins import salted_join


@dataclass(frozen=True)
class FieldSpec:
    """The parser and constraints for a single column."""

    name: str
    parser: Callable[[Column], Column] | None = None
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    empty_is_null: bool = False

    @property
    def breach_column(self) -> str:
        """The name of this field's violation column, which holds the violated rule or null."""
        return f"{self.name}_breach"

    def parse(self, raw_value: Column) -> Column:
        return self.parser(raw_value) if self.parser else raw_value

    def conditions(self, raw_value: Column | None = None) -> dict[str, Column]:
        """Map each rule to its violation predicate on the typed column. Pass ``raw_value`` to detect parse failures."""
        value = F.col(self.name)
        predicates = {}
        if self.parser and raw_value is not None:
            predicates["type"] = value.isNull() & (
                (raw_value != "") if self.empty_is_null else raw_value.isNotNull()
            )
        if self.required:
            predicates["not_null"] = value.isNull()
        if self.max_length:
            predicates["length"] = F.length(value) > self.max_length
        if self.allowed:
            predicates["allowed_value"] = ~value.isin(*self.allowed)
        return predicates

    def breach(self, raw_value: Column | None = None) -> Column:
        """Return the first rule that the field violates, or null if it is valid."""
        violations = (
            F.when(predicate, rule)
            for rule, predicate in self.conditions(raw_value).items()
        )
        return F.coalesce(*violations, F.lit(None).cast("string"))


# The columns of each staging table, with their required flags, length limits and allowed values.
USER_FIELDS = (
    FieldSpec("user_id", parse_integer, required=True),
    FieldSpec("name", max_length=100),
    FieldSpec("email", max_length=100),
    FieldSpec("signup_date", parse_date, required=True),
    FieldSpec("branch_id", parse_integer, required=True),
    FieldSpec("gender", required=True, max_length=10),
    FieldSpec("age_group", required=True, max_length=10),
)
SUBSCRIPTION_FIELDS = (
    FieldSpec("user_id", parse_integer),
    FieldSpec("plan", allowed=PLANS),
    FieldSpec("start_date", parse_date, required=True),
    FieldSpec("end_date", parse_date, empty_is_null=True),
    FieldSpec("price", parse_price),
)
WORKOUT_FIELDS = (
    FieldSpec("user_id", parse_integer),
    FieldSpec("workout_date", parse_date, required=True),
    FieldSpec("workout_time", parse_time, required=True),
    FieldSpec("workout_type", max_length=50),
)


def is_clean(fields: Sequence[FieldSpec]) -> Column:
    """Check whether the row has no violations in any of ``fields``."""
    return F.coalesce(*(field.breach_column for field in fields)).isNull()


def rule_violations(fields: Sequence[FieldSpec]) -> Column:
    """Return the row's violations as an array of ``(column_name, rule)`` in column order, omitting valid fields."""
    field_results = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.breach_column).alias("rule"),
        )
        for field in fields
    )
    return F.filter(F.array(*field_results), lambda result: result["rule"].isNotNull())


def validate_typed_rows(df: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Add a violation column for each field of an already typed DataFrame."""
    return df.withColumns({field.breach_column: field.breach() for field in fields})


def validate_user_ids(validated_df: DataFrame, users: DataFrame) -> DataFrame:
    """Flag a ``reference`` violation on validated rows whose non-null ``user_id`` is missing from ``users``."""
    known_users = users.select("user_id", F.lit(True).alias("_known"))
    is_orphan = F.col("user_id").isNotNull() & F.col("_known").isNull()
    return (
        salted_join(validated_df, known_users, ["user_id"], "left", grows=True)
        .withColumn(
            "user_id_breach",
            F.when(is_orphan, "reference").otherwise(F.col("user_id_breach")),
        )
        .drop("_known")
    )
