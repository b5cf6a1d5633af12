"""Duplicate row detection and entity resolution for user accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubledger.functions.text import normalise
from clubledger.operators.components import connected_components
from clubledger.operators.joins import heavy_share, salted_join
from clubledger.sources.scratch import materialize


def find_duplicate_rows(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Find rows that match a row with a lower ``key`` on all other columns, and report the key to keep.

    Non-skewed groups need only one shuffle. Groups too large for a single task are aggregated and joined back.
    """
    non_key_columns = [column for column in df.columns if column != key]
    aggregates = (F.min(key).alias("kept_id"), F.count("*").alias("copies"))
    hot_key_share = heavy_share(df, *non_key_columns)
    duplicate_window = Window.partitionBy(*non_key_columns)
    non_skewed_rows = df.filter(hot_key_share == 0).withColumns(
        {
            "kept_id": F.min(key).over(duplicate_window),
            "copies": F.count("*").over(duplicate_window),
        }
    )
    skewed_rows = df.filter(hot_key_share > 0)
    return (
        non_skewed_rows.unionByName(
            salted_join(
                skewed_rows,
                skewed_rows.groupBy(*non_key_columns).agg(*aggregates),
                non_key_columns,
                share=hot_key_share,
            )
        )
        .filter(F.col(key) != F.col("kept_id"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("row_id"),
            "kept_id",
            "copies",
        )
    )


def find_linked_accounts(users: DataFrame) -> DataFrame:
    """Resolve accounts to persons by transitively matching on email, or on name within a branch.

    Each account is linked only to the lowest user id with the same match key. The edge count therefore stays linear
    rather than quadratic, even if a third of the accounts share a placeholder email.
    """
    email_key = F.struct(
        F.lit(None).cast("bigint").alias("branch_id"),
        normalise("email").alias("detail"),
    )
    name_key = F.struct("branch_id", normalise("name").alias("detail"))
    match_keys = users.select("user_id", F.inline(F.array(email_key, name_key))).filter(
        F.col("detail").isNotNull()
    )
    shared_keys = (
        match_keys.groupBy("branch_id", "detail")
        .agg(F.min("user_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = salted_join(match_keys, shared_keys, ["branch_id", "detail"]).select(
        "user_id", "first_holder"
    )

    accounts = users.select("user_id", "signup_date")
    linked_accounts = materialize(
        connected_components(edges)
        .withColumnRenamed("node", "user_id")
        .join(accounts, "user_id")
    )
    persons = linked_accounts.groupBy("component").agg(
        F.min("user_id").alias("person_id"),
        F.count("*").alias("accounts"),
        F.min("signup_date").alias("first_signup"),
    )
    return accounts.join(
        salted_join(linked_accounts.drop("signup_date"), persons, ["component"]),
        "user_id",
        "left",
    ).select(
        "user_id",
        F.coalesce("person_id", "user_id").alias("person_id"),
        F.coalesce("accounts", F.lit(1)).alias("accounts"),
        F.coalesce("first_signup", "signup_date").alias("first_signup"),
    )
