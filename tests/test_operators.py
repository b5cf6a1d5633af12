"""Test operators against brute-force results and under data skew."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from clubledger.operators.components import connected_components
from clubledger.operators.intervals import merge_day_spans, monthly_roll_forward
from clubledger.operators.joins import salted_join
from clubledger.operators.keys import with_dense_keys
from clubledger.operators.timelines import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from clubledger.sources.scratch import materialize
from tests.support import to_sorted_lines, assert_same_rows

NUM_ROWS = 300_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share one key, with broadcast joins and AQE disabled."""
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        "id", "if(id % 3 = 0, 0L, id) AS key"
    )
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def get_partition_sizes(df, column):
    return [
        size
        for _, size in df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    ]


def test_salted_join_distributes_duplicate_hot_key_rows_without_data_loss(
    spark, skewed
):
    lookup_df = spark.range(NUM_ROWS).selectExpr("id AS key", "nullif(id, -1) AS found")
    partition_sizes = get_partition_sizes(
        salted_join(skewed.drop("id"), lookup_df, ["key"], "left"), "found"
    )
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS / 10


def test_salted_join_preserves_rows_when_shuffle_output_is_recomputed(spark, skewed):
    joined_rdd = (
        salted_join(skewed, spark.range(NUM_ROWS).toDF("key"), ["key"]).select("id").rdd
    )
    sc, collected_ids = spark.sparkContext, []
    for partition_ids in (range(16), range(16, 32)):
        collected_ids += sc.runJob(
            joined_rdd, lambda rows: [row.id for row in rows], list(partition_ids)
        )
        # Simulate a node failure by unregistering its shuffle output, so the remaining tasks read recomputed output.
        spark_env = sc._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnHost(
            spark_env.blockManager().blockManagerId().host()
        )
    assert sorted(collected_ids) == list(range(NUM_ROWS))


def test_running_totals_distribute_hot_key_across_partitions(skewed):
    block = F.floor(F.col("id") / 1000)
    is_hot_key = F.col("key") == 0
    totals_df = with_running_aggregates(
        skewed, "key", ["id"], block, is_hot_key, earlier=sum_before(F.lit(1))
    )
    assert (
        max(get_partition_sizes(totals_df, F.when(F.col("earlier") >= 0, 1)))
        < NUM_ROWS / 10
    )
    assert totals_df.filter(
        is_hot_key & (F.col("earlier") * 3 != F.col("id"))
    ).isEmpty()


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(
    spark, scalable_plans
):
    df = spark.range(3)
    for unscalable_df in (
        df.join(df.toDF("other")),
        df.selectExpr("rank() OVER (ORDER BY id)"),
    ):
        with pytest.raises(AssertionError):
            unscalable_df.collect()


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        salted_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("heavy", ["false", "key = 0", "true"])
def test_running_aggregates_match_brute_force(spark, heavy):
    rng = Random(0)
    rows = [
        (rng.randrange(3), time, rng.choice([None, rng.randrange(99)]))
        for time in rng.sample(range(999), 150)
    ]
    value_col = F.col("value")
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "key int, time int, value int"),
        "key",
        ["time"],
        F.floor(F.col("time") / 50),
        F.expr(heavy),
        total=sum_before(value_col),
        highest=max_before(value_col),
        lowest=min_after(value_col),
    )

    def get_non_null_values(key, time_range):
        return [
            row[2]
            for row in rows
            if row[0] == key and row[1] in time_range and row[2] is not None
        ]

    expected = []
    for key, time, value in rows:
        preceding = get_non_null_values(key, range(time))
        following = get_non_null_values(key, range(time + 1, 999))
        expected.append(
            (
                key,
                time,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert_same_rows(result_df.collect(), expected)


def spans(spark, *date_ranges):
    df = spark.createDataFrame(date_ranges, "start_date string, end_date string")
    return df.selectExpr(
        "'k' AS key", "date(start_date) AS start_date", "date(end_date) AS end_date"
    )


def test_roll_forward_skips_uncovered_months_and_stops_at_cutoff_date(spark):
    spans_df = spans(
        spark,
        ("2024-01-31", "2024-03-01"),
        ("2024-01-05", "2024-01-06"),
        ("2024-05-01", None),
        ("2024-04-01", "2024-02-01"),
        ("2024-09-01", None),
    )
    assert to_sorted_lines(
        monthly_roll_forward(
            spans_df, ["key"], "start_date", "end_date", date(2024, 6, 15)
        )
    ) == [
        "2024-01-01 k 0 2 1 1",
        "2024-02-01 k 1 0 0 1",
        "2024-03-01 k 1 0 1 0",
        "2024-05-01 k 0 1 0 1",
        "2024-06-01 k 1 0 0 1",
    ]


def test_merges_overlapping_and_adjacent_spans_but_not_across_gaps(spark):
    spans_df = spans(
        spark,
        ("2024-01-01", "2024-01-20"),
        ("2024-01-03", "2024-01-04"),
        ("2024-01-21", "2024-01-22"),
        ("2024-01-24", "2024-01-24"),
    )
    merged_df = merge_day_spans(spans_df, ["key"], spans=F.lit(1))
    assert to_sorted_lines(merged_df) == [
        "k 1 2024-01-01 2024-01-22 3",
        "k 2 2024-01-24 2024-01-24 1",
    ]


def test_dense_keys_follow_stored_order_across_files(spark):
    stored_df = materialize(spark.range(1000, numPartitions=7).filter("id % 5 > 0"))
    keyed_rows = with_dense_keys(stored_df, "key", after=40).orderBy("id").collect()
    assert [row.key for row in keyed_rows] == list(range(41, 841))


def test_dense_keys_reject_partially_filtered_files(spark):
    with pytest.raises(ValueError, match="whole files"):
        with_dense_keys(materialize(spark.range(100)).filter("id % 2 = 1"), "key")


def test_connected_components_of_chain_star_and_pair_graphs(spark, as_if_large):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-1, -2), (-2, -1), (5000, 5000)], "one bigint, other bigint"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert to_sorted_lines(components_df.drop("component")) == [
        "-2 -1 2",
        "0 300 301",
        "1000 1099 100",
    ]
