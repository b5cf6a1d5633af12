"""Helpers for testing scalability with small datasets."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from clubledger.operators import joins, partitions

_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*SinglePartition"
)


@contextmanager
def inspecting_plans(spark: SparkSession) -> Iterator[None]:
    """Fail collects and Parquet writes that use a Cartesian or nested loop join, unpartitioned window or row-wise Python UDF."""

    def with_plan_check(action, get_df):
        def wrapper(target, *args, **kwargs):
            plan = get_df(target)._jdf.queryExecution().executedPlan().toString()
            assert not _UNSCALABLE_PLAN_PATTERN.search(plan), plan
            return action(target, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "collect", with_plan_check(df_class.collect, lambda df: df)
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        yield


@contextmanager
def recording_events(spark: SparkSession, log_dir: Path) -> Iterator[list[dict]]:
    """Record a Spark event log in a new directory. The yielded list is populated only after the block exits."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as log_file:
        events.extend(map(json.loads, log_file))


def find_broadcast_joins(events: list[dict]) -> list[str]:
    """Return the broadcast hash joins in the final plans of the recorded queries."""

    def flatten_plan(plan: dict) -> list[str]:
        return [
            plan["simpleString"],
            *(node for child in plan["children"] for node in flatten_plan(child)),
        ]

    final_plans = {
        event["executionId"]: event["sparkPlanInfo"]
        for event in events
        if "sparkPlanInfo" in event
    }
    return [
        node
        for plan in final_plans.values()
        for node in flatten_plan(plan)
        if node.startswith("BroadcastHashJoin")
    ]


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: disable broadcast joins and lower the skewed-key threshold to 20 rows."""
    with inspecting_plans(spark), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HEAVY_ROWS", 20)
        patch.setattr(joins, "PROBE_FRACTION", 1.0)
        patch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        patch.setattr(partitions, "ROWS_PER_TASK", 500)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
