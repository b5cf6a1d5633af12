"""Micro-batch I/O scales with the affected rows, regardless of how much data is already stored."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clubledger.streaming import jobs
from tests.support import add_parquet_file, connect_duckdb, write_tables

MEMBER_ID_SQL = "(SELECT min(user_id) FROM subscription_changes WHERE op = 'insert' AND user_id % 7 = 1)"
NEW_ROWS = {
    "checkin_feed": f"SELECT -1, {MEMBER_ID_SQL}, TIMESTAMP '2025-04-20 10:00:00', TIMESTAMP '2025-04-20 10:00:01', 'Yoga'",
    "gym_workouts": f"SELECT -1, {MEMBER_ID_SQL}, DATE '2025-02-20', '10:00:00', 'Yoga'",
    "subscription_changes": (
        f"SELECT -1, TIMESTAMP '2025-04-30 10:00:00', 'insert', -1, {MEMBER_ID_SQL}, 'Pro', DATE '2025-05-01', NULL, '5'"
    ),
}
STREAM_INPUTS = {
    "stream_memberships": "subscription_changes",
    "stream_mau_monthly": "gym_workouts",
    "stream_renewal_activation": "checkin_feed",
    "stream_visit_sessions": "checkin_feed",
    "stream_hourly_checkins": "checkin_feed",
}


@contextmanager
def counting_rows(spark: SparkSession, log_dir: Path) -> Iterator[list[int]]:
    """Yield [records read, records written] for file I/O in the block, populated from the Spark event log on exit."""
    log_dir.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    io_counts = [0, 0]
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield io_counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_text(encoding="utf-8").splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            io_counts[0] += metrics["Input Metrics"]["Records Read"]
            io_counts[1] += metrics["Output Metrics"]["Records Written"]


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_single_row_batch_has_bounded_io(spark, medium_dir, tmp_path, name):
    job = getattr(jobs, name)
    table = STREAM_INPUTS[name]
    conn = connect_duckdb(medium_dir)
    sources = ["gym_users", "gym_subscriptions", "subscription_changes", table]
    data_dir = write_tables(
        tmp_path / "data",
        **{source: conn.execute(f"FROM {source}").fetchall() for source in sources},
    )
    with counting_rows(spark, tmp_path / "first") as initial_io:
        job(spark, data_dir, str(tmp_path / "stored"))
    add_parquet_file(data_dir, table, conn.execute(NEW_ROWS[table]).fetchall())
    with counting_rows(spark, tmp_path / "second") as incremental_io:
        job(spark, data_dir, str(tmp_path / "stored"))
    assert 0 < incremental_io[0] < initial_io[0] / 20 and incremental_io[1] < 50, (
        initial_io,
        incremental_io,
    )
