"""Warehouse-level jobs. Each can be rerun on the same location, and most return a manifest of the tables written."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubledger.config import FEED_SNAPSHOT_DATE, SNAPSHOT_DATE
from clubledger.operators.frames import lookup_by_name, union_by_name
from clubledger.plans.comparison import compare_reports
from clubledger.plans.erasure import erase_and_restate
from clubledger.plans.layers import (
    ALL_DATASETS,
    DERIVED_TABLES,
    REPORT_NAMES,
    Warehouse,
    get_dataset_kind,
    get_layer,
    build_manifest_row,
)
from clubledger.plans.raw import profile_columns, import_csv, profile
from clubledger.plans.restatement import apply_feeds, restate
from clubledger.session import run_in_parallel
from clubledger.sources.inputs import InputReader
from clubledger.sources.paths import SharedPath
from clubledger.sources.releases import publish_standby, standby_folder
from clubledger.sources.schemas import RAW_TABLES
from clubledger.sources.scratch import materialize
from clubledger.sources.store import MissingTableError, TableStore
from clubledger.warehouse import staging
from clubledger.warehouse.datasets import (
    CORE_DATASETS,
    STAGING_TO_INPUT_TABLE,
    REPORT_DATASETS,
    INTERMEDIATE_DATASETS,
)

_CORE_BUILD_TABLES = [table.name for table in (*INTERMEDIATE_DATASETS, *CORE_DATASETS)]


def load_raw_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the three CSV exports unchanged into string-typed tables, and profile each raw column."""
    export_dir = SharedPath(spark, data_dir)
    store = TableStore(spark, output)
    tables = run_in_parallel(
        spark, *(partial(import_csv, export_dir, name, store) for name in RAW_TABLES)
    )
    return union_by_name(map(profile, RAW_TABLES, tables))


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
    database: str | None = None,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build all 22 datasets from the raw tables or their CSV exports, or resume an interrupted build."""
    warehouse = Warehouse.from_exports(spark, data_dir, output, snapshot)
    if strict:
        staging.require_valid_exports(warehouse.inputs.raw)
    warehouse.build(resume=resume)
    published = warehouse.publish(database, ALL_DATASETS)
    manifest = union_by_name(
        build_manifest_row(name, spark.table(view), layer=get_layer(name))
        for name, view in published.items()
    )
    return warehouse.store.write("manifests/warehouse", manifest.orderBy("table_name"))


def reload_warehouse_or_abort(
    spark: SparkSession, data_dir: str, output: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Atomically replace all 22 datasets from a batch of CSV exports, or leave them unchanged if any row is invalid.

    The batch is built in a standby directory. A rejected batch stays there, with its invalid rows quarantined.
    """
    location = SharedPath(spark, output)
    candidate = Warehouse.from_exports(
        spark, data_dir, standby_folder(location).uri, snapshot
    )
    candidate.build([*RAW_TABLES, *STAGING_TO_INPUT_TABLE])
    bad_row_counts = {
        table.name: candidate.store.read(table.quarantine).count()
        for table in staging.TABLES
    }
    status = "refused" if any(bad_row_counts.values()) else "published"
    if status == "published":
        candidate.build(DERIVED_TABLES)
        publish_standby(location)
    try:
        tables = Warehouse.open(spark, output).read_all(ALL_DATASETS)
        manifest = union_by_name(
            build_manifest_row(name, table) for name, table in tables.items()
        )
    except MissingTableError:
        placeholder_rows = [(name, None, None) for name in ALL_DATASETS]
        manifest = spark.createDataFrame(
            placeholder_rows,
            "table_name string, row_count bigint, control_total decimal(38,2)",
        )
    status_columns = [
        F.lit(status).alias("status"),
        lookup_by_name("table_name", bad_row_counts).cast("bigint").alias("bad_rows"),
    ]
    return materialize(
        manifest.select("table_name", *status_columns, "row_count", "control_total")
    )


def build_core_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
    resume: bool = False,
) -> DataFrame:
    """Build the calendar and the nine core tables from typed users, subscriptions and workouts."""
    warehouse = Warehouse.from_staging(spark, data_dir, output, snapshot)
    warehouse.build(_CORE_BUILD_TABLES, resume)
    manifest = union_by_name(
        build_manifest_row(table.name, warehouse.read(table.name))
        for table in CORE_DATASETS
    )
    return warehouse.store.write("manifests/core", manifest.orderBy("table_name"))


def publish_reports(
    spark: SparkSession, data_dir: str, output: str, database: str | None = None
) -> DataFrame:
    """Publish the six reports (two tables and four views) from the existing core layer in ``output``."""
    warehouse = Warehouse.from_staging(spark, data_dir, output)
    warehouse.store.require(*(table.name for table in CORE_DATASETS))
    warehouse.build([report.name for report in REPORT_DATASETS if not report.is_view])
    published = warehouse.publish(database)
    manifest = union_by_name(
        build_manifest_row(name, spark.table(view), kind=get_dataset_kind(name))
        for name, view in published.items()
    )
    return warehouse.store.write("manifests/reporting", manifest.orderBy("table_name"))


def build_reporting_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: date = SNAPSHOT_DATE,
    database: str | None = None,
) -> DataFrame:
    """Build the core layer and then publish the six reports from it."""
    warehouse = Warehouse.from_staging(spark, data_dir, output, snapshot)
    warehouse.build(_CORE_BUILD_TABLES)
    return publish_reports(spark, data_dir, warehouse.store.root.uri, database)


def store_warehouse(
    spark: SparkSession, data_dir: str, output: str, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Initialize a warehouse by copying already typed records and building the core and reporting layers."""
    warehouse = Warehouse.from_staging(spark, data_dir, output, snapshot)
    warehouse.copy_records()
    warehouse.build(DERIVED_TABLES)
    tables = warehouse.read_all(
        [
            *STAGING_TO_INPUT_TABLE,
            *(table.name for table in CORE_DATASETS),
            *REPORT_NAMES,
        ]
    )
    return union_by_name(
        build_manifest_row(name, table, layer=get_layer(name))
        for name, table in tables.items()
    )


def refresh_warehouse_from_feeds(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    snapshot: date = FEED_SNAPSHOT_DATE,
) -> DataFrame:
    """Apply the CRM, billing and door feeds to a stored warehouse, and restate it as of a new snapshot."""
    target = Warehouse.open(spark, warehouse, snapshot, unfinished=True)
    target.copy_records()
    return restate(
        target,
        "feeds",
        list(STAGING_TO_INPUT_TABLE),
        partial(apply_feeds, target, InputReader(spark, data_dir)),
    )


def erase_users(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Remove the users named in erasure requests from every table of a stored warehouse, and restate its metrics."""
    return erase_and_restate(
        TableStore(spark, warehouse),
        InputReader(spark, data_dir).table("erasure_requests"),
    )


def publish_warehouse_catalog(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register all 22 datasets of a stored warehouse in the catalog, and profile every column."""
    published = Warehouse.open(spark, data_dir).publish(database, ALL_DATASETS)
    return union_by_name(
        profile_columns(
            name, spark.table(view), layer=get_layer(name), kind=get_dataset_kind(name)
        )
        for name, view in published.items()
    )


def query_warehouse(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run SQL over the 22 datasets of a stored warehouse, across any of its layers."""
    Warehouse.open(spark, data_dir).publish(datasets=ALL_DATASETS)
    return spark.sql(sql)


def diff_warehouse_reports(
    spark: SparkSession, data_dir: str, earlier: str, output: str | None = None
) -> DataFrame:
    """Compare reports against an earlier warehouse, write the differing rows, and return counts per month or cohort."""
    return compare_reports(
        Warehouse.open(spark, earlier),
        Warehouse.open(spark, data_dir),
        TableStore(spark, output),
    )
