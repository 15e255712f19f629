"""Load a retail sales warehouse from CSV extracts, check it and report on it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.models import queries as model_queries
from tillhouse.plans import queries as plan_queries
from tillhouse.plans.adopt import STANDING_TABLES, adopt_calendar, adopt_tables
from tillhouse.plans.build import STEPS, build_warehouse
from tillhouse.plans.compaction import run_maintenance
from tillhouse.plans.delivery import merge_extracts
from tillhouse.plans.export import write_model
from tillhouse.plans.layout import PARTITION_PERIODS
from tillhouse.plans.refresh import refresh_from_staging
from tillhouse.quality import queries as quality_queries
from tillhouse.quality.counts import compute_load_metrics, count_warehouse_rows
from tillhouse.quality.keys import MODEL_TABLES
from tillhouse.reports import queries as report_queries
from tillhouse.reports.dashboard import refresh_dashboard
from tillhouse.runtime import scratch_scope
from tillhouse.schema import FACT, STAGING
from tillhouse.session import build_session
from tillhouse.sources import queries as source_queries
from tillhouse.sources.database import Database, write_staging
from tillhouse.sources.discovery import DropFolders
from tillhouse.sources.retention import superseded
from tillhouse.sources.tables import read_tables
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import queries as streaming_queries
from tillhouse.streaming.extracts import watch_extracts

log = logging.getLogger("tillhouse")

Query = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        source_queries,
        plan_queries,
        quality_queries,
        report_queries,
        model_queries,
        streaming_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Rebuild the warehouse from the extracts in the drop folders."""
    options = {
        "quarantine": args.quarantine,
        "case_blind": args.case_blind,
        "stop_after": args.stop_after,
    }
    warehouse = build_warehouse(
        spark, _build_source(args), args.warehouse, period=args.period, **options
    )
    return None if args.stop_after else compute_load_metrics(warehouse)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the extracts in the drop folders into the existing warehouse."""
    return merge_extracts(
        spark, _build_source(args), args.warehouse, quarantine=args.quarantine
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append extracts to staging as they arrive, processing each file once."""
    watch_extracts(
        spark, _build_source(args), args.warehouse, args.every
    ).awaitTermination()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the model from the warehouse's own staging table, for example after watch."""
    return refresh_from_staging(
        Warehouse(spark, args.warehouse), allow_loss=args.allow_loss
    )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bootstrap a warehouse from the fact and dimension tables of a legacy system."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = dict(
        zip(
            STANDING_TABLES,
            read_tables(spark, args.tables, *STANDING_TABLES),
            strict=True,
        )
    )
    adopt_tables(warehouse, tables)
    adopt_calendar(warehouse, tables[FACT])
    warehouse.publish()
    return count_warehouse_rows(warehouse, warehouse.table_names, "row_count")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named report, check or model. The warehouse is not changed."""
    return discover_queries()[args.query](spark, args.warehouse)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over the warehouse's tables."""
    Warehouse(spark, args.warehouse).register_views()
    return spark.sql(args.statement)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the tables behind the dashboard."""
    return refresh_dashboard(spark, args.warehouse, args.target)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy staging and the model into the database at spark.tillhouse.jdbc.url."""
    warehouse = Warehouse(spark, args.warehouse)
    database = Database.from_settings(spark)
    if STAGING in warehouse or FACT not in warehouse:
        write_staging(warehouse.read(STAGING), database)
    if FACT in warehouse:
        write_model({name: warehouse.read(name) for name in MODEL_TABLES}, database)


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the tables in Spark's catalog as stg.SalesRaw, dw.FactSales, etc. Later loads update the entries."""
    Warehouse(spark, args.warehouse).publish_in_catalog()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files left by repeated appends, and list the superseded copies eligible for deletion."""
    retention = timedelta(hours=args.keep_hours)
    for path in run_maintenance(
        spark, args.warehouse, file_bytes=args.file_mb << 20, keep_for=retention
    ):
        print(path)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders and files that no table uses any more, for a retention job to remove."""
    root = Warehouse(spark, args.warehouse).root
    for path in superseded(spark, root, timedelta(hours=args.keep_hours)):
        print(f"{root}/{path}")


def _build_source(args: argparse.Namespace) -> DropFolders:
    return DropFolders(args.source, args.recursive)


def _build_parser() -> argparse.ArgumentParser:
    common, source, validation, retention, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument("--warehouse", required=True, help="the warehouse folder")
    common.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, or local",
    )
    common.add_argument("--log-file", help="also write the log to this file")
    source.add_argument(
        "--source", required=True, nargs="+", metavar="FOLDER", help="the drop folders"
    )
    source.add_argument(
        "--recursive",
        action="store_true",
        help="treat every subfolder as a drop folder too",
    )
    validation.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad files and records aside; don't fail",
    )
    retention.add_argument(
        "--keep-hours",
        type=float,
        default=24,
        help="how long readers may need a replaced copy",
    )
    output.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its start",
    )
    output.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "csv", "json"],
        help="format of --output",
    )
    output.add_argument("--rows", type=int, default=40, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            parents=[common, *groups],
        )
        subparser.set_defaults(command=command)
        return subparser

    load = add_command("load", _load, source, validation, output)
    load.add_argument(
        "--case-blind",
        action="store_true",
        help="merge ids that differ in case or trailing spaces",
    )
    load.add_argument(
        "--period",
        choices=list(PARTITION_PERIODS),
        help="the fact's folder column; at first sale_year",
    )
    load.add_argument(
        "--stop-after",
        choices=STEPS,
        help="stop without publishing; the next load goes on from there",
    )
    add_command("merge", _merge, source, validation, output)
    add_command("watch", _watch, source).add_argument(
        "--every", help='for example "5 minutes"; by default catch up and stop'
    )
    refresh = add_command("refresh", _refresh, output)
    refresh.add_argument(
        "--allow-loss",
        action="store_true",
        help="drop the fact's sales that staging lacks",
    )
    add_command("adopt", _adopt, output).add_argument(
        "--tables", required=True, help="folder of <table>.parquet files"
    )
    add_command("run", _run, output).add_argument(
        "query", choices=sorted(discover_queries()), metavar="QUERY", help="%(choices)s"
    )
    add_command("sql", _sql, output).add_argument("statement")
    add_command("dashboard", _dashboard, output).add_argument(
        "--target", required=True, help="folder for the report tables"
    )
    add_command("export", _export)
    add_command("catalog", _catalog)
    add_command("compact", _compact, retention).add_argument(
        "--file-mb", type=int, default=128, help="the file size to aim at"
    )
    add_command("superseded", _superseded, retention)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 1 on a data or configuration error."""
    args = _build_parser().parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(args.log_file)] if args.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    log.setLevel(logging.INFO)

    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            result = args.command(spark, args)
            if result is not None and args.output:
                result.write.format(args.format).options(header=True, escape='"').save(
                    args.output
                )
            elif result is not None:
                result.show(args.rows, truncate=False)
    except TillhouseError as error:
        log.error("%s", error)
        return 1
    return 0
