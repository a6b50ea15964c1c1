"""Load point-of-sale CSV exports into a warehouse and report on them."""

import argparse
import itertools
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, unix_micros

from tillhouse.catalog import CHECKS, REPORTS
from tillhouse.operators.screening import CleaningOptions
from tillhouse.plans import load
from tillhouse.plans.compaction import compact_by_month, compact_table
from tillhouse.plans.corrections import upsert_corrections
from tillhouse.plans.database_load import load_into_database
from tillhouse.plans.polling import POLL_SECONDS, poll_folder
from tillhouse.plans.promotion import promote
from tillhouse.plans.publishing import (
    load_and_publish,
    publish_panels,
    publish_table,
    refresh_dashboard,
)
from tillhouse.plans.recall import recall_files
from tillhouse.plans.rescue import reprocess_rejected_files
from tillhouse.plans.star_schema import StarSchema
from tillhouse.reports.dashboard import dashboard_panels, explorer_page
from tillhouse.schema import KEY_COLUMN, UNKNOWN
from tillhouse.session import build_session
from tillhouse.sources.csv_export import export_csv
from tillhouse.sources.database import (
    DEFAULT_CONNECTIONS,
    DEFAULT_TABLE,
    DatabaseSettings,
    DatabaseTable,
    MissingSettings,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.dashboard import start_dashboard_stream
from tillhouse.streaming.loading import watch_folder

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the folder's CSV files once."""
    _print_json(
        **asdict(
            load.run_load(
                spark, args.folder, args.warehouse, _get_cleaning_options(args)
            )
        )
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the folder's CSV files once, then publish the dashboard panels."""
    _show_summary(
        load_and_publish(
            spark, args.folder, args.warehouse, _get_cleaning_options(args)
        )
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and load the folder's files into staging only, for inspection before promotion."""
    _print_json(
        **asdict(
            load.stage_files(
                spark, args.folder, args.warehouse, _get_cleaning_options(args)
            )
        )
    )


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the staged rows into the core table."""
    _print_json(rows_inserted=promote(Warehouse(spark, args.warehouse)).row_count)


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the folder and load new or modified files."""
    load_reports = poll_folder(
        spark, args.folder, args.warehouse, _get_cleaning_options(args), args.every
    )
    for report in itertools.islice(load_reports, args.times):
        _print_json(**(asdict(report) if report else {"failed": True}))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new files into the core table as they arrive."""
    trigger_seconds = None if args.once else args.every
    query = watch_folder(
        spark,
        args.folder,
        args.warehouse,
        args.checkpoint,
        _get_cleaning_options(args),
        trigger_seconds,
    )
    query.awaitTermination()


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a data quality check on the folder's files without loading them."""
    check, reader = CHECKS[args.check]
    _output_report(check(reader(spark, args.folder)), args)


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the folder's line items into the core table by key."""
    corrections_df = load.read_folder(spark, args.folder, _get_cleaning_options(args))
    merged_df = upsert_corrections(
        Warehouse(spark, args.warehouse).core, corrections_df
    )
    _print_json(**dict(merged_df.groupBy("outcome").count().collect()))


def _recover_rejected(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess files that were rejected only because of their date format."""
    _print_json(
        **asdict(
            reprocess_rejected_files(spark, args.folder, args.warehouse, args.fill)
        )
    )


def _roll_back_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the rows loaded into the core table from the given files."""
    file_names_df = spark.createDataFrame(args.names, "string")
    for row in recall_files(
        spark, args.folder, args.warehouse, file_names_df, _get_cleaning_options(args)
    ).collect():
        _print_json(**row.asDict())


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard panels from the core table."""
    _show_summary(refresh_dashboard(spark, args.warehouse))


def _refresh_continuously(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously refresh the dashboard panels as the core table changes."""
    trigger_seconds = None if args.once else args.every
    warehouse = Warehouse(spark, args.warehouse)
    start_dashboard_stream(
        warehouse, args.checkpoint, trigger_seconds
    ).awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a report or write it to a table."""
    report, table_names = REPORTS[args.report]
    warehouse = Warehouse(spark, args.warehouse)
    _output_report(
        report(*(getattr(warehouse, name).read() for name in table_names)), args
    )


def _show_page(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show one page of line items, newest first, and the cursor for the next page."""
    cursor = None
    if args.after:
        micros, _, key = args.after.partition(":")
        cursor = _EPOCH + timedelta(microseconds=int(micros)) if micros else None, key
    page_df = explorer_page(
        Warehouse(spark, args.warehouse).core.read(), args.rows, cursor
    )
    page_df.show(args.rows, truncate=40)
    micros = coalesce(unix_micros("invoicedate").cast("string"), lit(""))
    row_cursors = page_df.select(concat(micros, lit(":"), KEY_COLUMN)).collect()
    _print_json(after=row_cursors[-1][0] if len(row_cursors) == args.rows else None)


def _publish_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the warehouse tables and dashboard panels in the SQL catalog."""
    _print_json(
        tables=Warehouse(spark, args.warehouse).publish_sql_tables(args.database)
    )


def _build_star_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or extend the fact and dimension tables in the warehouse's `star` folder."""
    core_df = Warehouse(spark, args.warehouse).core.read()
    _print_json(facts_added=StarSchema(spark, f"{args.warehouse}/star").extend(core_df))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the audit table and merge the core table's small files into monthly partitions."""
    warehouse = Warehouse(spark, args.warehouse)
    compact_table(warehouse.audit)
    _print_json(rows_rewritten=compact_by_month(warehouse.core))


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the warehouse no longer uses."""
    for table in Warehouse(spark, args.warehouse).tables:
        for path in table.retired_paths():
            print(path)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the core table as CSV files into a new folder."""
    export_csv(Warehouse(spark, args.warehouse).core.read(), args.folder)


def _load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the folder's CSV files into the database configured by environment variables."""
    table = _database(spark, args)
    inserted_df = load_into_database(
        table, load.read_folder(spark, args.folder, _get_cleaning_options(args))
    )
    _print_json(rows_inserted=inserted_df.count())


def _refresh_from_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard panels from the database configured by environment variables."""
    panels_df = dashboard_panels(materialize(_database(spark, args).read()))
    _show_summary(
        publish_panels(Warehouse(spark, args.warehouse).create_tables(), panels_df)
    )


def _get_cleaning_options(args: argparse.Namespace) -> CleaningOptions:
    return CleaningOptions(args.fill, args.infer_dates)


def _database(spark: SparkSession, args: argparse.Namespace) -> DatabaseTable:
    return DatabaseTable(
        spark, DatabaseSettings.from_environment(), args.table, args.connections
    )


def _print_json(**fields: object) -> None:
    print(json.dumps(fields), flush=True)


def _show_summary(panels_df: DataFrame) -> None:
    panels_df.filter("panel != 'daily'").orderBy("panel", "position").show(
        40, truncate=40
    )


def _output_report(report_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        _print_json(rows=publish_table(report_df, args.output).count())
    else:
        report_df.show(args.rows, truncate=40)


_ARGUMENTS = {
    "folder": {"help": "folder of CSV files"},
    "warehouse": {"help": "folder of the warehouse's tables"},
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "report": {
        "choices": list(REPORTS),
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "check": {
        "choices": list(CHECKS),
        "metavar": "check",
        "help": "one of %(choices)s",
    },
    "names": {"nargs": "+", "help": "names of files in the folder"},
    "--after": {"help": "the cursor that the previous page printed"},
    "--database": {"default": "tillhouse", "help": "SQL database (%(default)s)"},
    "--fill": {"default": UNKNOWN, "help": "what missing text becomes (%(default)s)"},
    "--infer-dates": {"action": "store_true", "help": "guess each file's date format"},
    "--every": {
        "type": float,
        "default": POLL_SECONDS,
        "help": "seconds to wait (%(default)s)",
    },
    "--times": {"type": int, "help": "stop after this many polls"},
    "--once": {"action": "store_true", "help": "work off what has arrived, then stop"},
    "--output": {"help": "store the whole result as a table in this folder"},
    "--rows": {"type": int, "default": 20, "help": "rows to show (%(default)s)"},
    "--table": {"default": DEFAULT_TABLE, "help": "database table (%(default)s)"},
    "--connections": {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "most open at once",
    },
}

_COMMANDS = {
    "load": (_load, "folder warehouse --fill --infer-dates"),
    "run": (_run, "folder warehouse --fill --infer-dates"),
    "stage": (_stage, "folder warehouse --fill --infer-dates"),
    "promote": (_promote, "warehouse"),
    "poll": (_poll, "folder warehouse --fill --infer-dates --every --times"),
    "watch": (
        _watch,
        "folder warehouse checkpoint --fill --infer-dates --every --once",
    ),
    "check": (_check, "check folder --output --rows"),
    "correct": (_upsert, "folder warehouse --fill --infer-dates"),
    "rescue": (_recover_rejected, "folder warehouse --fill"),
    "recall": (_roll_back_files, "folder warehouse names --fill --infer-dates"),
    "refresh": (_refresh, "warehouse"),
    "keep-fresh": (_refresh_continuously, "warehouse checkpoint --every --once"),
    "report": (_report, "report warehouse --output --rows"),
    "page": (_show_page, "warehouse --after --rows"),
    "publish-sql": (_publish_sql, "warehouse --database"),
    "star": (_build_star_schema, "warehouse"),
    "compact": (_compact, "warehouse"),
    "retired": (_list_unused_folders, "warehouse"),
    "export": (_export, "warehouse folder"),
    "db-load": (_load_database, "folder --fill --infer-dates --table --connections"),
    "db-refresh": (_refresh_from_database, "warehouse --table --connections"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (MissingSettings, FileNotFoundError) as error:
        parser.exit(1, f"tillhouse: {error}\n")
