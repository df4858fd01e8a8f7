"""Command-line interface. Run with ``python -m starmart <command>`` or through ``spark-submit``."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart import queries
from starmart.plans.adhoc import run_warehouse_sql
from starmart.plans.dashboard import chart_overview, refresh_dashboard
from starmart.plans.keys import KeyViolationError
from starmart.plans.load import run_daily_load
from starmart.plans.maintenance import compact_salaries, prune_dimensions
from starmart.plans.reports import run_reports
from starmart.plans.snapshot import export_dimensions, export_snapshot
from starmart.schemas import ETL_LOG
from starmart.session import build_session
from starmart.sources.csv_tree import CsvTree
from starmart.sources.landing import MissingSourceError, extract_delivery, extract_tree
from starmart.sources.warehouse import Warehouse, WarehouseError
from starmart.storage import publish_table, read_table
from starmart.streaming.loads import load_arriving_files
from starmart.streaming.monitor import MONITOR_INTERVAL, live_load_monitor

Results = Mapping[str, DataFrame]


def load(
    spark: SparkSession, landing: str, warehouse: str, *, delivery: bool = False
) -> None:
    """Load the CSV sources under a directory. With --delivery, row_seq is read from the sources."""
    appended_counts = run_daily_load(
        spark, landing, warehouse, extract_delivery if delivery else extract_tree
    )
    for table_name, row_count in appended_counts.items():
        print(f"{table_name}: {row_count} rows appended")


def load_new(spark: SparkSession, landing: str, warehouse: str, state: str) -> None:
    """Incrementally load posting files added since the last run with the same state directory."""
    load_arriving_files(landing, Warehouse(spark, warehouse), state).awaitTermination()


def check_files(spark: SparkSession, landing: str) -> Results:
    """Show the tables, column types and header errors of the CSV files under a directory."""
    tree = CsvTree(spark, landing)
    return {
        "tables": tree.summary(),
        "types": tree.column_types(),
        "headers": tree.header_check(),
    }


def report(spark: SparkSession, warehouse: str) -> Results:
    """Run the five standard reports."""
    return run_reports(spark, warehouse)


def sql(
    spark: SparkSession, warehouse: str, statement: str, *, lenient: bool = False
) -> Results:
    """Run SQL on the warehouse tables. With --lenient, a flag may be compared with TRUE."""
    return {"result": run_warehouse_sql(spark, warehouse, statement, lenient)}


def snapshot(spark: SparkSession, warehouse: str, export: str) -> None:
    """Export the fact table joined to all its dimensions as CSV, and print the output directory."""
    print(export_snapshot(spark, warehouse, export))


def dimensions(spark: SparkSession, warehouse: str, exports: str) -> None:
    """Export each dimension as CSV, and print the output directories."""
    print(*export_dimensions(spark, warehouse, exports), sep="\n")


def dashboard(spark: SparkSession, export: str, charts: str) -> Results:
    """Refresh the dashboard chart data from an exported snapshot."""
    return {"overview": chart_overview(refresh_dashboard(spark, export, charts))}


def monitor(
    spark: SparkSession, warehouse: str, figures: str, *, once: bool = False
) -> Results:
    """Continuously update the load metrics. With --once, process the available log entries and exit."""
    log_stream = Warehouse(spark, warehouse).stream(ETL_LOG)
    live_load_monitor(
        log_stream, figures, None if once else MONITOR_INTERVAL
    ).awaitTermination()
    return {"figures": read_table(spark, figures)}


def prune(spark: SparkSession, warehouse: str) -> Results:
    """Drop dimension rows that are not referenced by any job."""
    return {"dropped": prune_dimensions(Warehouse(spark, warehouse))}


def compact(spark: SparkSession, warehouse: str) -> Results:
    """Deduplicate the salary dimension."""
    return {"salary_keys": compact_salaries(Warehouse(spark, warehouse))}


def query(spark: SparkSession, name: str, dataset: str) -> Results:
    """Run one of the functions in starmart.queries on a dataset directory."""
    available = discover_queries()
    if name not in available:
        sys.exit(
            f"there is no query {name}; choose from {', '.join(sorted(available))}"
        )
    return {name: available[name](spark, dataset)}


COMMANDS = (
    load,
    load_new,
    check_files,
    report,
    sql,
    snapshot,
    dimensions,
    dashboard,
    monitor,
    prune,
    compact,
    query,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``starmart.queries``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS``.

    Positional parameters after ``spark`` become positional arguments; keyword-only parameters become flags.
    """
    parser = argparse.ArgumentParser(
        prog="starmart", description="A warehouse for job postings."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write whole results here as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(f"--{parameter.name}", action="store_true")
            else:
                subparser.add_argument(parameter.name)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command, master, max_rows, output_dir = map(
        arguments.pop, ("command", "master", "rows", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        results = command(build_session(master), **arguments) or {}
    except (
        AnalysisException,
        KeyViolationError,
        MissingSourceError,
        OSError,
        WarehouseError,
    ) as error:
        sys.exit(f"error: {error}")
    for name, result_df in results.items():
        if output_dir:
            result_df = publish_table(result_df, f"{output_dir}/{name}")
        print(name)
        result_df.show(max_rows, truncate=60)
