"""Command-line interface with one subcommand per job. Run ``python -m orderlens --help`` to list them."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from orderlens.catalog import all_queries
from orderlens.functions.draws import DEFAULT_SEED
from orderlens.model import TABLES, Tables
from orderlens.plans import (
    adhoc,
    exchange,
    layout,
    load,
    marts,
    merge,
    refresh,
    reporting,
    rotation,
)
from orderlens.quality.constraints import ConstraintError, violations_per_table
from orderlens.session import build_session
from orderlens.sources.parquet import read_feeds, read_shop
from orderlens.sources.releases import (
    current_release,
    publish_table,
    list_superseded_folders,
)
from orderlens.streaming.jobs import STREAM_JOBS
from orderlens.streaming.runner import FeedStream
from orderlens.synthesis import datasets

Handler = Callable[[SparkSession, Namespace], DataFrame | None]

FOLDER_OPTION_HELP = {
    "data": "folder of the stored tables",
    "feeds": "folder of the feeds",
    "csv": "folder that export-csv wrote",
    "output": "folder that holds the job's tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    result = options.run(spark, options)
    if result is not None:
        result.show(options.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderlens", description="Order analytics for a web shop, as Spark jobs."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that spark-submit names, or a local one",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Handler, *folders: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(folder, help=FOLDER_OPTION_HELP[folder])
        return subparser

    add_command("list", _list)
    query = add_command("query", _query, "data")
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the queries that 'list' prints",
    )
    sql = add_command("sql", _sql, "data")
    sql.add_argument(
        "text", help="a statement over customers, products, orders and order_items"
    )
    for subparser in (query, sql):
        subparser.add_argument(
            "--output", help="also publish the whole result in this folder"
        )

    add_command("reports", _reports, "data", "output").add_argument(
        "names", nargs="*", help="default: all ten"
    )
    add_command("dashboard", _dashboard, "data", "output")
    add_command("monthly", _monthly, "data", "output").add_argument(
        "--feeds", help="restate the table from these feeds"
    )
    add_command("mart", _mart, "data", "output")
    add_command("cluster", _cluster, "data", "output")

    add_command("load", _load, "feeds", "output")
    add_command("merge", _merge, "data", "feeds", "output")
    rotate = add_command("rotate", _rotate, "data", "feeds", "output")
    rotate.add_argument(
        "--keep", type=int, default=1, help="how many of this run's versions to keep"
    )
    add_command("replace", _replace, "data", "output")
    add_command("export-csv", _export_csv, "data", "output")
    add_command("import-csv", _import_csv, "csv", "output")

    sample = add_command("sample", _sample, "output")
    sample.add_argument("--customers", type=int, default=400)
    sample.add_argument(
        "--data", help="take the places and the catalog from these stored tables"
    )
    extract = add_command("extract", _extract, "data", "output")
    extract.add_argument("--share", type=Decimal, default=Decimal("0.1"))
    for subparser in (sample, extract):
        subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)

    stream = add_command("stream", _stream, "feeds", "output")
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--data", help="folder of the stored tables; by default that of the feeds"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch this often, such as '5 minutes'"
    )

    add_command("tables", _tables, "output")
    return parser


def _read_verified_tables(spark: SparkSession, options: Namespace) -> Tables:
    return read_shop(spark, options.data, verify=TABLES)


def _list(spark: SparkSession, options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {query.__doc__}")


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in query."""
    result = all_queries()[options.name](spark, options.data)
    return (
        publish_table(result, options.output, options.name)
        if options.output
        else result
    )


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL over the four tables."""
    result = adhoc.run_sql(spark, options.data, options.text)
    return publish_table(result, options.output, "result") if options.output else result


def _reports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the standard reports."""
    return reporting.write_reports(spark, options.data, options.output, options.names)


def _dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the dashboard's tables and chart series."""
    return reporting.refresh_dashboard(spark, options.data, options.output)


def _monthly(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the monthly revenue table, or refresh it from the feeds."""
    if options.feeds:
        return refresh.refresh_monthly_revenue(
            _read_verified_tables(spark, options),
            read_feeds(spark, options.feeds),
            options.output,
        )
    return refresh.build_monthly_revenue(
        _read_verified_tables(spark, options), options.output
    )


def _mart(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the denormalized order line mart."""
    return marts.write_order_line_mart(
        _read_verified_tables(spark, options), options.output
    )


def _cluster(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish orders and order lines clustered for fast lookups."""
    return layout.write_clustered_tables(
        _read_verified_tables(spark, options), options.output
    ).monthly_summary()


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the four tables from the feeds, quarantining invalid rows."""
    return load.load_dataset(spark, options.feeds, options.output)


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge changes from the feeds into the stored tables."""
    return merge.merge_feeds(spark, options.data, options.feeds, options.output)


def _rotate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish a dataset version for each month of the feeds, expiring older versions."""
    feeds = read_feeds(spark, options.feeds, verify=TABLES)
    return rotation.rotate_dataset_versions(
        _read_verified_tables(spark, options), feeds, options.output, options.keep
    )


def _replace(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the four tables in the output, failing if the new ones violate a constraint."""
    return _require_accepted(
        load.replace_tables(_read_verified_tables(spark, options), options.output)
    )


def _export_csv(spark: SparkSession, options: Namespace) -> None:
    """Publish the four tables as CSV files."""
    exchange.export_csv(_read_verified_tables(spark, options), options.output)


def _import_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the four tables in the output with exported CSV files."""
    return _require_accepted(
        load.replace_tables(exchange.reload_csv(spark, options.csv), options.output)
    )


def _require_accepted(load_report: DataFrame) -> DataFrame:
    violations = violations_per_table(load_report)
    if any(violations.values()):
        raise ConstraintError(violations)
    return load_report


def _sample(spark: SparkSession, options: Namespace) -> DataFrame:
    """Generate a valid synthetic dataset of any size."""
    template = _read_verified_tables(spark, options) if options.data else None
    return datasets.build_sample_dataset(
        spark, options.customers, options.output, options.seed, template
    )


def _extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish a sample of customers, stratified by state, with all their orders."""
    return datasets.extract_customer_sample(
        _read_verified_tables(spark, options),
        options.output,
        options.share,
        options.seed,
    )


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a streaming job that updates a table from the feeds."""
    return STREAM_JOBS[options.name].run(
        FeedStream(spark, options.feeds, options.output, options.data, options.every)
    )


def _tables(spark: SparkSession, options: Namespace) -> None:
    """Print the paths of the current tables and superseded folders in an output folder."""
    release = current_release(spark, options.output)
    for name in sorted(release.tables):
        print(name, release.path(name), sep="\t")
    for path in list_superseded_folders(spark, options.output):
        print("(superseded)", path, sep="\t")
