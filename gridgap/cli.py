"""Run the energy and retail jobs against a warehouse directory."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from gridgap.climate.cleaning import find_coverage_gaps
from gridgap.dashboard.datasets import (
    filter_forecasts_by_target,
    filter_forecasts_by_country,
)
from gridgap.feeds.decode import FEEDS
from gridgap.feeds.fetch import (
    PAYLOADS_TABLE,
    make_replay_sender,
    make_network_sender,
    fetch_and_store_payloads,
)
from gridgap.feeds.manifest import (
    Endpoints,
    gap_requests,
    pending_requests,
    request_manifest,
)
from gridgap.forecasting.forecast import FORECAST_TABLE
from gridgap.operators.checks import DataQualityError
from gridgap.plans.dashboard_refresh import publish_dashboard
from gridgap.plans.energy_run import STEPS, EnergyRun
from gridgap.plans.feed_run import ROW_COUNT_COLUMNS, fetch_and_load
from gridgap.plans.retail_models import (
    build_retail_models,
    check_retail_models,
    run_retail,
)
from gridgap.plans.weather_store import maintain
from gridgap.scoring.targets import TARGETS_TABLE, TIERS
from gridgap.session import build_session
from gridgap.sources.csv_files import csv_path, load_csv_tables
from gridgap.sources.files import Location
from gridgap.sources.schemas import SCHEMAS
from gridgap.sources.tables import attach_tables, table_path
from gridgap.sources.warehouse import MissingTableError, Warehouse
from gridgap.streaming.folder import STREAMS, start_stream
from gridgap.streaming.sinks import TableSink

_QUERY_PACKAGES = (
    "plans",
    "feeds",
    "scoring",
    "forecasting",
    "dashboard",
    "climate",
    "retail",
    "streaming",
)

# CLI options forwarded to query functions that accept a parameter of the same name.
_PARAMETERS = {
    "codes": {
        "nargs": "*",
        "metavar": "CODE",
        "help": "of the countries to serve; all if none is given",
    },
    "names": {"nargs": "*", "metavar": "NAME", "help": "of the targets to serve"},
    "tiers": {
        "nargs": "*",
        "choices": TIERS,
        "help": "whose targets are served as well",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "the moment to look back from",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "from which loaded rows count as new",
    },
}

_logger = logging.getLogger("gridgap")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 if a table is missing or fails its checks."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _logger.setLevel(logging.INFO)
    try:
        args.run(
            build_session(
                settings=args.scratch and {"spark.checkpoint.dir": args.scratch}
            ),
            args,
        )
    except (DataQualityError, MissingTableError) as error:
        _logger.error("%s", error)
        return 1
    return 0


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions that run directly against a data directory, keyed by name."""
    modules = (
        import_module(f"gridgap.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _attach(spark: SparkSession, args: Namespace) -> None:
    """Register the Parquet tables in a directory as raw warehouse tables, without copying them."""
    attach_tables(
        Warehouse(spark, args.warehouse),
        args.data_dir,
        _list_tables(spark, args.data_dir, table_path),
    )


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Overwrite raw tables with the CSV exports in a directory."""
    table_names = _list_tables(spark, args.csv_dir, csv_path)
    load_csv_tables(
        args.csv_dir,
        table_names,
        Warehouse(spark, args.warehouse),
        not args.one_line_per_row,
    )


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch the three feeds for the listed countries and sites, and store the responses."""
    warehouse = Warehouse(spark, args.warehouse)
    endpoints = Endpoints(
        args.indicator_url,
        args.weather_url,
        args.displacement_url,
        args.start,
        args.end,
    )
    sites = warehouse.read("weather_sites")
    if args.gaps:
        requests = gap_requests(
            find_coverage_gaps(warehouse.read("raw_climate")), sites, endpoints
        )
    else:
        requests = request_manifest(warehouse.read("countries"), sites, endpoints)
    if args.pending and warehouse.exists(PAYLOADS_TABLE):
        requests = pending_requests(requests, warehouse.read(PAYLOADS_TABLE))
    if args.feed:
        requests = requests.where(requests.feed == args.feed)
    sender = (
        make_replay_sender(warehouse.read("feed_recordings"))
        if args.replay
        else make_network_sender(tasks=args.tasks)
    )
    if args.load:
        report = warehouse.replace(
            "fetch_report", fetch_and_load(requests, warehouse, sender)
        )
        report.groupBy("feed").sum(*ROW_COUNT_COLUMNS).show()
    else:
        fetch_and_store_payloads(requests, warehouse, sender).groupBy(
            "feed", "status"
        ).count().show()


def _energy(spark: SparkSession, args: Namespace) -> None:
    """Load the stored responses, build and validate the models, and write recommendations and forecasts."""
    _logger.info("To resume this run after a failure, pass --run-id %s", args.run_id)
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create(PAYLOADS_TABLE, SCHEMAS[PAYLOADS_TABLE])
    energy_run = EnergyRun(warehouse.read(PAYLOADS_TABLE), warehouse, args.run_id)
    if args.step:
        energy_run.run_step(args.step)
    else:
        energy_run.run()


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard datasets from the latest completed energy run that passed its checks."""
    publish_dashboard(Warehouse(spark, args.warehouse))


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Look up stored forecasts by country code, target name or tier."""
    warehouse = Warehouse(spark, args.warehouse)
    forecast = filter_forecasts_by_country(
        warehouse.read(FORECAST_TABLE), *args.codes or ()
    )
    if args.names is not None or args.tiers is not None:
        forecast = filter_forecasts_by_target(
            warehouse.read(TARGETS_TABLE), forecast, args.names or (), args.tiers or ()
        )
    _output_result(forecast, args)


def _retail(spark: SparkSession, args: Namespace) -> None:
    """Build the retail models and write their data quality report."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.quarantine:
        run_retail(warehouse)
    else:
        check_retail_models(build_retail_models(warehouse), warehouse)


def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and list its superseded directories for manual deletion."""
    warehouse = Warehouse(spark, args.warehouse)
    for folder in maintain(warehouse, args.table):
        print((warehouse.root / folder).path)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table by streaming new files from a data directory."""
    sink = TableSink(Warehouse(spark, args.warehouse), args.table, args.every)
    start_stream(
        args.table, args.data_dir, sink, args.files_per_batch
    ).awaitTermination()


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a stored table, or export the full table."""
    _output_result(Warehouse(spark, args.warehouse).read(args.table), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the warehouse's tables and views; SHOW TABLES lists them."""
    Warehouse(spark, args.warehouse).register()
    _output_result(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Compute one dataset directly from a data directory."""
    query_fn = named_queries()[args.name]
    kwargs = {
        name: getattr(args, name)
        for name in _PARAMETERS
        if getattr(args, name) is not None
    }
    if unknown := kwargs.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{args.name} has no parameter {', '.join(sorted(unknown))}")
    _output_result(query_fn(spark, args.data_dir, **kwargs), args)


def _output_result(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.save(args.output, args.format, header=True, escape='"')
    else:
        rows.show(args.rows, truncate=False)


def _list_tables(
    spark: SparkSession, folder: str, path_of: Callable[[str, str], str]
) -> list[str]:
    table_names = [
        name for name in SCHEMAS if Location(spark, path_of(folder, name)).exists()
    ]
    if not table_names:
        raise MissingTableError(f"There is no raw table in {folder}")
    _logger.info("Found %s", ", ".join(table_names))
    return table_names


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridgap", description=__doc__)
    parser.add_argument(
        "--scratch",
        metavar="FOLDER",
        help="for intermediate results; sets spark.checkpoint.dir",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("attach", _attach, "warehouse", "data_dir")
    load_csv = add_command("load-csv", _load_csv, "warehouse", "csv_dir")
    load_csv.add_argument(
        "--one-line-per-row", action="store_true", help="lets large files be split"
    )

    fetch = add_command("fetch", _fetch, "warehouse")
    for feed in ("indicator", "weather", "displacement"):
        fetch.add_argument(
            f"--{feed}-url", default=getattr(Endpoints, feed), metavar="TEMPLATE"
        )
    fetch.add_argument(
        "--start",
        type=date.fromisoformat,
        default=Endpoints.weather_from,
        help="of the weather",
    )
    fetch.add_argument(
        "--end",
        type=date.fromisoformat,
        default=Endpoints.weather_to,
        help="of the weather",
    )
    mode_group = fetch.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--pending",
        action="store_true",
        help="send only requests without a usable answer",
    )
    mode_group.add_argument(
        "--gaps",
        action="store_true",
        help="ask only for days missing from the stored weather",
    )
    mode_group.add_argument(
        "--load",
        action="store_true",
        help="resend what fails, then load and store fetch_report",
    )
    fetch.add_argument(
        "--feed", choices=[feed.name for feed in FEEDS], help="request only this feed"
    )
    fetch.add_argument(
        "--replay",
        action="store_true",
        help="take the answers from the table feed_recordings",
    )
    fetch.add_argument(
        "--tasks", type=int, default=8, help="how many tasks send at once"
    )

    energy = add_command("energy", _energy, "warehouse")
    energy.add_argument(
        "--run-id",
        default=f"{datetime.now(timezone.utc):%Y%m%d-%H%M%S}",
        help="run to resume",
    )
    energy.add_argument("--step", choices=STEPS, help="run only this step")

    add_command("dashboard", _dashboard, "warehouse")
    retail = add_command("retail", _retail, "warehouse")
    retail.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad rows aside; publish only if all checks pass",
    )
    add_command("maintain", _maintain, "warehouse", "table")

    stream = add_command("stream", _stream, "warehouse", "data_dir")
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )

    query = add_command("query", _query, "data_dir")
    query.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="one of the datasets below",
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in named_queries().items()
    )
    forecast = add_command("forecast", _forecast, "warehouse")
    for command_parser, option_names in (
        (query, _PARAMETERS),
        (forecast, ("codes", "names", "tiers")),
    ):
        for name in option_names:
            command_parser.add_argument(
                f"--{name.replace('_', '-')}", **_PARAMETERS[name]
            )
    show = add_command("show", _show, "warehouse", "table")
    sql = add_command("sql", _sql, "warehouse", "statement")
    for output_parser in (query, forecast, show, sql):
        output_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        output_parser.add_argument(
            "--output", help="write all rows to this new folder instead"
        )
        output_parser.add_argument(
            "--format",
            choices=("parquet", "csv", "json"),
            default="parquet",
            help="of the output",
        )
    return parser
