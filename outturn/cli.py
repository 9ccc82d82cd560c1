"""The command line: one subcommand per job that a scheduler would run."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from outturn.catalog import all_queries
from outturn.plans.books import Books
from outturn.plans.layered import STAGES, MedallionRun
from outturn.plans.publish import (
    publish_folder,
    count_published_rows,
    rebuild_star_from_gold_csv,
)
from outturn.plans.silver import revalue_layer
from outturn.rates.responses import get_latest_rates
from outturn.schemas import EXPENSE_ROWS, SchemaError, require_unique
from outturn.session import build_session
from outturn.sources.rate_service import fetch_responses
from outturn.storage.csv_export import write_csv
from outturn.storage.publishing import ParquetLayer
from outturn.storage.scratch import materialize
from outturn.streaming import landing, ledger, monitors
from outturn.streaming.alerts import alert_on_overspending
from outturn.streaming.runtime import BATCH_BYTES, StreamJob, read_inbox

log = logging.getLogger("outturn")

_OPTIONS = {
    "--landing": {
        "required": True,
        "help": "folder of <project>_budget.csv and <project>.db",
    },
    "--tables": {"required": True, "help": "folder of the Parquet input tables"},
    "--out": {"required": True, "help": "folder for the results"},
    "--every": {"help": "keep running and look this often, such as '1 minute'"},
    "--rates": {
        "choices": ("newest", "pinned"),
        "default": "newest",
        "help": "the newest saved responses (default), or the rates pinned by hand",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. Returns 1 for a missing or malformed input, and 0 on success."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileNotFoundError, SchemaError) as error:
        log.error("%s", error)
        return 1
    return 0


def _star(args: argparse.Namespace) -> None:
    """Publish gold and the star schema as CSV from a delivery folder."""
    books = _load_books(args)
    export = publish_folder(
        books.spark,
        args.landing,
        args.out,
        books.projects,
        _resolve_rates(books, args),
        args.keep_extras,
    )
    count_published_rows(export).show()


def _layers(args: argparse.Namespace) -> None:
    """Store bronze, silver, the month calendar and the long fact; resumable."""
    books = _load_books(args)
    rates = _resolve_rates(books, args)
    run = MedallionRun(
        books.spark, args.landing, args.out, books.projects, rates, args.run_id
    )
    log.info(
        "finished: %s", ", ".join(run.run(args.through)) or "nothing was left to do"
    )


def _remodel(args: argparse.Namespace) -> None:
    """Rebuild the star schema from an exported gold table."""
    count_published_rows(
        rebuild_star_from_gold_csv(_get_session(), args.gold, args.out)
    ).show()


def _revalue(args: argparse.Namespace) -> None:
    """Convert a stored silver expense layer again, at other rates."""
    books = Books(_get_session(), args.tables)
    revalue_layer(ParquetLayer(books.spark, args.layer), _resolve_rates(books, args))


def _fetch(args: argparse.Namespace) -> None:
    """Ask the rate service about every registry currency, and add its answers to rate_responses."""
    books = _load_books(args)
    url = Path(args.url_file).read_text(encoding="utf-8").strip()
    responses = fetch_responses(books.projects.registry, url)
    responses.write.mode("append").parquet(books.path("rate_responses"))


def _watch(args: argparse.Namespace) -> None:
    """Ingest the files that have landed since the last time into bronze."""
    books = _load_books(args)
    landing.ingest_as_files_land(
        _build_stream_job(args), args.landing, books.projects
    ).awaitTermination()


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the ledger rows that have reached an inbox since the last time."""
    books = _load_books(args)
    job = _build_stream_job(args)
    # Alerts need rows in order of time, and a backlog that is cut by file would not have them so.
    batch_bytes = None if args.name == "alerts" else BATCH_BYTES
    rows = read_inbox(books.spark, args.inbox, EXPENSE_ROWS, batch_bytes)
    projects = books.projects
    match args.name:
        case "silver":
            query = ledger.append_silver_expenses(
                job, rows, projects, _resolve_rates(books, args)
            )
        case "dedup":
            query = ledger.drop_resent_rows(job, rows)
        case "deliveries":
            query = monitors.monitor_deliveries(job, rows, projects)
        case "spending":
            budgets = monitors.materialize_monthly_budgets(books.budget())
            query = monitors.monitor_spending(
                job, rows, budgets, projects, _resolve_rates(books, args)
            )
        case "alerts":
            query = alert_on_overspending(
                job, rows, books.budget(), projects, _resolve_rates(books, args)
            )
    query.awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query and store its result as <out>/results/<name>."""
    spark = _get_session()
    query = all_queries()[args.name]
    Books(spark, args.tables).validate()
    stores = "out_dir" in inspect.signature(query).parameters
    result = (
        query(spark, args.tables, out_dir=args.out)
        if stores
        else query(spark, args.tables)
    )
    path = f"{args.out}/results/{args.name}"
    if args.format == "csv":
        write_csv(result, path)
    else:
        ParquetLayer(spark, path).replace(result)
    log.info("wrote %s", path)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        package = query.__module__.split(".")[1]
        print(f"{package:10}{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_books(args: argparse.Namespace) -> Books:
    books = Books(_get_session(), args.tables, reused=True)
    books.projects.validate()
    return books


def _build_stream_job(args: argparse.Namespace) -> StreamJob:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    return StreamJob(_get_session(), args.out, trigger)


def _resolve_rates(books: Books, args: argparse.Namespace) -> DataFrame:
    if args.rates == "newest":
        return materialize(get_latest_rates(books.rate_responses), "rates")
    require_unique("pinned_rates", books.pinned_rates, "currency")
    return books.pinned_rates


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="outturn", description="Budget-versus-actual jobs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[argparse.Namespace], None], *options: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    star = add(_star, "--landing", "--tables", "--out", "--rates")
    star.add_argument(
        "--keep-extras", action="store_true", help="carry extra columns into gold"
    )

    layers = add(_layers, "--landing", "--tables", "--out", "--rates")
    layers.add_argument(
        "--run-id", required=True, help="give the same id again to resume"
    )
    layers.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )

    remodel = add(_remodel, "--out")
    remodel.add_argument(
        "--gold", required=True, help="the exported gold CSV file or folder"
    )

    revalue = add(_revalue, "--tables", "--rates")
    revalue.add_argument(
        "--layer", required=True, help="silver expenses: a Parquet file or folder"
    )

    fetch = add(_fetch, "--tables")
    fetch.add_argument(
        "--url-file",
        required=True,
        help="file with the service's address, its key included and {currency} for the code",
    )

    add(_watch, "--landing", "--tables", "--out", "--every")

    stream = add(_stream, "--tables", "--out", "--rates", "--every")
    stream.add_argument(
        "name", choices=("silver", "dedup", "deliveries", "spending", "alerts")
    )
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet ledger rows arrive"
    )

    query = add(_query, "--tables", "--out")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `outturn list`"
    )
    query.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    add(_list)
    return parser
