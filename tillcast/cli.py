"""Command-line interface with one subcommand per job. Exits with 0 on success and 1 if the job failed."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillcast.aliases import default_aliases
from tillcast.errors import TillcastError
from tillcast.operators.headers import Aliases
from tillcast.plans import incremental
from tillcast.plans.cleaning import SALES
from tillcast.plans.rebuild import Rebuild
from tillcast.plans.refresh import RefreshJob
from tillcast.plans.safeguards import StagePolicy, release_stale_lock
from tillcast.plans.update import Update
from tillcast.plans.workspace import Workspace
from tillcast.session import build_session
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.shards import export_shards
from tillcast.sources.store import Snapshot
from tillcast.sources.tables import read_first_available
from tillcast.streaming import demand, inbox, landing, scoring, transactions

log = logging.getLogger(__name__)

STREAMS = (
    "unique-lines",
    "late-sales",
    "daily-demand",
    "closed-days",
    "star-schema",
    "scores",
)


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--output", required=True, help="folder below which the tables are kept"
    )
    common_args.add_argument(
        "--verbose", action="store_true", help="log the cause of a failure in full"
    )

    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument("--inbox", help="folder of CSV and Excel sales files")
    file_args.add_argument(
        "--aliases",
        help="CSV or Parquet list of alias_id, alias_name and canonical_name",
    )

    sales_args = argparse.ArgumentParser(add_help=False)
    sales_args.add_argument(
        "--sales",
        nargs="+",
        default=(),
        help="sales tables; the first readable one is used",
    )

    model_args = argparse.ArgumentParser(add_help=False)
    model_args.add_argument(
        "--refit-days",
        type=int,
        default=DEFAULT_SETTINGS.refit_days,
        help="days between refits",
    )
    model_args.add_argument(
        "--history-days",
        type=int,
        default=DEFAULT_SETTINGS.history_days,
        help="days per refit",
    )
    model_args.add_argument(
        "--no-periodic-forecast",
        action="store_true",
        help="leave out the seasonal model",
    )

    parser = argparse.ArgumentParser(
        prog="tillcast",
        description="Clean sales files, forecast demand, flag anomalies.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        handler, name: str, summary: str, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[common_args, *options]
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_job(_run_stage, "clean", "clean the inbox into one sales table", file_args)
    add_job(
        _run_stage,
        "forecast",
        "forecast and check every day of the sales table",
        sales_args,
        model_args,
    )
    add_job(
        _run_stage, "export", "publish the dashboard's tables from the stored forecasts"
    )
    add_job(_run_stage, "rebuild", "clean, forecast and export", file_args, model_args)
    add_job(
        _run_load,
        "load",
        "merge the inbox's new files into a stored sales table",
        file_args,
    )
    add_job(
        _run_watch,
        "watch",
        "clean and append each file that has landed since the last call",
        file_args,
    )
    add_job(
        _export_sheets,
        "sheets",
        "export the cleaned table as CSV files that each fit a spreadsheet",
    )

    refresh = add_job(
        _run_refresh,
        "refresh",
        "rebuild under a lock and publish only what is valid",
        file_args,
        sales_args,
        model_args,
    )
    refresh.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="business date that labels the run (YYYY-MM-DD)",
    )
    refresh.add_argument(
        "--timeout-seconds",
        type=float,
        default=StagePolicy.timeout_seconds,
        help="limit per stage",
    )
    refresh.add_argument(
        "--retries",
        type=int,
        default=StagePolicy.retries,
        help="further tries per stage",
    )
    refresh.add_argument(
        "--wait-seconds",
        type=float,
        default=StagePolicy.wait_seconds,
        help="pause before a retry",
    )
    refresh.add_argument(
        "--incremental",
        action="store_true",
        help="read only new files and continue saved models",
    )
    refresh.add_argument(
        "--skip-clean", action="store_true", help="start from the existing sales table"
    )
    refresh.add_argument(
        "--dry-run", action="store_true", help="only check the published tables"
    )

    unlock = add_job(
        _run_unlock,
        "unlock",
        "free the lock of a refresh that was killed, without waiting for a day",
    )
    unlock.add_argument("run_id", help="the run that holds the lock")

    obsolete = add_job(
        _list_obsolete,
        "obsolete",
        "list the folders that hold only replaced data and may be deleted",
    )
    obsolete.add_argument(
        "--keep",
        type=int,
        default=1,
        help="versions of each table that must stay readable",
    )

    stream = add_job(
        _run_stream,
        "stream",
        "continue a stream of sales lines until it has caught up",
        model_args,
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder into which sales lines land as Parquet files",
    )
    stream.add_argument(
        "--complete-through",
        type=date.fromisoformat,
        help="last day whose delivery is complete",
    )
    return parser


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the arguments, building and validating ``settings`` and ``policy`` before a Spark session starts."""
    parser = _build_parser()
    options = parser.parse_args(
        argv,
        argparse.Namespace(
            inbox=None, aliases=None, sales=(), settings=DEFAULT_SETTINGS
        ),
    )
    try:
        if "refit_days" in options:
            use_periodic = not options.no_periodic_forecast
            options.settings = ForecastSettings(
                options.refit_days, options.history_days, use_periodic
            )
        if options.job == "refresh":
            options.policy = StagePolicy(
                options.timeout_seconds, options.retries, options.wait_seconds
            )
    except ValueError as error:
        parser.error(str(error))
    if options.job == "obsolete" and options.keep < 1:
        parser.error("--keep must be at least 1")
    if options.job == "refresh" and options.incremental and options.sales:
        parser.error("--incremental forecasts from the loaded files, not from --sales")
    refresh_runs_clean = options.job == "refresh" and not (
        options.skip_clean or options.dry_run
    )
    if not options.inbox and (
        refresh_runs_clean or options.job in ("clean", "rebuild", "load", "watch")
    ):
        parser.error(f"{options.job} needs --inbox")
    return options


def _load_aliases(spark: SparkSession, options: argparse.Namespace) -> Aliases:
    return Aliases.load(
        read_first_available(spark, [options.aliases], "alias")
        if options.aliases
        else default_aliases(spark)
    )


def _rebuild(workspace: Workspace, options: argparse.Namespace) -> Rebuild:
    aliases = _load_aliases(workspace.spark, options) if options.aliases else None
    job_class = Update if options.job == "refresh" and options.incremental else Rebuild
    return job_class(workspace, options.inbox, aliases, options.sales, options.settings)


def _describe_snapshot(snapshot: Snapshot) -> dict:
    return {
        "version": snapshot.version,
        "tables": {name: snapshot.paths(name) for name in sorted(snapshot.names)},
    }


def _run_stage(workspace: Workspace, options: argparse.Namespace) -> dict:
    job = _rebuild(workspace, options)
    stages = {
        "clean": job.clean,
        "forecast": job.forecast,
        "export": job.export,
        "rebuild": job.run,
    }
    return _describe_snapshot(stages[options.job]())


def _run_refresh(workspace: Workspace, options: argparse.Namespace) -> dict:
    refresh_kwargs = {
        "skip_clean": options.skip_clean,
        "dry_run": options.dry_run,
        "policy": options.policy,
    }
    status = RefreshJob(
        _rebuild(workspace, options), options.run_date, **refresh_kwargs
    ).run()
    return status | _describe_snapshot(workspace.published.current())


def _run_unlock(workspace: Workspace, options: argparse.Namespace) -> dict:
    release_stale_lock(workspace.lock, options.run_id)
    return {"unlocked": options.run_id}


def _list_obsolete(workspace: Workspace, options: argparse.Namespace) -> dict:
    return {"obsolete": workspace.obsolete(options.keep)}


def _run_load(workspace: Workspace, options: argparse.Namespace) -> dict:
    return _describe_snapshot(
        incremental.load_new_files(
            options.inbox, workspace.loaded, _load_aliases(workspace.spark, options)
        )
    )


def _run_watch(workspace: Workspace, options: argparse.Namespace) -> dict:
    aliases = _load_aliases(workspace.spark, options)
    return _describe_snapshot(
        inbox.clean_arriving_files(options.inbox, workspace.stream("inbox"), aliases)
    )


def _export_sheets(workspace: Workspace, _: argparse.Namespace) -> dict:
    sales_df = workspace.cleaned.current().read(SALES)
    return _describe_snapshot(
        export_shards(sales_df, workspace.sheets, ["file_name", "record_id"])
    )


def _run_stream(workspace: Workspace, options: argparse.Namespace) -> dict:
    store = workspace.stream(options.name)
    if options.complete_through:
        landing.mark_deliveries_complete(
            workspace.spark, options.landing, options.complete_through
        )
    sales_df = landing.read_landing(workspace.spark, options.landing)
    {
        "unique-lines": lambda: transactions.pass_first_arrivals(sales_df, store),
        "late-sales": lambda: transactions.divert_late_sales(sales_df, store),
        "daily-demand": lambda: demand.keep_daily_demand(sales_df, store),
        "closed-days": lambda: demand.append_closed_days(sales_df, store),
        "star-schema": lambda: demand.keep_star_schema(sales_df, store),
        "scores": lambda: scoring.append_scored_days(sales_df, store, options.settings),
    }[options.name]()
    return _describe_snapshot(store.current())


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print a JSON summary of its output and return the exit code."""
    options = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        result = options.run(Workspace(build_session(), options.output), options)
    except TillcastError as error:
        log.error("%s failed: %s", options.job, error, exc_info=options.verbose)
        return 1
    print(json.dumps(result, indent=1, default=str))
    return int(result.get("status") == "failed")
