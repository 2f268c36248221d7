"""Run the monthly report, a backfill or any single job from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import attribution_audit
from attribution_audit.loads.gate import validate_and_load_inputs
from attribution_audit.loads.shards import LandedEvents
from attribution_audit.plans.backfill import backfill, get_requested_months
from attribution_audit.plans.monthly import publish_month
from attribution_audit.plans.outputs import TABLES
from attribution_audit.session import build_session
from attribution_audit.settings import (
    CONVERSION_WINDOW_DAYS,
    DELIVERY_PART_BYTES,
    HOME_COUNTRY,
    Period,
    ReportSettings,
)
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sources.downloads import read_download_folder
from attribution_audit.sources.shards import list_shards, read_shard_folders
from attribution_audit.sources.tables import (
    read_downloads,
    read_events,
    read_fraud,
    read_runs,
)

JOB_PACKAGES = (
    "analytics",
    "audits",
    "graph",
    "loads",
    "models",
    "plans",
    "sketches",
    "streaming",
)

# Maps each CLI option to the job parameters that can receive it. Multi-month jobs take ``rules``, which
# are report settings whose period is ignored.
OPTION_PARAMETERS = {
    "as_of": ("settings", "period", "scored_from", "as_of", "observed_until"),
    "country": ("settings", "rules", "country"),
    "window_days": ("settings", "rules", "window_days"),
    "fraud_row_cap": ("settings", "rules"),
    "part_bytes": ("max_bytes",),
    "rename": ("renames",),
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: functions in the job packages whose first parameters are ``(spark, data_dir)``."""
    jobs = {}
    for package in (
        importlib.import_module(f"attribution_audit.{name}") for name in JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if has_job_signature and function.__module__ == module.name:
                    jobs[name] = function
    return jobs


def _settings(options: argparse.Namespace) -> ReportSettings:
    overrides = {
        name: getattr(options, name)
        for name in ("country", "window_days", "fraud_row_cap")
    }
    period = Period.month_before(options.as_of or date.today())
    return ReportSettings(
        period,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _monthly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = _settings(options)
    renames = dict(options.rename or [])
    if options.shards:
        events = read_shard_folders(
            spark, dict(options.shards), settings.period, renames
        )
    elif options.landed:
        events = LandedEvents(spark, options.landed).read(settings.period)
    else:
        events = read_events(spark, options.data)
    if options.downloads:
        downloads = read_download_folder(spark, options.downloads)
    else:
        downloads = read_downloads(spark, options.data)
    delivery_tables = [TABLES[name] for name in options.deliver]
    part_bytes = options.part_bytes or DELIVERY_PART_BYTES
    return publish_month(
        events,
        downloads,
        settings,
        options.output,
        delivery_tables,
        part_bytes,
        renames,
    )


def _admit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    shards = list_shards(spark, dict(options.shards))
    downloads = read_download_folder(spark, options.downloads)
    return validate_and_load_inputs(
        shards, downloads, options.output, dict(options.rename or []), options.strict
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    months = get_requested_months(read_runs(spark, options.data))
    months_to_rewrite = [
        month for month in months if f"{month.start:%Y-%m}" in options.rewrite
    ]
    if len(months_to_rewrite) < len(set(options.rewrite)):
        raise SystemExit(
            f"--rewrite takes months that a run reports: {', '.join(f'{m.start:%Y-%m}' for m in months)}"
        )
    events = read_events(spark, options.data)
    fraud = read_fraud(spark, options.data)
    return backfill(
        events, fraud, months, options.output, _settings(options), months_to_rewrite
    )


def _build_job_arguments(
    job: Callable[..., DataFrame], options: argparse.Namespace
) -> dict[str, object]:
    """Convert CLI options to keyword arguments for ``job``. Exit if the job does not support a given option."""
    parameters = inspect.signature(job).parameters
    for option, parameter_names in OPTION_PARAMETERS.items():
        if getattr(options, option) is not None and parameters.keys().isdisjoint(
            parameter_names
        ):
            raise SystemExit(
                f"{options.job} cannot honour --{option.replace('_', '-')}"
            )
    settings = _settings(options)
    as_of = options.as_of or date.today()
    available_kwargs = {
        "settings": settings,
        "rules": settings,
        "period": settings.period,
        "scored_from": settings.period.start,
        "as_of": as_of,
        "observed_until": as_of,
        "country": settings.country,
        "window_days": settings.window_days,
        "max_bytes": options.part_bytes or DELIVERY_PART_BYTES,
        "renames": dict(options.rename or []),
        "output": f"{options.output}/tables",
    }
    return {
        name: value for name, value in available_kwargs.items() if name in parameters
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = find_jobs()[options.job]
    result_table = StoredTable(spark, f"{options.output}/result")
    result_table.replace(job(spark, options.data, **_build_job_arguments(job, options)))
    return result_table.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="attribution-audit", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    def add_command(
        name: str, action: Callable[..., DataFrame], help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text)
        command.add_argument("--output", required=True, help="folder to publish into")
        command.set_defaults(action=action, **dict.fromkeys(OPTION_PARAMETERS))
        return command

    shards_kwargs = {
        "nargs": 2,
        "action": "append",
        "metavar": ("OS", "PREFIX"),
        "help": "take events from these folders",
    }

    monthly_cmd = add_command("monthly", _monthly, "publish a month's whole report")
    event_source_group = monthly_cmd.add_mutually_exclusive_group()
    event_source_group.add_argument(
        "--landed", help="take events from the table that land_event_shards stored here"
    )
    event_source_group.add_argument("--shards", **shards_kwargs)
    monthly_cmd.add_argument(
        "--deliver",
        nargs="*",
        choices=TABLES,
        default=[*TABLES],
        help="tables to pack as CSV parts",
    )

    admit_cmd = add_command(
        "admit", _admit, "load the shards and downloads that have every needed column"
    )
    admit_cmd.add_argument("--shards", required=True, **shards_kwargs)
    admit_cmd.add_argument(
        "--strict", action="store_true", help="fail if any input lacks a column"
    )

    backfill_cmd = add_command(
        "backfill", _backfill, "store the summary of every requested month"
    )
    backfill_cmd.add_argument(
        "--rewrite",
        nargs="+",
        default=[],
        metavar="YYYY-MM",
        help="stored months to make again",
    )

    run_cmd = add_command("run", _run, "run one job and store its result")
    run_cmd.add_argument(
        "job", choices=find_jobs(), metavar="JOB", help="a name from the list command"
    )

    for command in (monthly_cmd, backfill_cmd, run_cmd):
        command.add_argument(
            "--data",
            required=command is not monthly_cmd,
            help="folder that holds the input tables",
        )
        command.add_argument(
            "--country",
            help=f"country that gets a region of its own (default {HOME_COUNTRY})",
        )
        command.add_argument(
            "--window-days",
            type=int,
            help=f"window of NEW (default {CONVERSION_WINDOW_DAYS})",
        )
    for command in (monthly_cmd, admit_cmd):
        command.add_argument(
            "--downloads",
            required=command is admit_cmd,
            help="take fraud from this folder of CSV files",
        )
    for command in (monthly_cmd, admit_cmd, run_cmd):
        command.add_argument(
            "--rename",
            nargs=2,
            action="append",
            metavar=("THEIRS", "OURS"),
            help="rename a column",
        )
    for command in (monthly_cmd, run_cmd):
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="run date; the month before it is reported",
        )
        command.add_argument(
            "--part-bytes",
            type=int,
            help="size limit of a delivery part (default 50 MiB)",
        )
    for command in (backfill_cmd, run_cmd):
        command.add_argument(
            "--fraud-row-cap",
            type=int,
            help="cut the landed fraud feed as a limited export would",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in sorted(find_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "monthly" and not (
        options.data or options.downloads and (options.shards or options.landed)
    ):
        parser.error(
            "monthly needs --data, or --downloads with one of --shards and --landed"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(attribution_audit.__name__).setLevel(logging.INFO)
    options.action(build_session(), options).show(truncate=40)
