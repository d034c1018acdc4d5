"""Command-line interface: ``python -m ebbline <job> --data <folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ebbline.plans import (
    backtests,
    equity_archive,
    ingest,
    market,
    reports,
    research,
    strategies,
    streams,
    trade_archive,
)
from ebbline.session import build_session, output_dir
from ebbline.settings import RUN_MODES, Period, Strategy, period_of
from ebbline.sources import files
from ebbline.sources.bars import create_universe
from ebbline.sources.exports import save_table

_MODULES = (
    ingest,
    market,
    strategies,
    backtests,
    reports,
    trade_archive,
    equity_archive,
    research,
    streams,
)


def get_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions exported by ``modules``, keyed by name."""
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = _MODULES,
) -> None:
    """Run a job and print the first rows of its result."""
    args = _build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("ebbline").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    job_kwargs = _build_job_arguments(spark, args)
    result_df = get_jobs(modules)[args.job](spark, args.data, **job_kwargs)
    if args.save:
        result_df = save_table(result_df, args.save)
    result_df.show(args.show, truncate=False)
    if "out_dir" in job_kwargs:
        print(f"Files are in {job_kwargs['out_dir']}")


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ebbline", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_jobs(modules).items():
        docstring = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        if "out_dir" in job_params:
            subparser.add_argument("--out", help="folder for the job's files and state")
        if "strategy" in job_params:
            subparser.set_defaults(strategy=job_params["strategy"].default)
            subparser.add_argument("--settings", help="JSON file of strategy settings")
        if "run_modes" in job_params:
            subparser.add_argument("--run-modes", nargs="+", default=list(RUN_MODES))
        elif "strategy" in job_params or "period" in job_params:
            subparser.add_argument(
                "--run-mode", help=f"date preset: {', '.join(RUN_MODES)}"
            )
            subparser.add_argument("--start", type=date.fromisoformat, help="first day")
            subparser.add_argument("--end", type=date.fromisoformat, help="last day")
        if "universe" in job_params:
            subparser.add_argument(
                "--symbols", nargs="+", help="symbols to trade, by priority"
            )
        if "curve_file" in job_params:
            subparser.add_argument(
                "--curve-file", help="CSV curve to analyze instead of the archive"
            )
    return parser


def _build_job_arguments(spark: SparkSession, args: argparse.Namespace) -> dict:
    job_kwargs = {}
    if "out" in args:
        job_kwargs["out_dir"] = output_dir(spark, args.out, args.job)
    if "run_modes" in args:
        job_kwargs["run_modes"] = args.run_modes
    if getattr(args, "symbols", None):
        job_kwargs["universe"] = create_universe(spark, args.symbols)
    if "curve_file" in args:
        job_kwargs["curve_file"] = args.curve_file
    if "strategy" in args:
        strategy = args.strategy
        if args.settings:
            strategy = Strategy.from_json(files.read_text(spark, args.settings))
        job_kwargs["strategy"] = strategy.over(_resolve_period(args, strategy.period))
    elif "run_mode" in args and (args.run_mode or args.start or args.end):
        job_kwargs["period"] = _resolve_period(args, period_of(None))
    return job_kwargs


def _resolve_period(args: argparse.Namespace, default: Period) -> Period:
    if "run_mode" not in args:
        return default
    preset = period_of(args.run_mode) if args.run_mode else default
    period = Period(args.start or preset.start, args.end or preset.end)
    if period.start > period.end:
        raise SystemExit(
            f"no day lies from {period.start} to {period.end}; give --start and --end"
        )
    return period
