"""Run a job. Each job's options are the parameters of its function."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame

from tonewatch import plans
from tonewatch.operators.translator_calls import Translator
from tonewatch.plans.shared import Stored
from tonewatch.rules import Rules
from tonewatch.session import build_session
from tonewatch.sources.catalog import load_vendor_csv

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the CSV loader and every public function in ``tonewatch.plans`` whose first parameter is ``spark``."""
    jobs = {load_vendor_csv.__name__: load_vendor_csv}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_public_api = function.__module__ == module.name and not name.startswith(
                "_"
            )
            if (
                is_public_api
                and next(iter(inspect.signature(function).parameters)) == "spark"
            ):
                jobs[name] = function
    return jobs


def build_parser(offered: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tonewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((offered or discover_jobs()).items()):
        command = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--result",
            help="a new Parquet folder for the returned rows; otherwise a few are shown",
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Rules:
        today = datetime.now(timezone.utc).date()
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=today,
            help="default: today in UTC",
        )
        command.add_argument(
            "--years", type=int, default=Rules.years, help="how far back news counts"
        )
        command.add_argument(
            "--threshold",
            type=float,
            default=Rules.threshold,
            help="tones below it are negative",
        )
        return
    if parameter.annotation is Stored:
        table_group = command.add_argument_group(
            "stored tables", inspect.getdoc(Stored)
        )
        for field in fields(Stored):
            action = "store_true" if field.type is bool else "store"
            table_group.add_argument(f"--{field.name.replace('_', '-')}", action=action)
        return
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is False:
        command.add_argument(option, action="store_true")
        return
    if parameter.annotation is Translator:
        command.add_argument(
            option, type=pkgutil.resolve_name, required=True, metavar="MODULE:FUNCTION"
        )
        return
    option_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    required = parameter.default is parameter.empty
    command.add_argument(
        option,
        type=date.fromisoformat if option_type is date else option_type,
        required=required,
        default=None if required else parameter.default,
        help=(
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        ),
    )


def main(
    argv: Sequence[str] | None = None, offered: dict[str, Job] | None = None
) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    job, result_path, master = (
        options.pop(name) for name in ("job", "result", "master")
    )
    if "as_of" in options:
        options["rules"] = Rules(
            *(options.pop(name) for name in ("as_of", "years", "threshold"))
        )
    if "vendor_table" in options:
        options["stored"] = Stored(
            *(options.pop(field.name) for field in fields(Stored))
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tonewatch").setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)
