"""Command-line interface: ``python -m platewear JOB FOLDER [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame

from platewear import plans
from platewear.learning.settings import RunSettings
from platewear.session import create_session, session_settings
from platewear.sources.tables import REJECTS_SETTING

Jobs = dict[str, Callable[..., DataFrame]]

# Maps a job parameter's type annotation to its argparse options.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
}


def find_jobs() -> Jobs:
    """Discover the jobs in all modules of :mod:`platewear.plans`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions that take ``spark`` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_public_member = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        is_job = (
            "spark" in signature.parameters
            and signature.return_annotation == "DataFrame"
        )
        if is_public_member and is_job:
            jobs[name] = function
    return jobs


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per supported parameter."""
    parser = argparse.ArgumentParser(
        "platewear", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, data_dir_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument(data_dir_param.name)
        for parameter in option_params:
            if parameter.annotation in _ARGPARSE_OPTIONS_BY_TYPE:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
            elif isinstance(parameter.default, RunSettings):
                group = subparser.add_argument_group(
                    "run settings", inspect.getdoc(RunSettings)
                )
                for field in fields(RunSettings):
                    default = getattr(parameter.default, field.name)
                    _add_option(group, field.name, field.type, default)
        subparser.add_argument(
            "--master", help="Spark master URL, unless spark-submit gives it"
        )
        subparser.add_argument(
            "--result", help="save the returned table to this new Parquet folder"
        )
    return parser


def _add_option(parser, name: str, annotation: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag,
        default=default,
        help="default: %(default)s",
        **_ARGPARSE_OPTIONS_BY_TYPE[annotation],
    )


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser(jobs or find_jobs()).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("platewear").setLevel(logging.INFO)
    if "settings" in inspect.signature(job).parameters:
        settings_kwargs = {
            field.name: options.pop(field.name) for field in fields(RunSettings)
        }
        options["settings"] = RunSettings(**settings_kwargs)
    spark = create_session(master)
    rejects_path = spark.conf.get(REJECTS_SETTING, None) or options.get("output") or ""
    with session_settings(spark, {REJECTS_SETTING: rejects_path}):
        result_df = job(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
