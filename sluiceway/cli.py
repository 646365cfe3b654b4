"""Command-line interface: ``python -m sluiceway <job> --argument value ...``.

Every ``run_<job>`` function in :mod:`sluiceway.plans` is exposed as a subcommand. Its keyword-only parameters
become options, which are required unless they have a default. The job's report is printed as JSON.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from enum import Enum
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from sluiceway import plans
from sluiceway.session import build_session


def get_jobs() -> dict[str, Callable]:
    """Discover all job functions and return them keyed by command name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if name.startswith("run_"):
                jobs[name.removeprefix("run_").replace("_", "-")] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="sluiceway", description="Batch and streaming jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job in get_jobs().items():
        summary = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary.splitlines()[0], description=summary, allow_abbrev=False
        )
        subparser.set_defaults(job=job)
        type_hints = get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    **_default_options(parameter),
                    **_type_options(type_hints[parameter.name]),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then run the job in the active Spark session, creating one if needed."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    job = arguments.pop("job")
    report = job(
        SparkSession.getActiveSession() or build_session(f"sluiceway {command}"),
        **arguments,
    )
    print(json.dumps(report or {}, default=str))


def _default_options(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.default is parameter.empty:
        return {"required": True}
    return {"default": parameter.default, "help": "default: %(default)s"}


def _type_options(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, UnionType):
        (annotation,) = (
            member for member in get_args(annotation) if member is not NoneType
        )
    if get_origin(annotation) is list:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is dict:
        return {"type": json.loads, "metavar": "JSON"}
    if issubclass(annotation, Enum):
        return {"type": annotation, "choices": list(annotation)}
    return {"type": annotation}
