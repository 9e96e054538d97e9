"""Run any job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from docketlake import plans
from docketlake.session import build_session
from docketlake.sources.output import Output

Job = Callable[..., DataFrame]

# Argument converters, keyed by type annotation. Parameters of other types can only be set from Python.
_JSON_TYPES = (
    *("bool", "Years", "Sequence[str]", "Sequence[int]", "Collection[str]"),
    *("Mapping[str, str]", "Mapping[str, Request]"),
)
_READERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "Sequence[date]": lambda days: [date.fromisoformat(day) for day in days.split()],
    **dict.fromkeys(_JSON_TYPES, json.loads),
}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_jobs() -> dict[str, Job]:
    """Collect the public functions of every ``plans.<subject>.jobs`` module."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            jobs |= get_module_jobs(
                importlib.import_module(f"{plans.__name__}.{module_info.name}.jobs")
            )
    return jobs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and write its result to ``<output>/results/<job>``, alongside any output the job writes itself."""
    jobs = jobs or discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name, data_dir, output_dir, rows_to_show = (
        options.pop(key) for key in ("job", "data", "output", "show")
    )
    job = jobs[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"docketlake {name}")
    result = Output.of(spark, "results", output_dir).store(
        job(spark, data_dir, **options), name
    )
    if rows_to_show:
        result.show(rows_to_show)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docketlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job) or ""
        subparser = subparsers.add_parser(
            name, help=description.split("\n\n")[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that every executor can write to"
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="how many rows of the result to print"
        )
        for param in inspect.signature(job).parameters.values():
            converter = _READERS.get(param.annotation.removesuffix(" | None"))
            if (
                converter
                and param.kind is param.KEYWORD_ONLY
                and param.name != "output_dir"
            ):
                is_json = converter is json.loads
                subparser.add_argument(
                    "--" + param.name.replace("_", "-"),
                    type=converter,
                    default=argparse.SUPPRESS,
                    metavar="JSON" if is_json else None,
                    help=f"default: {json.dumps(param.default) if is_json else param.default}",
                )
    return parser
