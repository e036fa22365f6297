"""Command line: ``kinetrace <job> ...`` runs one job, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from kinetrace.plans import (
    classifiers,
    corrections,
    ensembles,
    evaluation,
    models,
    neighbours,
    recognition,
    recordings,
    sensors,
    specialists,
    validation,
    windows,
)
from kinetrace.session import build_session
from kinetrace.streaming import frames, predictions
from kinetrace.streaming import windows as window_streams

JOB_MODULES = (
    windows,
    sensors,
    recordings,
    neighbours,
    classifiers,
    models,
    validation,
    specialists,
    ensembles,
    recognition,
    evaluation,
    corrections,
    frames,
    window_streams,
    predictions,
)
OPTION_TYPES = {
    "str": {"type": str},
    "str | None": {"type": str},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Find public functions that take ``spark`` first and otherwise require only CLI types."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters), None) == "spark"
        and all(
            param.annotation in OPTION_TYPES or param.default is not param.empty
            for param in _get_job_parameters(job)
        )
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(prog="kinetrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for param in _get_job_parameters(job):
            if param.default is param.empty:
                subparser.add_argument(param.name, **OPTION_TYPES[param.annotation])
            elif param.annotation in OPTION_TYPES:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    help="default: %(default)s",
                    **OPTION_TYPES[param.annotation],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the selected job, then save its result or show the first rows."""
    args = vars(build_parser(modules).parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kinetrace").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if result_df is not None and output_path:
        result_df.write.parquet(output_path)
    elif result_df is not None:
        result_df.show()
