"""Run any job from the command line. Each job's options are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyline.plans import (
    buildings,
    games,
    reports,
    sales,
    shots,
    standings,
    warehouse,
    words,
)
from tallyline.session import build_session
from tallyline.streaming import buildings as building_streams
from tallyline.streaming import shots as shot_streams
from tallyline.streaming import text as text_streams

_BATCH_MODULES = (reports, sales, games, standings, shots, warehouse, words, buildings)
_STREAMING_MODULES = (shot_streams, text_streams, building_streams)


def discover_jobs(
    modules: Sequence[ModuleType] = (*_BATCH_MODULES, *_STREAMING_MODULES)
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        arg_type = {int: int, int | None: int, float: float, float | None: float}.get(
            parameter.annotation, str
        )
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )


def _build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(job_parser, parameter)
        group = job_parser.add_argument_group("result")
        group.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        group.add_argument(
            "--format",
            default="parquet",
            help="file format for --save; default: %(default)s",
        )
        group.add_argument(
            "--rows",
            type=int,
            default=40,
            help="rows to print without --save; default: %(default)s",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job, output_dir, file_format, n_rows = (
        options.pop(name) for name in ("job", "save", "format", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_dir:
        result.write.format(file_format).option("header", True).save(output_dir)
    else:
        result.show(n_rows, truncate=False)
