"""Run a job on the tables in a data folder. Arguments can also come from a file named as @FILE."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from feedloom.catalog import jobs
from feedloom.errors import FeedloomError
from feedloom.scratch import scratch_scope
from feedloom.session import build_session

# Converters for option values, keyed by the type annotation of the job parameter.
_CONVERTERS = {
    "str": str,
    "int": int,
    "float": float,
    "dt.date": dt.date.fromisoformat,
    "dt.datetime": dt.datetime.fromisoformat,
}


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes KEY=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only job parameter."""
    parser = argparse.ArgumentParser(
        prog="feedloom", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir",
            nargs="?",
            default=".",
            help="the folder that holds the input tables",
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set one"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> int:
    """Run the job named in ``argv`` and return the exit code. ``offered`` overrides the default job registry."""
    offered = offered or jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job = offered[options.pop("job")]
    output = options.pop("output")
    master = options.pop("master")
    spark = build_session(master)
    with scratch_scope(spark):
        try:
            result = job(spark, **options)
        except FeedloomError as error:
            logging.error("%s", error)
            return 1
        if output:
            result.write.parquet(output)
        else:
            result.show()
    return 0


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "bool":
        return {"action": "store_true"}
    if type_name.startswith("Mapping"):
        return {
            "action": _KeyValueAction,
            "nargs": "+",
            "metavar": "KEY=VALUE",
            "default": parameter.default,
        }
    if parameter.name == "run_time":
        return {
            "type": _CONVERTERS[type_name],
            "default": dt.datetime.now(dt.UTC),
            "help": "default: now, in UTC",
        }
    if parameter.default is parameter.empty:
        return {"type": _CONVERTERS[type_name], "required": True}
    return {
        "type": _CONVERTERS[type_name],
        "default": parameter.default,
        "help": "default: %(default)s",
    }
