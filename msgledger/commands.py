"""Build a CLI from functions, mapping each to a subcommand and its parameters to options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from msgledger.session import build_session

logger = logging.getLogger("msgledger")


def build_parser(
    program: str, commands: Sequence[Callable], options: Mapping[str, dict]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function.

    Each function takes the SparkSession first. ``options`` maps the names of its remaining
    parameters to ``add_argument`` keyword arguments.
    """
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                **options[parameter.name],
            )
    return parser


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on failure."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    spark = active_session or build_session(f"{parser.prog} {command.__name__}")
    try:
        command(spark, **options)
    except Exception:
        logger.exception("%s failed", command.__name__)
        return 1
    finally:
        if not active_session:
            spark.stop()
    return 0
