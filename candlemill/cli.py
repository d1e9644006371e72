"""Run a job from the command line: ``python -m candlemill JOB --data FOLDER --warehouse FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date
from pkgutil import resolve_name
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from candlemill.catalog import Job, discover_jobs, summary
from candlemill.models.specs import ModelSpec
from candlemill.models.trainers import SIMPLE_TRAINERS, Trainer
from candlemill.operators.backtest import Strategy
from candlemill.session import build_session

_ARGUMENT_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}
_TRAINER_HELP = f"{', '.join(SIMPLE_TRAINERS)}, or your own as module:attribute"


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and show its first rows. The exit status is 1 if it reports a failed step or table."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)

    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.spark_log_level)
    result_df = args.job(spark, args.data, **get_job_kwargs(args))
    if args.output:
        result_df.write.parquet(args.output)
        result_df = result_df.sparkSession.read.parquet(args.output)
    result_df.show(args.show, truncate=60)
    return int(
        "status" in result_df.columns
        and not result_df.filter("status = 'failed'").isEmpty()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Daily market data jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        command = subparsers.add_parser(
            name, help=summary(job).replace("%", "%%"), description=inspect.getdoc(job)
        )
        command.set_defaults(job=job)
        command.add_argument("--data", required=True, help="folder of input tables")
        command.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        command.add_argument(
            "--spark-log-level",
            default="ERROR",
            help="how much Spark itself logs; default: ERROR",
        )
        command.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        for parameter in _get_optional_parameters(job):
            _add_parameter(command, parameter)
    return parser


def get_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Convert parsed CLI arguments to job keyword arguments. Omitted options keep the job's defaults."""
    provided, kwargs = vars(args), {}
    for parameter in _get_optional_parameters(args.job):
        if parameter.annotation is Strategy:
            overrides = {
                field.name: provided[field.name]
                for field in fields(Strategy)
                if field.name in provided
            }
            kwargs[parameter.name] = replace(parameter.default, **overrides)
        elif parameter.name == "trainers" and "trainers" in provided:
            kwargs["trainers"] = dict(provided["trainers"])
        elif parameter.name in provided:
            kwargs[parameter.name] = provided[parameter.name]
    return kwargs


def _get_optional_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
    ]


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    base_kwargs = {"dest": parameter.name, "default": argparse.SUPPRESS}
    if parameter.name == "warehouse_dir":
        command.add_argument(
            "--warehouse",
            help="folder of stored tables; default: new scratch space",
            **base_kwargs,
        )
    elif parameter.name == "trainer":
        command.add_argument(
            "--trainer", type=_resolve_trainer, help=_TRAINER_HELP, **base_kwargs
        )
    elif parameter.name == "trainers":
        command.add_argument(
            "--trainers",
            nargs="+",
            type=_resolve_named_trainer,
            help=_TRAINER_HELP,
            **base_kwargs,
        )
    elif parameter.annotation is ModelSpec:
        boosted = parameter.default.boosted()
        command.add_argument(
            "--boosted",
            action="store_const",
            const=boosted,
            help="use boosted trees",
            **base_kwargs,
        )
    elif parameter.annotation is Strategy:
        for field in fields(Strategy):
            _add_option(
                command, field.name, field.type, getattr(parameter.default, field.name)
            )
    else:
        _add_option(command, parameter.name, parameter.annotation, parameter.default)


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    if isinstance(annotation, UnionType):
        annotation = next(
            member for member in get_args(annotation) if member is not NoneType
        )
    if annotation is bool:
        parse_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is Sequence:
        parse_kwargs = {
            "nargs": "+",
            "type": _ARGUMENT_PARSERS[get_args(annotation)[0]],
        }
    else:
        parse_kwargs = {"type": _ARGUMENT_PARSERS[annotation]}
    flag = "--" + name.replace("_", "-")
    command.add_argument(
        flag, default=argparse.SUPPRESS, help=f"default: {default}", **parse_kwargs
    )


def _resolve_trainer(reference: str) -> Trainer:
    try:
        return SIMPLE_TRAINERS.get(reference) or resolve_name(reference)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"there is no trainer {reference}: {error}"
        ) from error


def _resolve_named_trainer(reference: str) -> tuple[str, Trainer]:
    return reference.rpartition(":")[2], _resolve_trainer(reference)
