"""Command-line interface: one subcommand per plan, plus ``follow`` (streaming) and ``compact``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import (
    drift,
    features,
    indicators,
    monitoring,
    news,
    prices,
    sentiment,
    serving,
    streams,
    training,
)
from tickerloom.plans.context import Inputs
from tickerloom.runtime.session import build_session
from tickerloom.storage.dataset import read_table
from tickerloom.storage.store import Store
from tickerloom.streaming.indicators import start_indicators
from tickerloom.streaming.ingest import start_news_load, start_price_load
from tickerloom.streaming.quality import start_quality_monitor
from tickerloom.streaming.requests import start_answering
from tickerloom.streaming.sentiment import start_daily_sentiment, start_wire_sentiment

_PLAN_MODULES = (
    prices,
    news,
    indicators,
    sentiment,
    features,
    training,
    serving,
    monitoring,
    drift,
    streams,
)
_STREAMS = {
    "price_load": start_price_load,
    "news_load": start_news_load,
    "daily_sentiment": start_daily_sentiment,
    "wire_sentiment": start_wire_sentiment,
    "indicators": start_indicators,
    "answers": start_answering,
    "quality": start_quality_monitor,
}
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str: str,
}


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def follow(
    spark: SparkSession,
    stream: str,
    store_dir: str,
    landing: Sequence[str],
    data_dir: str | None = None,
    sentiment_model: str | None = None,
    every: str | None = None,
) -> None:
    """Run a stream on its landing directories until caught up, or indefinitely with --every."""
    start_stream = _STREAMS[stream]
    data_dir = data_dir or store_dir
    parameters = inspect.signature(start_stream).parameters
    inputs = []
    if "assets" in parameters:
        inputs.append(read_table(spark, data_dir, "assets"))
    if "scorer" in parameters:
        inputs.append(Inputs(spark, data_dir, store_dir, sentiment_model).scorer())
    start_stream(
        Store(spark, store_dir), *inputs, *landing, every=every
    ).awaitTermination()


def compact(spark: SparkSession, store_dir: str, tables: Sequence[str] = ()) -> None:
    """Compact the given tables (all by default) and print the obsolete directories."""
    store = Store(spark, store_dir)
    for name in tables or store.tables:
        for obsolete_dir in store.tables[name].compact():
            print(obsolete_dir)


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter as a positional argument if it is required, otherwise as an option."""
    arg_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    kwargs = {
        "type": _PARSERS[arg_type],
        "choices": _STREAMS if parameter.name == "stream" else None,
    }
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is inspect.Parameter.empty:
        command.add_argument(parameter.name, **kwargs)
        return
    default = (
        datetime.now(UTC).date() if parameter.name == "today" else parameter.default
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    command.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    plans = get_all_plans()
    for function in (*plans.values(), follow, compact):
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        command = commands.add_parser(
            function.__name__, help=summary, description=description
        )
        command.set_defaults(function=function, output=None)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(command, parameter)
        if function.__name__ in plans:
            command.add_argument(
                "--output", help="new folder for the result, as Parquet"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Write a plan's result to ``--output`` if set, or show its first rows."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    master, function, output = (
        arguments.pop(name) for name in ("master", "function", "output")
    )
    spark_conf = dict(setting.split("=", 1) for setting in arguments.pop("conf"))
    result = function(build_session(master, spark_conf), **arguments)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show()
