"""Command-line interface: run a job by name, fetch the price feed, run a stream, or query a warehouse with SQL."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.catalog import discover_queries
from fundloom.plans.warehouse.load import Warehouse
from fundloom.session import build_session, local_session
from fundloom.sources.feed_client import land_payloads
from fundloom.sources.raw_folder import RawFolder
from fundloom.sources.streams import read_stream
from fundloom.streaming.prices import DailyNavStream, FeedHealthStream, FeedPriceStream
from fundloom.streaming.transactions import RedemptionAlertStream, TransactionStream

STREAMS = {
    "daily_nav": DailyNavStream,
    "feed_prices": FeedPriceStream,
    "feed_health": FeedHealthStream,
    "transactions": TransactionStream,
    "redemption_alerts": RedemptionAlertStream,
}

# argparse options for each command parameter, keyed by parameter name.
_PARAMETERS = {
    "data_dir": {"help": "the folder with the raw datasets"},
    "csv_folder": {
        "help": "a folder of CSV files to read instead of the delivered ones"
    },
    "processed": {"help": "the folder for cleaned datasets and summaries"},
    "warehouse": {"help": "the folder of the star schema"},
    "output": {"help": "the folder for exported files"},
    "folder": {"help": "the folder for the stream's tables and checkpoint"},
    "overrides": {
        "help": 'the columns of roles, as in \'{"nav_history.nav": "Close"}\'',
        "type": json.loads,
    },
    "cutoff": {
        "help": "the month end up to which the model learns",
        "type": date.fromisoformat,
    },
    "statement": {"help": "a Spark SQL query over the six tables"},
    "url": {"help": "the feed's address, with {code} in place of the scheme code"},
    "stream": {"choices": STREAMS},
    "every": {"help": "the time between batches, such as '5 minutes'"},
}


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a SQL query against a loaded warehouse."""
    Warehouse(spark, warehouse).open_to_sql()
    return spark.sql(statement)


def fetch(spark: SparkSession, data_dir: str, url: str) -> DataFrame:
    """Fetch and land the price feed for every listed scheme, then count all fetches to date by HTTP status."""
    raw_folder = RawFolder(spark, data_dir)
    land_payloads(raw_folder.schemes(), url, raw_folder.table_path("nav_payloads"))
    return raw_folder.payloads().groupBy("http_status").count()


def follow(
    spark: SparkSession,
    stream: str,
    data_dir: str,
    folder: str,
    every: str = "1 minute",
) -> DataFrame:
    """Run a streaming job, updating its tables until it is stopped."""
    job = STREAMS[stream](spark, folder)
    job.start(
        read_stream(RawFolder(spark, data_dir), job.source), processingTime=every
    ).awaitTermination()
    return job.result()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="fundloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in {
        **discover_queries(),
        "sql": sql,
        "fetch": fetch,
        "follow": follow,
    }.items():
        _add_command(subparsers, name, function)
    return parser


def _add_command(subparsers, name: str, function: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    command.set_defaults(function=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **_PARAMETERS[parameter.name])
        else:
            command.add_argument(
                f"--{parameter.name}",
                default=parameter.default,
                **_PARAMETERS[parameter.name],
            )
    command.add_argument(
        "--cores",
        metavar="N",
        type=int,
        help="run on this machine, tuned for small data",
    )
    command.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    command.add_argument(
        "--show",
        metavar="N",
        type=int,
        default=20,
        help="rows to print if not saving (default 20)",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and save or print its result."""
    args = vars(build_parser().parse_args(argv))
    function, cores, save_path, num_rows = (
        args.pop(name) for name in ("function", "cores", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    result_df = function(local_session(cores) if cores else build_session(), **args)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)
