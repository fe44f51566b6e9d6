"""Run a named query from the command line or with ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pitchlake.plans.warehouse import TABLES
from pitchlake.queries import named_queries
from pitchlake.sources.store import publish

# Per-query predicates that select the report rows indicating a failed check.
_FAILURE_CONDITIONS = {
    "daily_run": "status = 'failed'",
    "delivery_to_dashboard": "status = 'failed'",
    "warehouse_build": "status = 'failed'",
    "dq_suite": "NOT passed",
    "dq_fact_grain": "NOT passed",
    "staging_contract": "NOT passed",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the query. Return 1 if it reports a failed check, so schedulers can detect it, else 0."""
    args = _build_parser().parse_args(argv)
    query = named_queries()[args.query]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pitchlake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"pitchlake {args.query}")
    spark = builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()

    parameters = inspect.signature(query).parameters
    result = query(
        spark,
        **{name: value for name, value in vars(args).items() if name in parameters},
    )
    if args.save_to:
        result = publish(args.save_to, args.query, result)
    result.show(args.show, truncate=40)

    failed = (
        args.query in _FAILURE_CONDITIONS
        and not result.filter(_FAILURE_CONDITIONS[args.query]).isEmpty()
    )
    return int(failed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchlake", description=__doc__)
    commands = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in named_queries().items():
        command = commands.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "data_dir", help="the input tables, or an earlier job's output folder"
        )
        parameters = inspect.signature(query).parameters
        if "output_dir" in parameters:
            command.add_argument(
                "output_dir", help="the folder that the job publishes to"
            )
        for option, nargs in (("table", None), ("tables", "+")):
            if option in parameters:
                default = parameters[option].default
                command.add_argument(
                    f"--{option}", nargs=nargs, choices=TABLES, default=default
                )
        command.add_argument(
            "--save-to", metavar="DIR", help="also publish the result in DIR"
        )
        command.add_argument(
            "--show", type=int, default=25, metavar="N", help="rows to print"
        )
        command.add_argument(
            "--spark-ui", action="store_true", help="serve Spark's web page"
        )
    return parser
