"""Command-line interface to list queries, run a query, or run a single pipeline stage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from panelcast.jobs.stages import STAGES, run_stage
from panelcast.plans import (
    evaluation,
    features,
    ingest,
    live,
    models,
    profiles,
    quality,
    streams,
)
from panelcast.session import build_session
from panelcast.sources.workspace import Workspace

QUERY_MODULES = [ingest, quality, features, profiles, models, evaluation, live, streams]
QUERY_OPTIONS = ["output_dir", "threshold", "model", "batch_bytes"]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and what they do")

    run_parser = subparsers.add_parser(
        "run", help="run a query and show the first rows of its result"
    )
    run_parser.add_argument("name", choices=discover_queries(), metavar="QUERY")
    run_parser.add_argument(
        "--threshold", type=float, help="decision threshold, from 0.10 to 0.90"
    )
    run_parser.add_argument(
        "--model", help="logistic, forest, boosting, or production as tuning chose it"
    )
    run_parser.add_argument(
        "--batch-bytes", type=int, help="input that a stream takes per micro-batch"
    )
    run_parser.add_argument(
        "--save", metavar="DIR", help="write the whole result to this new folder"
    )

    stage_parser = subparsers.add_parser(
        "stage", help="run one stage of run_all_stages from stored inputs"
    )
    stage_parser.add_argument("name", choices=STAGES)

    for subparser in (run_parser, stage_parser):
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output-dir",
            required=subparser is stage_parser,
            help="folder for stored tables and models",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)

    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
    elif args.command == "stage":
        run_stage(args.name, args.data_dir, Workspace(build_session(), args.output_dir))
    else:
        query = discover_queries()[args.name]
        raw_options = {name: getattr(args, name) for name in QUERY_OPTIONS}
        options = {
            name: value for name, value in raw_options.items() if value is not None
        }
        for name in options.keys() - inspect.signature(query).parameters.keys():
            parser.error(f"{args.name} takes no --{name.replace('_', '-')}")
        spark = build_session()
        result = query(spark, args.data_dir, **options)
        if args.save:
            result.write.parquet(args.save)
            result = spark.read.parquet(args.save)
        result.show(truncate=False)
