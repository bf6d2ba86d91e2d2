"""Command-line interface. See ``python -m lintel --help``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lintel.plans.refresh import STAGES, RefreshPipeline
from lintel.plans.rules import CleaningRules
from lintel.plans.training import HIST_BOOSTING
from lintel.plans.valuation import MODEL_KINDS, Valuer
from lintel.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating a session if needed."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lintel").setLevel(logging.INFO)
    arguments.run(SparkSession.builder.appName("lintel").getOrCreate(), arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lintel", description="Clean listings and model their prices."
    )
    subparsers = parser.add_subparsers(required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", help="build tables and models from a CSV export"
    )
    refresh_parser.add_argument("export", help="a CSV file, or a folder of them")
    refresh_parser.add_argument("output", help="the folder for all tables and models")
    stage_group = refresh_parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="the last stage"
    )
    stage_group.add_argument(
        "--only", choices=STAGES, help="run this stage again, and no other"
    )
    refresh_parser.add_argument(
        "--csv-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's CSV reader, such as: multiLine true",
    )
    refresh_parser.add_argument(
        "--rank-error", type=float, default=0.0, help="approximate the price cut"
    )
    refresh_parser.set_defaults(run=_run_refresh)

    value_parser = subparsers.add_parser(
        "value", help="price new homes with a saved model"
    )
    value_parser.add_argument(
        "models", help="the folder of saved models, OUTPUT/training/models"
    )
    value_parser.add_argument("requests", help="a Parquet table of valuation requests")
    value_parser.add_argument("output", help="the Parquet table to write")
    value_parser.add_argument("--model", choices=MODEL_KINDS, default=HIST_BOOSTING)
    value_parser.set_defaults(run=_value)

    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job over a folder of input tables"
    )
    job_parser.add_argument(
        "job", type=_resolve_job, help="such as cleaning.cleaning_funnel"
    )
    job_parser.add_argument("data_dir", help="the folder of input tables")
    job_parser.add_argument(
        "output", help="the folder for the job's tables and its result"
    )
    job_parser.set_defaults(run=_run_job)
    return parser


def _resolve_job(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(
            importlib.import_module(f"lintel.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"lintel.queries has no job {name}") from error


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    rules = CleaningRules(rank_error=arguments.rank_error)
    pipeline = RefreshPipeline(
        spark, arguments.export, arguments.output, dict(arguments.csv_option), rules
    )
    if arguments.only:
        pipeline.run_stage(arguments.only)
    else:
        pipeline.run(arguments.through)


def _value(spark: SparkSession, arguments: argparse.Namespace) -> None:
    valuer = Valuer.load(spark, arguments.models, arguments.model)
    requests = spark.read.parquet(arguments.requests).distinct()
    write_table(valuer.value(requests), arguments.output).report()


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    accepts_output = "output" in inspect.signature(arguments.job).parameters
    job_kwargs = {"output": arguments.output} if accepts_output else {}
    result = arguments.job(spark, arguments.data_dir, **job_kwargs)
    write_table(result, f"{arguments.output}/result").report()
