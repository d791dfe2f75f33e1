"""CLI with one subcommand per job. Job directories map to positional arguments and keyword parameters to options."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.plans.calibration import calibrate_model
from loanloom.plans.drift import check_category_drift, check_drift, check_history_drift
from loanloom.plans.end_to_end import STAGES, run_stages
from loanloom.plans.evaluation import evaluate_history_model, report_live_performance
from loanloom.plans.extract_load import load_extracts
from loanloom.plans.feature_store import build_feature_store
from loanloom.plans.retraining import retrain_if_drifted
from loanloom.plans.scoring import score_applicants, score_requests, validate_requests
from loanloom.plans.store_refresh import refresh_feature_store
from loanloom.plans.training import describe_model, train_model
from loanloom.plans.training_table import (
    build_training_table,
    save_medians,
    save_vocabulary,
)
from loanloom.queries import (
    evaluation,
    history,
    monitoring,
    preparation,
    scoring,
    training,
)
from loanloom.session import start_session
from loanloom.sources.storage import overwrite_table
from loanloom.streaming.drift import start_drift_monitor
from loanloom.streaming.payments import start_payment_features
from loanloom.streaming.requests import (
    start_daily_totals,
    start_history_lookup,
    start_history_monitor,
    start_scoring,
)

QUERIES = {
    name: query
    for module in (history, preparation, training, scoring, evaluation, monitoring)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, *, save_to: str | None = None
) -> DataFrame:
    """Run a predefined query on a data directory. If ``save_to`` is set, overwrite that table with the full result."""
    result = QUERIES[name](spark, data_dir)
    return overwrite_table(result, save_to) if save_to else result


COMMANDS: dict[str, Callable] = {
    "load-extracts": load_extracts,
    "build-features": build_feature_store,
    "refresh-features": refresh_feature_store,
    "build-training-table": build_training_table,
    "fit-medians": save_medians,
    "fit-vocabulary": save_vocabulary,
    "train": train_model,
    "model-info": describe_model,
    "evaluate-history-model": evaluate_history_model,
    "calibrate": calibrate_model,
    "validate": validate_requests,
    "score": score_requests,
    "score-applicants": score_applicants,
    "check-drift": check_drift,
    "check-category-drift": check_category_drift,
    "check-history-drift": check_history_drift,
    "live-performance": report_live_performance,
    "retrain": retrain_if_drifted,
    "run": run_stages,
    "stream-scoring": start_scoring,
    "stream-history": start_history_lookup,
    "stream-history-monitor": start_history_monitor,
    "stream-daily-totals": start_daily_totals,
    "stream-payments": start_payment_features,
    "stream-drift": start_drift_monitor,
    "query": run_query,
}

# argparse settings for arguments whose type cannot be inferred from a default value.
_ARGUMENT_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "stages": {"choices": STAGES, "nargs": "+"},
    "trained_on": {"type": date.fromisoformat},
    "max_files": {"type": int},
}
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = COMMANDS[args["command"]]
    job_kwargs = {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                name: args[name] for name in dataclasses.asdict(parameter.default)
            }
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **fields
            )
        else:
            job_kwargs[parameter.name] = args[parameter.name]
    _handle_result(job(start_session(args["master"]), **job_kwargs))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Loan-default jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition(".")[0], description=description
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, **_ARGUMENT_OPTIONS.get(parameter.name, {})
                )
            elif dataclasses.is_dataclass(parameter.default):
                for field, default in dataclasses.asdict(parameter.default).items():
                    _add_option(subparser, field, default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": "store_true"}
    elif isinstance(default, int | float):
        kwargs = {"type": type(default), "help": "default: %(default)s"}
    else:
        kwargs = _ARGUMENT_OPTIONS.get(name, {})
    parser.add_argument(f"--{name.replace('_', '-')}", default=default, **kwargs)


def _handle_result(result: object) -> None:
    """Await a streaming query, show the first rows of a DataFrame, or print a report as JSON."""
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif result is not None:
        print(
            json.dumps(
                result._asdict() if isinstance(result, tuple) else result, default=str
            )
        )
