"""Command-line interface to list jobs, run a job, or train and apply a classifier on any table."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from kerbstone.operators.classifier import Classifier
from kerbstone.plans import (
    cleaning,
    evaluation,
    features,
    ingest,
    models,
    profiling,
    roads,
    routes,
    sampling,
    scoring,
)
from kerbstone.plans.classification import Task, classify
from kerbstone.session import build_session
from kerbstone.sources.tables import Outputs, StoredTable
from kerbstone.streaming import predictions as prediction_streams
from kerbstone.streaming import roads as road_streams
from kerbstone.streaming import scene as scene_streams
from kerbstone.streaming import workbooks as workbook_streams
from kerbstone.streaming.feeds import Feed

_BATCH_MODULES = (
    ingest,
    cleaning,
    profiling,
    features,
    sampling,
    models,
    scoring,
    evaluation,
    roads,
    routes,
)
_STREAM_MODULES = (workbook_streams, scene_streams, prediction_streams, road_streams)
_RUN_ID_HELP = "name of a training run; repeating it continues that run instead of starting a new one"


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return discover_jobs(*_BATCH_MODULES, *_STREAM_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take a ``data_dir`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    outputs = Outputs(build_session(options.master), options.output)
    options.action(options, outputs).show(truncate=40)
    print(f"Stored in {outputs.folder}")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--output", required=True, help="folder for the results")
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    common_parser.add_argument(
        "--aliases",
        type=_read_json,
        help="JSON file that maps headers to the columns they stand for",
    )
    table_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    table_parser.add_argument("--table", required=True, help="input file or folder")
    table_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "xlsx"]
    )

    parser = argparse.ArgumentParser(prog="kerbstone", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument("--data", default=".", help="folder of the input tables")
    run_parser.add_argument(
        "--workbooks",
        dest="workbook_dir",
        help="for a job that loads spreadsheets: a file or folder",
    )
    run_parser.add_argument(
        "--feed",
        help="for a stream: the folder that files arrive in; by default its table is replayed",
    )
    run_parser.add_argument(
        "--interval", help="keep watching the feed at this interval, such as '1 minute'"
    )
    run_parser.add_argument("--run-id", help=_RUN_ID_HELP)
    run_parser.add_argument(
        "--exact-neighbors",
        action=argparse.BooleanOptionalAction,
        help="how SMOTE finds neighbours",
    )
    run_parser.set_defaults(action=_run)

    train_parser = subparsers.add_parser(
        "classify",
        parents=[table_parser],
        help="train, grade and save a classifier on any table",
    )
    train_parser.add_argument(
        "--config",
        required=True,
        help="JSON file with the method, keys, label and column rules",
    )
    train_parser.add_argument("--run-id", help=_RUN_ID_HELP)
    train_parser.set_defaults(action=_classify)

    score_parser = subparsers.add_parser(
        "score", parents=[table_parser], help="apply a saved classifier to raw rows"
    )
    score_parser.add_argument(
        "--model", required=True, help="the 'model' folder of a training job's output"
    )
    score_parser.set_defaults(action=_score)
    return parser


def _run(options: argparse.Namespace, outputs: Outputs) -> DataFrame:
    job = get_all_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    if options.interval and not options.feed:
        raise SystemExit("--interval needs --feed.")
    feed = options.feed and Feed(options.feed, interval=options.interval)
    cli_args = {
        name: getattr(options, name)
        for name in ("run_id", "workbook_dir", "aliases", "exact_neighbors")
    }
    cli_args["feed"] = feed
    job_kwargs = {name: value for name, value in cli_args.items() if value is not None}
    if unsupported := sorted(set(job_kwargs) - set(job_params)):
        raise SystemExit(f"{options.job} takes no {' or '.join(unsupported)}.")
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = outputs.folder
    return outputs.write("result", job(outputs.spark, options.data, **job_kwargs))


def _classify(options: argparse.Namespace, outputs: Outputs) -> DataFrame:
    task = Task.from_config(_read_json(options.config))
    input_df = ingest.load_table(
        options.table, options.format, outputs, options.aliases
    )
    classify(input_df, task, Outputs(outputs.spark, outputs.folder, options.run_id))
    return outputs.read("test_scores")


def _score(options: argparse.Namespace, outputs: Outputs) -> DataFrame:
    version_dirs = StoredTable(outputs.spark, options.model).folders()
    if not version_dirs:
        raise SystemExit(f"No finished model in {options.model}.")
    model = Classifier.load(outputs.spark, version_dirs[0])
    input_df = ingest.load_table(
        options.table, options.format, outputs, options.aliases
    )
    return outputs.write("scores", model.score(input_df))


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))
