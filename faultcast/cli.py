"""The command line: ``python -m faultcast COMMAND ...``, locally or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from faultcast.errors import FaultcastError, InvalidInputError
from faultcast.operators.imputation import BY_RESOURCE, MEDIAN_ONLY
from faultcast.plans import (
    alerting,
    ingestion,
    monitoring,
    preparation,
    scoring,
    sharing,
    training,
)
from faultcast.session import build_session
from faultcast.settings import PRESETS, SUSTAIN, TrainingSettings
from faultcast.sources.alert_state import list_published_files
from faultcast.sources.models import load_model
from faultcast.sources.samples import SamplePath, read_deliveries, read_hosts
from faultcast.sources.store import Store
from faultcast.sources.tables import get_schema_ddl
from faultcast.streaming.alerts import start_alert_state
from faultcast.streaming.onsets import start_event_counter, start_transitions
from faultcast.streaming.retraining import DAILY, Schedule, start_retraining
from faultcast.streaming.runner import read_landing_stream
from faultcast.streaming.samples import (
    start_bucket_means,
    start_ingestion,
    start_reporting_spans,
)
from faultcast.streaming.scoring import start_scoring

_PATH_OPTIONS = {
    "samples": "a .parquet table, or text files with the header fields timestamp_utc, instance, metric and value",
    "files": "a folder of export files, or a .parquet table of deliveries",
    "output": "the folder for the command's tables; those of an earlier run are replaced",
    "model": "the folder of the model",
    "results": "the folder of the scores, events and last state",
    "counters": "the folder in which the event counters are kept between runs",
    "published": "the folder of the Prometheus text",
    "cycle": "the folder of the cycle's samples, results, counters and Prometheus text",
    "landing": "the folder in which new Parquet files appear",
    "store": "the folder of the job's tables and progress",
}
_SCHEDULE_OPTIONS = {
    "every_days": "days between two models, for the job retrained-scores",
    "history_days": "days that each model learns from",
    "settle_days": "days between a model's history and its first day, in which late samples can arrive",
}
# Each streaming job with the table whose rows it reads.
_STREAMS = {
    "samples": ("export_files", start_ingestion),
    "bucket-means": ("metric_samples", start_bucket_means),
    "reporting-spans": ("metric_samples", start_reporting_spans),
    "scores": ("metric_samples", start_scoring),
    "retrained-scores": ("metric_samples", start_retraining),
    "alert-state": ("score_log", start_alert_state),
    "event-counter": ("score_log", start_event_counter),
    "transitions": ("score_log", start_transitions),
}


def ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load export files of mixed layouts into a typed sample table."""
    ingestion.run_ingestion(read_deliveries(spark, arguments.files), arguments.output)


def clean(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Split samples into a kept and a rejected table."""
    preparation.run_cleaning(spark, _build_sample_path(arguments), arguments.output)


def explore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Summarise the readings, and list the metrics and instances."""
    preparation.run_exploration(
        spark, _build_sample_path(arguments), arguments.output
    ).orderBy("metric").show()


def prepare(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Turn samples into regular, imputed series."""
    rules = MEDIAN_ONLY if arguments.median_only else BY_RESOURCE
    preparation.run_preparation(
        spark,
        _build_sample_path(arguments),
        arguments.output,
        rules,
        not arguments.estimate_medians,
    )


def pseudonymize(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the samples and the healthy list under generic names, for sharing."""
    sharing.run_pseudonymization(
        spark,
        _build_sample_path(arguments),
        _load_hosts(spark, arguments),
        arguments.output,
    )


def train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Learn a detector from healthy hosts and save it."""
    chosen = {
        field.name: getattr(arguments, field.name) for field in fields(TrainingSettings)
    }
    settings = replace(
        PRESETS[arguments.preset],
        **{name: value for name, value in chosen.items() if value is not None},
    )
    training.run_training(
        spark,
        _build_sample_path(arguments),
        _load_hosts(spark, arguments),
        arguments.model,
        settings,
    )


def score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score samples with a saved detector, and write scores, events and last state."""
    scoring.run_scoring(
        spark,
        _build_sample_path(arguments),
        arguments.model,
        arguments.results,
        _build_scoring_settings(arguments),
    )


def alert(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Count new alerts in the scoring results and publish the Prometheus text."""
    alerting.run_alerting(
        spark, arguments.results, arguments.counters, arguments.published
    )


def monitor(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add each day's export files to the samples, score and alert, resuming where the cycle last stopped."""
    counters = (
        spark.read.parquet(arguments.counters_table)
        if arguments.counters_table
        else None
    )
    inputs = _build_sample_path(arguments), read_deliveries(spark, arguments.files)
    monitoring.run_monitoring(
        spark,
        *inputs,
        arguments.model,
        arguments.cycle,
        counters,
        _build_scoring_settings(arguments),
    )


def published(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List, in order, the files of the newest published text."""
    print(*list_published_files(spark, arguments.published), sep="\n")


def stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder, resuming where it last stopped."""
    table, start = _STREAMS[arguments.job]
    needs = {}
    if start is start_scoring:
        if not arguments.model:
            raise InvalidInputError("This job needs --model.")
        needs["detector"] = load_model(spark, arguments.model)
    if start is start_retraining:
        needs["hosts"] = read_hosts(spark, _load_hosts(spark, arguments))
        needs["schedule"] = Schedule(
            **{name: getattr(arguments, name) for name in _SCHEDULE_OPTIONS}
        )
    rows = read_landing_stream(
        spark, arguments.landing, get_schema_ddl(table), arguments.max_batch_bytes
    )
    start(
        rows, folder=arguments.store, every=arguments.every, **needs
    ).awaitTermination()


def obsolete(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the folders that a store no longer uses, which can be removed once their readers have finished."""
    for folder in Store(spark, arguments.store).obsolete_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="faultcast",
        description="Early warning of server failures from their metrics.",
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; by default, what spark-submit names",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(path, help=_PATH_OPTIONS[path])
        if "samples" in paths:
            options.add_argument(
                "--sep", default=";", help="the field separator of sample files"
            )
            options.add_argument(
                "--time-pattern",
                help='how times are written if not in ISO 8601: "yyyy/MM/dd HH:mm"',
            )
        return options

    command(ingest, "files", "output")
    command(clean, "samples", "output")
    command(explore, "samples", "output")
    _add_host_options(command(pseudonymize, "samples", "output"))

    options = command(prepare, "samples", "output")
    options.add_argument(
        "--median-only",
        action="store_true",
        help="fill every gap with the fleet's median",
    )
    options.add_argument(
        "--estimate-medians",
        action="store_true",
        help="estimate the fleet's medians in one pass",
    )

    options = command(train, "samples", "model")
    _add_host_options(options)
    options.add_argument(
        "--preset",
        choices=PRESETS,
        default="validated",
        help="the settings that the options below alter",
    )
    for field in fields(TrainingSettings):
        options.add_argument(
            "--" + field.name.replace("_", "-"),
            type=float if field.name == "percentile" else int,
        )

    _add_scoring_options(command(score, "samples", "model", "results"))
    command(alert, "results", "counters", "published")
    command(published, "published")

    options = command(monitor, "samples", "files", "model", "cycle")
    options.add_argument(
        "--counters-table",
        help="a Parquet table of the event counters that a new cycle starts from",
    )
    _add_scoring_options(options)

    options = command(stream, "landing", "store")
    options.add_argument(
        "--job", required=True, choices=_STREAMS, help="the table to keep current"
    )
    options.add_argument(
        "--every",
        help='an interval such as "15 minutes"; by default, catch up and stop',
    )
    options.add_argument(
        "--max-batch-bytes", type=int, help="work off a backlog in batches of this size"
    )
    options.add_argument("--model", help="the folder of the model, for the job scores")
    for name, meaning in _SCHEDULE_OPTIONS.items():
        options.add_argument(
            "--" + name.replace("_", "-"),
            type=int,
            default=getattr(DAILY, name),
            help=meaning,
        )
    _add_host_options(options)
    command(obsolete, "store")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("faultcast").setLevel(logging.INFO)
    try:
        arguments.run(
            SparkSession.getActiveSession() or build_session(arguments.master),
            arguments,
        )
    except (FaultcastError, AnalysisException) as error:
        print(f"faultcast: {error}", file=sys.stderr)
        return 1
    return 0


def _add_scoring_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--window", type=int, help="buckets per feature window; by default, the model's"
    )
    options.add_argument(
        "--sustain",
        type=int,
        default=SUSTAIN,
        help="anomalous buckets in a row that make an alert",
    )
    options.add_argument(
        "--drop-warmup",
        action="store_true",
        help="leave out buckets whose window is not full",
    )
    options.add_argument(
        "--blame-by-training",
        action="store_true",
        help="explain scores against the training means",
    )


def _build_scoring_settings(arguments: argparse.Namespace) -> scoring.ScoringSettings:
    return scoring.ScoringSettings(
        *(getattr(arguments, field.name) for field in fields(scoring.ScoringSettings))
    )


def _add_host_options(options: argparse.ArgumentParser) -> None:
    healthy = options.add_mutually_exclusive_group()
    healthy.add_argument(
        "--host",
        action="append",
        help="a healthy host, without port; repeatable; by default all are",
    )
    healthy.add_argument(
        "--hosts-table", help="a Parquet table of healthy hosts, with the column ip"
    )


def _load_hosts(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame | list[str] | None:
    return (
        spark.read.parquet(arguments.hosts_table)
        if arguments.hosts_table
        else arguments.host
    )


def _build_sample_path(arguments: argparse.Namespace) -> SamplePath:
    return SamplePath(arguments.samples, arguments.sep, arguments.time_pattern)
