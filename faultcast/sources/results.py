"""Read and write the three CSV result sets that scoring produces and alerting consumes."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from faultcast.errors import MissingInputError
from faultcast.functions.timeline import format_utc
from faultcast.operators.flags import (
    SCORE_COLUMNS,
    STATE_COLUMNS,
    latest_state,
    sustained_events,
)
from faultcast.sources.files import Location
from faultcast.sources.tables import make_overwrite_writer
from faultcast.workspace import run_concurrently

_MANIFEST = "_RESULT_SETS"
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampFormat": _TIME_FORMAT,
    "timeZone": "UTC",
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Names may contain newlines and multiline CSV is not splittable, so cap the file size instead.
    "maxRecordsPerFile": 500_000,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}
# Use a null sentinel that never occurs in text, so empty names (written in quotes) are not read as null.
_READ_OPTIONS = {"nullValue": "\uffff", "multiLine": True, "mode": "FAILFAST"}


class Results(NamedTuple):
    """Scoring output: all scores, sustained anomalies and each server's latest state."""

    scores: DataFrame
    events: DataFrame
    last_state: DataFrame


def write_results(
    scores: DataFrame, folder: str, with_events: bool = True, compression: str = "none"
) -> None:
    """Overwrite ``scores``, ``events`` and ``last_state`` under ``folder``. Each write scans the score table once.

    The manifest is truncated first and lists the result sets only after all writes finish, so readers
    never mix output from different runs. Readers infer ``compression`` from the file extension.
    """
    result_sets = {"scores": scores, "last_state": latest_state(scores)}
    if with_events:
        result_sets["events"] = sustained_events(scores)
    write_actions = [
        _make_write_action(df, f"{folder}/{name}", compression)
        for name, df in result_sets.items()
    ]
    manifest = Location(scores.sparkSession, folder) / _MANIFEST
    manifest.write_text("", overwrite=True)
    run_concurrently(scores.sparkSession, *write_actions)
    manifest.write_text(" ".join(result_sets) + "\n", overwrite=True)


def read_results(spark: SparkSession, folder: str) -> Results:
    """Read a completed run's result sets with explicit schemas. Only ``events`` is optional; it defaults to empty."""
    scores = _read_csv(spark, f"{folder}/scores", SCORE_COLUMNS)
    last_state = _read_csv(spark, f"{folder}/last_state", STATE_COLUMNS)
    manifest = Location(spark, folder) / _MANIFEST
    manifest_text = manifest.read_text() if manifest.exists() else ""
    if not manifest_text.endswith("\n"):
        raise MissingInputError(
            f"The last scoring run into {folder} did not finish. Run scoring again."
        )
    has_events = (
        "events" in manifest_text.split()
        and Location(spark, f"{folder}/events").exists()
    )
    events = (
        _read_csv(spark, f"{folder}/events", SCORE_COLUMNS)
        if has_events
        else scores.limit(0)
    )
    return Results(scores, events, last_state)


def _make_write_action(
    df: DataFrame, path: str, compression: str
) -> Callable[[], None]:
    writer = make_overwrite_writer(df.withColumn("t15", format_utc("t15")), path)
    return partial(
        writer.options(**_CSV_OPTIONS, **_WRITE_OPTIONS).csv,
        path,
        compression=compression,
    )


def _read_csv(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    if not Location(spark, f"{path}/_SUCCESS").exists():
        raise MissingInputError(f"{path} is missing or incomplete. Run scoring first.")
    return (
        spark.read.options(**_CSV_OPTIONS, **_READ_OPTIONS)
        .schema(_schema_ddl(columns))
        .csv(path)
    )


def _schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} {SCORE_COLUMNS[column]}" for column in columns)
