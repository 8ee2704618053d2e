"""Jobs that clean and profile raw samples and resample them into regular time series."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    explode,
    map_from_entries,
    sort_array,
    struct,
)

from faultcast.functions.labels import host_of
from faultcast.functions.timeline import format_utc
from faultcast.operators.buckets import load_series
from faultcast.operators.cleaning import (
    clean,
    parse_samples,
    rejected_samples,
    valid_samples,
)
from faultcast.operators.imputation import BY_RESOURCE, FillRules, impute
from faultcast.operators.profiling import describe_values, get_distinct_values
from faultcast.operators.series import KEYS, Series, metric_map, preview, sort_series
from faultcast.sources.samples import (
    SampleSource,
    is_text,
    read_as_written,
    read_samples,
)
from faultcast.sources.tables import replace_table
from faultcast.workspace import checkpoints, materialize, step

log = logging.getLogger(__name__)


class CleanedSamples(NamedTuple):
    """Valid samples with typed columns, and rejected samples with their raw text and rejection reason."""

    kept: DataFrame
    rejected: DataFrame


def prepare_series(
    raw_samples: DataFrame,
    metrics: Sequence[str] | None = None,
    rules: FillRules = BY_RESOURCE,
    exact: bool = True,
) -> Series:
    """Resample and impute raw samples into regular, gap-free series for any number of ``metrics`` (default: all)."""
    return impute(load_series(raw_samples, metrics), rules, exact)


def build_processed_table(series: Series) -> DataFrame:
    """Return one row per instance and bucket, with its ``ip`` and a ``metrics`` map of original name to value."""
    if series.is_tall:
        entries = sort_array(collect_list(struct("metric", "value")))
        df = (
            series.long().groupBy(*KEYS).agg(map_from_entries(entries).alias("metrics"))
        )
    else:
        df = series.rows.withColumn("metrics", metric_map(series.metrics))
    return df.select(*KEYS, host_of("instance").alias("ip"), "metrics")


def unpivot_processed_table(processed: DataFrame) -> DataFrame:
    """Unpivot :func:`build_processed_table` output to ``instance``, ``t15``, ``metric``, ``ip`` and ``value``."""
    long_df = processed.select(*KEYS, "ip", explode("metrics").alias("metric", "value"))
    return long_df.select(*KEYS, "metric", "ip", "value")


def log_preview(series: Series) -> None:
    """Log the metric names and first rows of a series as a sanity check on the job's input."""
    if log.isEnabledFor(logging.INFO):
        rows = (
            preview(build_processed_table(series))
            .withColumn("t15", format_utc("t15"))
            .collect()
        )
        log.info("Prepared metrics: %s", sorted(rows[0].metrics) if rows else [])
        for row in rows:
            log.info("%s %s %s", row.instance, row.t15, row.metrics)


def run_preparation(
    spark: SparkSession,
    samples: SampleSource,
    output_folder: str,
    rules: FillRules = BY_RESOURCE,
    exact: bool = True,
    time_pattern: str | None = None,
) -> DataFrame:
    """Overwrite ``processed`` in ``output_folder``, sorted by instance and bucket, and return the written table."""
    with step(spark):
        raw_df = read_samples(spark, samples, time_pattern)
        # Samples are scanned twice, for metric names and for values. Materialize text input to parse it only once.
        if is_text(samples):
            raw_df = materialize(raw_df)
        with checkpoints():
            series = prepare_series(raw_df, rules=rules, exact=exact)
    log_preview(series)
    return replace_table(
        sort_series(build_processed_table(series)), output_folder, "processed"
    )


def run_cleaning(
    spark: SparkSession, samples: SampleSource, output_folder: str
) -> CleanedSamples:
    """Overwrite the ``kept`` and ``rejected`` tables in ``output_folder``. Together they cover every input row.

    The input is scanned once per table to avoid materializing a full copy, so it must be a stored table or files.
    """
    parsed_df = parse_samples(*read_as_written(spark, samples))
    return CleanedSamples(
        kept=replace_table(valid_samples(parsed_df), output_folder, "kept"),
        rejected=replace_table(rejected_samples(parsed_df), output_folder, "rejected"),
    )


def run_exploration(
    spark: SparkSession, samples: SampleSource, output_folder: str
) -> DataFrame:
    """Overwrite ``names`` (distinct metrics and instances) and ``summary`` in ``output_folder``; return the summary."""
    readings_df = materialize(clean(read_samples(spark, samples)).drop("timestamp_utc"))
    series_keys_df = materialize(readings_df.select("metric", "instance").distinct())
    replace_table(
        get_distinct_values(series_keys_df, series_keys_df.columns),
        output_folder,
        "names",
    )
    return replace_table(
        describe_values(readings_df, series_keys_df), output_folder, "summary"
    )
