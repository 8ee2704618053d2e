"""Data sharing job: export pseudonymized samples and baseline hosts that remain usable for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faultcast.functions.timeline import format_utc
from faultcast.operators.cleaning import SAMPLE_FIELDS, clean
from faultcast.operators.pseudonyms import build_pseudonym_mapping, pseudonymize_samples
from faultcast.sources.sample_files import write_metrics_csv
from faultcast.sources.samples import SampleSource, read_hosts, read_samples
from faultcast.sources.tables import replace_table
from faultcast.workspace import materialize_lookup, materialize


def run_pseudonymization(
    spark: SparkSession,
    samples: SampleSource,
    hosts: DataFrame | Sequence[str] | None,
    output_folder: str,
) -> DataFrame:
    """Overwrite the ``samples`` files and ``baseline_hosts`` table in ``output_folder``; return pseudonymized samples.

    Drops invalid samples, whose raw text could leak a host name, and baseline hosts with no samples. Metric
    names are unchanged, and the mapping is not exported. Pseudonyms are renumbered when the fleet changes,
    so ``baseline_hosts`` is truncated first: a failed run never leaves a stale host list with new samples.
    """
    valid_df = clean(read_samples(spark, samples))
    mapping_df = materialize(
        build_pseudonym_mapping(valid_df, read_hosts(spark, hosts))
    )
    baseline_hosts_df = (
        mapping_df.filter("is_baseline").selectExpr("new_ip AS ip").distinct()
    )
    pseudonymized_df = pseudonymize_samples(valid_df, materialize_lookup(mapping_df))
    replace_table(baseline_hosts_df.limit(0), output_folder, "baseline_hosts")
    formatted_df = pseudonymized_df.withColumn(
        "timestamp_utc", format_utc("timestamp_utc")
    ).select(*SAMPLE_FIELDS)
    write_metrics_csv(formatted_df, f"{output_folder}/samples")
    replace_table(baseline_hosts_df, output_folder, "baseline_hosts")
    return pseudonymized_df
