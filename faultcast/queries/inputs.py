"""Readers for the query input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultcast.sources.tables import read_table


def read_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fleet's raw metric samples as exported, with all columns as strings."""
    return read_table(spark, data_dir, "metric_samples")


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export files containing newer samples, one row per delivery."""
    return read_table(spark, data_dir, "export_files")


def read_healthy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained list of healthy baseline hosts."""
    return read_table(spark, data_dir, "baseline_hosts")


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incidents recorded by operators."""
    return read_table(spark, data_dir, "incidents")


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the output of previous scoring runs, including duplicate, late-arriving and rescored rows."""
    return read_table(spark, data_dir, "score_log")
