"""Summaries of flagged scores, for dashboards and triage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
)

from faultcast.functions.labels import resource_class, severity_label
from faultcast.functions.timeline import utc_day
from faultcast.operators.flags import sustained_events


def count_anomalies(flagged_df: DataFrame) -> DataFrame:
    """Count rows, sustained events and distinct servers by anomaly flag, resource and severity."""
    return flagged_df.groupBy(
        "is_anomaly",
        resource_class("dominant_metric").alias("resource"),
        severity_label(col("anomaly_score")).alias("severity"),
    ).agg(
        count("*").alias("n_rows"),
        count_if("is_sustained").alias("n_events"),
        count_distinct("server").alias("n_servers"),
    )


def build_fleet_timeline(flagged_df: DataFrame) -> DataFrame:
    """Count scored, anomalous, alerting and newly alerting servers per time bucket, with the mean and max score."""
    return flagged_df.groupBy("t15").agg(
        count("*").alias("n_servers"),
        count_if("is_anomaly").alias("n_anomalous"),
        count_if("is_sustained").alias("n_sustained"),
        count_if("is_onset").alias("n_onsets"),
        avg("anomaly_score").alias("mean_score"),
        F.max("anomaly_score").alias("max_score"),
    )


def get_top_servers(flagged_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` servers per UTC day by sustained event count, breaking ties by higher peak, then name."""
    rank_window = Window.partitionBy("utc_day").orderBy(
        desc("n_sustained"), desc("peak_score"), "server"
    )
    return (
        sustained_events(flagged_df)
        .groupBy(utc_day("t15").alias("utc_day"), "server")
        .agg(
            count("*").alias("n_sustained"), F.max("anomaly_score").alias("peak_score")
        )
        .select(
            "utc_day",
            row_number().over(rank_window).alias("place"),
            "server",
            "n_sustained",
            "peak_score",
        )
        .filter(col("place") <= n)
    )
