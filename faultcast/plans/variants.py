"""Alternatives to training a single detector on a manually maintained list of baseline hosts."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from faultcast.forest.fitting import (
    MIN_TRAINING_ROWS,
    fit_and_score_groups,
    fit_detector,
    fit_forest,
)
from faultcast.forest.model import Detector
from faultcast.functions.timeline import day_number
from faultcast.operators.baseline import keep_eligible
from faultcast.operators.buckets import load_series
from faultcast.operators.features import value_vectors, window_features
from faultcast.operators.flags import anomalous_rows
from faultcast.operators.imputation import fill_fleet_median
from faultcast.operators.quantiles import exact_percentiles
from faultcast.operators.series import KEYS
from faultcast.plans.preparation import prepare_series
from faultcast.plans.training import training_instances
from faultcast.settings import VALIDATED, TrainingSettings
from faultcast.sources.models import save_model
from faultcast.sources.tables import replace_table
from faultcast.workspace import run_concurrently, materialize, materialize_with_stats

log = logging.getLogger(__name__)

PER_SERVER = replace(VALIDATED, trees=100)
_GROUP_SCORE_COLUMNS = (*KEYS, "n_train", "anomaly_score", "threshold", "is_anomaly")


def run_pointwise(
    raw_samples: DataFrame, output_folder: str, settings: TrainingSettings = VALIDATED
) -> DataFrame:
    """Fit and score the same bucket means, with no time grid or windows. Write ``anomalies`` to ``output_folder``."""
    vectors_df, metrics = value_vectors(
        fill_fleet_median(load_series(raw_samples, dense=True))
    )
    fit = fit_detector(vectors_df, metrics, settings)
    n_anomalous = replace_table(
        anomalous_rows(fit.scores), output_folder, "anomalies"
    ).count()
    log.info(
        "%d buckets are anomalous and %d are normal.",
        n_anomalous,
        fit.n_train - n_anomalous,
    )
    return fit.scores


def score_per_server(
    raw_samples: DataFrame, settings: TrainingSettings = PER_SERVER
) -> DataFrame:
    """Score each instance's buckets with a detector trained only on that instance."""
    features = window_features(
        prepare_series(raw_samples), settings.window
    ).drop_warmup()
    vectors_df = materialize(features.vectors()).withColumns(
        {"model": col("instance"), "is_training": lit(True)}
    )
    return fit_and_score_groups(vectors_df, settings).select(*_GROUP_SCORE_COLUMNS)


def backtest_daily_retraining(
    raw_samples: DataFrame,
    hosts: DataFrame | None,
    settings: TrainingSettings = VALIDATED,
) -> DataFrame:
    """Score each UTC day with a detector trained on the baseline hosts' data from prior days.

    Days are fitted concurrently, each by scanning the materialized vectors. Training and test rows are scored
    in their existing partitions, so only the trees' fixed-size sample pools are copied and shuffled.
    """
    series = prepare_series(raw_samples)
    features = window_features(series, settings.window).drop_warmup()
    vectors_df, stats = materialize_with_stats(
        features.vectors().withColumn("day", day_number("t15")), days="collect_set(day)"
    )
    baseline_df = materialize(
        keep_eligible(vectors_df, training_instances(series, hosts, settings))
    )
    baseline_counts = dict(baseline_df.groupBy("day").count().collect())

    def score_day(day: int) -> DataFrame:
        fit = fit_detector(
            baseline_df.filter(col("day") < day), features.names, settings
        )
        scored_df = fit.detector.with_verdicts(
            fit.detector.forest.with_scores(vectors_df.filter(col("day") == day))
        )
        return materialize(
            scored_df.withColumn("n_train", lit(fit.n_train)).select(
                *_GROUP_SCORE_COLUMNS
            )
        )

    def count_training_rows(day: int) -> int:
        return sum(
            n for baseline_day, n in baseline_counts.items() if baseline_day < day
        )

    days = [
        day for day in stats["days"] if count_training_rows(day) >= MIN_TRAINING_ROWS
    ]
    empty_df = (
        vectors_df.limit(0)
        .selectExpr(*KEYS, "0L", "0D", "0D", "false")
        .toDF(*_GROUP_SCORE_COLUMNS)
    )
    return reduce(
        DataFrame.union,
        run_concurrently(
            raw_samples.sparkSession, *(partial(score_day, day) for day in days)
        ),
        empty_df,
    )


def run_refinement(
    raw_samples: DataFrame,
    model_folder: str,
    settings: TrainingSettings = VALIDATED,
    passes: int = 3,
    keep_percent: float = 99,
) -> DataFrame:
    """Train a detector without baseline hosts by iteratively trimming the highest-scoring buckets and refitting.

    Returns every bucket with the pass that removed it, if any, and its score and ``cutoff`` from the last
    pass that scored it. The final model is saved with its threshold at ``settings.percentile``.
    """
    if passes < 1:
        raise ValueError("passes must be at least 1")
    features = window_features(
        prepare_series(raw_samples), settings.window
    ).drop_warmup()
    remaining_df = materialize(features.vectors())
    removed_dfs = []
    for pass_number in range(1, passes + 1):
        forest, n_rows = fit_forest(remaining_df, features.names, settings)
        scored_df = materialize(
            forest.with_scores(remaining_df).select(*KEYS, "features", "anomaly_score")
        )
        _, (cutoff, threshold) = exact_percentiles(
            scored_df, "anomaly_score", [keep_percent, settings.percentile], n_rows
        )
        scored_df = scored_df.withColumn("cutoff", lit(cutoff))
        removed_dfs.append(
            scored_df.filter("anomaly_score > cutoff").withColumn(
                "removed_in", lit(pass_number)
            )
        )
        remaining_df = scored_df.filter("anomaly_score <= cutoff")
    save_model(
        raw_samples.sparkSession, Detector(forest, threshold, settings), model_folder
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        removed_dfs,
        remaining_df,
    )
    return combined_df.select(*KEYS, "removed_in", "anomaly_score", "cutoff")
