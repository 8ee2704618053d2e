"""Evaluate detectors and alert rules against incident tickets, and saved models against current fleet data."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    get,
    inline,
    lit,
    posexplode,
    stddev_pop,
    struct,
    transform,
    when,
)

from faultcast.forest.fitting import fit_detector
from faultcast.forest.model import Detector
from faultcast.functions.labels import meets_threshold
from faultcast.functions.timeline import utc_day
from faultcast.operators.attribution import feature_name_at
from faultcast.operators.baseline import filter_baseline
from faultcast.operators.features import get_source_metrics, window_features
from faultcast.operators.flags import current_scores, flag_sustained_regular
from faultcast.operators.incidents import TicketRangeJoin, label_scores
from faultcast.operators.quantiles import approximate_quantiles, exact_quantiles
from faultcast.operators.ranking import RankingMetrics, confusion_counts
from faultcast.operators.running import with_streaks
from faultcast.operators.scaling import Scaler
from faultcast.plans.preparation import prepare_series
from faultcast.plans.scoring import build_model_features
from faultcast.plans.training import training_set
from faultcast.settings import TrainingSettings
from faultcast.workspace import materialize_with_stats

PERCENTILES = (95, 97, 99)
SUSTAIN_LENGTHS = (1, 2, 4, 8)
# Conventional static thresholds: alert when any of these metrics is at or above its limit.
FIXED_LIMITS = {"cpu_pct": 90, "mem_pct": 90, "disk_pct_C:": 90, "disk_pct_D:": 90}

_THRESHOLD_RELATIVE_ERROR = 0.0002


def compare_settings(
    raw_samples: DataFrame,
    hosts: DataFrame | None,
    incidents: DataFrame,
    candidates: Mapping[str, TrainingSettings],
) -> DataFrame:
    """Train one model per named ``setting`` and measure how well it separates incident from non-incident buckets.

    All models are evaluated on the same buckets: those where every candidate has a full window.
    Incident tickets are not used for training.
    """
    series = prepare_series(raw_samples)
    fits, score_dfs = [], []
    for index, settings in enumerate(candidates.values()):
        training = training_set(series, hosts, settings)
        fit = fit_detector(training.vectors, training.names, settings)
        scores_df = fit.detector.forest.score_windows(series, settings.window)
        fits.append(fit)
        score_dfs.append(
            scores_df.selectExpr(
                "instance AS server", "t15", f"anomaly_score AS score_{index}"
            )
        )
    labelled_df = label_scores(
        reduce(lambda left, right: left.join(right, ["server", "t15"]), score_dfs),
        incidents,
    )

    def summarize_candidate(index: int, name: str) -> DataFrame:
        metadata_columns = {
            "setting": lit(name),
            "n_train": lit(fits[index].n_train).cast("long"),
            "threshold": lit(fits[index].detector.threshold),
        }
        return (
            RankingMetrics(labelled_df, f"score_{index}")
            .summary()
            .withColumns(metadata_columns)
        )

    summary_df = reduce(
        DataFrame.unionByName, starmap(summarize_candidate, enumerate(candidates))
    )
    return summary_df.select(
        "setting", "n_train", "n_positive", "n_negative", "threshold", "roc_auc", "ks"
    )


def calibrate_thresholds(
    scores: DataFrame,
    hosts: DataFrame | None,
    percentiles: Sequence[float] = PERCENTILES,
    exact: bool = True,
) -> DataFrame:
    """Compute the ``threshold`` at each percentile ``pct`` of the baseline hosts' ``n_scores`` non-null scores."""
    baseline_df = (
        filter_baseline(scores, hosts, "server").select("anomaly_score").dropna()
    )
    probabilities = [pct / 100 for pct in percentiles]
    if exact:
        baseline_df, stats = materialize_with_stats(baseline_df, n_rows="count(*)")
        quantiles_df = exact_quantiles(
            baseline_df, "anomaly_score", probabilities, largest_group=stats["n_rows"]
        )
        # A global aggregation guarantees one output row even when there are no scores.
        quantiles_df = quantiles_df.agg(
            lit(stats["n_rows"]).cast("long").alias("n_scores"),
            first("quantiles").alias("quantiles"),
        )
    else:
        estimates = approximate_quantiles(
            "anomaly_score", probabilities, _THRESHOLD_RELATIVE_ERROR
        )
        quantiles_df = baseline_df.agg(
            count("*").alias("n_scores"), estimates.alias("quantiles")
        )
    percentiles_df = quantiles_df.select(
        "*", posexplode(lit(list(percentiles))).alias("place", "pct")
    )
    return percentiles_df.select(
        "pct", "n_scores", get("quantiles", "place").alias("threshold")
    )


def sweep_alert_rules(
    score_log: DataFrame,
    hosts: DataFrame | None,
    incidents: DataFrame,
    percentiles: Sequence[float] = PERCENTILES,
    sustain_lengths: Sequence[int] = SUSTAIN_LENGTHS,
) -> DataFrame:
    """Return the confusion matrix and alert count per (percentile, sustain length), computing streaks in one pass."""
    labelled_df = label_scores(
        current_scores(score_log).select("server", "t15", "anomaly_score"), incidents
    )
    thresholds = {
        f"streak_{i}": row
        for i, row in enumerate(
            calibrate_thresholds(labelled_df, hosts, percentiles).collect()
        )
    }
    conditions = {
        streak_col: meets_threshold(col("anomaly_score"), row.threshold)
        for streak_col, row in thresholds.items()
    }
    rules = (
        [
            lit(row.pct).alias("pct"),
            lit(sustain).alias("sustain_n"),
            lit(row.threshold).cast("double").alias("threshold"),
            *confusion_counts(f"{streak_col} >= {sustain}"),
            expr(f"count_if({streak_col} = {sustain}) AS n_alerts"),
        ]
        for streak_col, row in thresholds.items()
        for sustain in sustain_lengths
    )
    return _aggregate_by_rule(with_streaks(labelled_df, "server", conditions), rules)


def compare_fixed_limits(
    raw_samples: DataFrame,
    detector: Detector,
    incidents: DataFrame,
    limits: Mapping[str, float] = FIXED_LIMITS,
) -> DataFrame:
    """Compare the single-anomaly, sustained-anomaly and fixed-limit alert rules on buckets with a full window."""
    series = prepare_series(
        raw_samples, sorted({*get_source_metrics(detector.feature_names), *limits})
    )
    features = window_features(series, detector.settings.window)
    breaches = (
        (features.values()[metric] >= limit).eqNullSafe(True)
        for metric, limit in limits.items()
    )
    over_limit = reduce(operator.or_, breaches, lit(False)).alias("over_limit")
    vectors_df = features.vectors(detector.feature_names, ["is_warm", over_limit])
    flagged_df = flag_sustained_regular(
        detector.with_verdicts(detector.forest.with_scores(vectors_df))
    ).filter("is_warm")

    rules = {
        "anomaly": "is_anomaly",
        "sustained": "is_sustained",
        "fixed_limit": "over_limit",
    }
    predictions_df = flagged_df.selectExpr("instance AS server", "t15", *rules.values())
    range_join = TicketRangeJoin(
        predictions_df,
        incidents,
        {name: col(flag_col) for name, flag_col in rules.items()},
    )
    name_columns = {name: lit(name).alias("rule_name") for name in rules}
    confusion_aggs = (
        [name_columns[name], *confusion_counts(flag_col)]
        for name, flag_col in rules.items()
    )
    detection_aggs = (
        [name_columns[name], expr(f"count_if({name} > 0) AS n_incidents_caught")]
        for name in rules
    )
    confusion_df = _aggregate_by_rule(range_join.labelled_rows(), confusion_aggs)
    detection_df = _aggregate_by_rule(range_join.ticket_counts(), detection_aggs)
    return confusion_df.join(detection_df, "rule_name")


def compute_feature_drift(
    raw_samples: DataFrame, scaler: Scaler, window: int, outlier_limit: float = 3
) -> DataFrame:
    """Compute each scaled feature's mean and standard deviation per UTC day. Without drift they stay near 0 and 1."""
    vectors_df = (
        build_model_features(raw_samples, scaler, window)
        .drop_warmup()
        .vectors(scaler.names)
    )
    return (
        vectors_df.select(
            utc_day("t15").alias("utc_day"),
            posexplode(scaler.scale()).alias("feature_no", "scaled"),
        )
        .groupBy("utc_day", "feature_no")
        .agg(
            feature_name_at(scaler.names, "feature_no").alias("feature_name"),
            count("*").alias("n_rows"),
            avg("scaled").alias("mean_shift"),
            stddev_pop("scaled").alias("spread_ratio"),
            count_if(F.abs("scaled") > outlier_limit).alias("n_outside"),
        )
        .drop("feature_no")
    )


def compute_forest_convergence(
    raw_samples: DataFrame, detector: Detector, step: int = 25, tolerance: float = 0.002
) -> DataFrame:
    """Report how scores change as ``step`` trees are added at a time, until the mean change is below ``tolerance``.

    A single forest traversal yields the scores for every ensemble size, so the data is scanned only once.
    """
    forest = detector.forest
    tree_counts = [*range(step, forest.n_trees, step), forest.n_trees]
    vectors_df = build_model_features(
        raw_samples, forest.scaler, detector.settings.window
    ).vectors(detector.feature_names)
    score = col("score")
    convergence_df = (
        forest.with_mean_paths(vectors_df, tree_counts)
        .select(transform("mean_paths", forest.score_of).alias("scores"))
        .select("scores", posexplode("scores").alias("place", "score"))
        .groupBy("place")
        .agg(
            (col("place") + 1).alias("round_no"),
            get(lit(tree_counts), "place").alias("n_trees"),
            avg(score).alias("mean_score"),
            count_if(score >= detector.threshold).alias("n_anomalous"),
            avg(F.abs(score - get("scores", col("place") - 1))).alias("mean_change"),
        )
        .withColumn("converged", coalesce(col("mean_change") < tolerance, lit(False)))
    )
    convergence_df, stats = materialize_with_stats(
        convergence_df.drop("place"),
        enough=F.min(when(col("converged"), col("n_trees"))),
    )
    return convergence_df.filter(col("n_trees") <= (stats["enough"] or forest.n_trees))


def _aggregate_by_rule(rows: DataFrame, rules: Iterable[Sequence[Column]]) -> DataFrame:
    """Evaluate the aggregates of all rules in one pass over ``rows``."""
    return rows.agg(
        array(*(struct(*columns) for columns in rules)).alias("rules")
    ).select(inline("rules"))
