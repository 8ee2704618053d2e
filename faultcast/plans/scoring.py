"""Scoring job: apply a detector to every server and bucket, then flag anomalies and attribute them to features."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from faultcast.errors import InvalidInputError, NotEnoughDataError
from faultcast.forest.model import Detector
from faultcast.operators.attribution import batch_means, with_dominant_feature
from faultcast.operators.features import Features, get_source_metrics, window_features
from faultcast.operators.flags import flag_sustained_anomalies, score_table
from faultcast.operators.scaling import Scaler
from faultcast.plans.preparation import prepare_series
from faultcast.settings import SUSTAIN
from faultcast.sources.models import load_model
from faultcast.sources.results import write_results
from faultcast.sources.samples import SampleSource, read_samples
from faultcast.workspace import materialize_with_stats

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringSettings:
    """Configuration for a scoring run.

    Attributes:
        window: rolling window size in buckets. Defaults to the window the model was trained with.
        sustain: number of consecutive anomalous buckets required to trigger an alert.
        drop_warmup: drop each instance's rows until its window is full. Otherwise missing
            features default to 0, which can make a new server look anomalous.
        blame_by_training: attribute scores by deviation from the training means. The default uses
            the current batch's means, which can mask a fleet-wide fault.
    """

    window: int | None = None
    sustain: int = SUSTAIN
    drop_warmup: bool = False
    blame_by_training: bool = False

    def __post_init__(self) -> None:
        if self.sustain < 1 or (self.window is not None and self.window < 1):
            raise InvalidInputError("window and sustain must be at least 1")


STANDARD = ScoringSettings()
INSTANT = ScoringSettings(window=1, sustain=1)


class ScoringRun(NamedTuple):
    """Result of a scoring run: the score table (backed only by checkpoints), its row count and its event count."""

    scores: DataFrame
    n_scored: int
    n_events: int


def build_model_features(
    raw_samples: DataFrame, scaler: Scaler, window: int
) -> Features:
    """Build rolling features for only the metrics the model uses. All metrics still determine each series' bounds."""
    return window_features(
        prepare_series(raw_samples, get_source_metrics(scaler.names)), window
    )


def detect(
    raw_samples: DataFrame, detector: Detector, settings: ScoringSettings = STANDARD
) -> DataFrame:
    """Return the score table for raw samples. Raises ``NotEnoughDataError`` if they yield no feature rows."""
    return score_samples(raw_samples, detector, settings).scores


def score_samples(
    raw_samples: DataFrame, detector: Detector, settings: ScoringSettings = STANDARD
) -> ScoringRun:
    """Score raw samples like :func:`detect`, also returning the row and event counts.

    Features, batch means and scores are computed in a single pass. Only anomalous rows can be
    sustained, so normal rows skip the additional shuffle and materialization.
    """
    forest = detector.forest
    feature_names = detector.feature_names
    window = detector.settings.window if settings.window is None else settings.window
    features = build_model_features(raw_samples, forest.scaler, window)
    if settings.drop_warmup:
        features = features.drop_warmup()
    scored_df, n_rows, means = batch_means(
        forest.with_scores(features.vectors(feature_names)).drop("mean_path"),
        len(feature_names),
    )
    if not n_rows:
        raise NotEnoughDataError("The samples give no feature rows to score.")
    reference_means = forest.scaler.centers if settings.blame_by_training else means
    predictions_df = with_dominant_feature(
        detector.with_verdicts(scored_df), feature_names, reference_means
    ).drop("features", "deviation")
    anomalous_df, stats = materialize_with_stats(
        flag_sustained_anomalies(predictions_df.filter("is_anomaly"), settings.sustain),
        n_events="count_if(is_sustained)",
    )
    normal_df = predictions_df.filter("NOT is_anomaly").withColumn(
        "is_sustained", lit(False)
    )
    return ScoringRun(
        score_table(normal_df.unionByName(anomalous_df)), n_rows, stats["n_events"]
    )


def run_scoring(
    spark: SparkSession,
    samples: SampleSource,
    model_folder: str,
    output_folder: str,
    settings: ScoringSettings = STANDARD,
    time_pattern: str | None = None,
) -> ScoringRun:
    """Score samples with the saved model and overwrite the three result sets in ``output_folder``."""
    detector = load_model(spark, model_folder)
    run = score_samples(read_samples(spark, samples, time_pattern), detector, settings)
    write_results(run.scores, output_folder)
    log.info("Scored %d rows, of which %d are events.", run.n_scored, run.n_events)
    return run
