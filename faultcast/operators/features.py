"""Rolling window features for regular time series and feature vector assembly for models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    expr,
    flatten,
    map_from_arrays,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from faultcast.functions.literals import double_array
from faultcast.operators.buckets import find_metrics
from faultcast.operators.rolling import RollingStatistics, roll_batches
from faultcast.operators.running import (
    BLOCK_KEYS,
    get_latest_rows,
    apply_trailing_window,
)
from faultcast.operators.series import (
    KEYS,
    LONG_FORMAT_METRIC,
    Series,
    column_of,
    metric_map,
    decode_series_key,
    stack_metrics,
)
from faultcast.workspace import materialize

# The statistics that models use, in feature order. Features are named <statistic>_<metric>.
STATISTICS = {
    "mean": RollingStatistics.mean,
    "max": RollingStatistics.max,
    "std": RollingStatistics.std_pop,
    "trend": RollingStatistics.trend,
}
_STRICT_STATISTICS = {
    **STATISTICS,
    "std": RollingStatistics.std_samp,
    "trend": RollingStatistics.trend_strict,
    "change": RollingStatistics.difference,
}
# Maps a feature matrix (columns in training order, nulls replaced with 0) to one value per row.
Reduction = Callable[[np.ndarray], np.ndarray]


def feature_names(metrics: Iterable[str]) -> list[str]:
    """Return feature names in training order: by statistic, then by metric in code point order."""
    return [
        f"{statistic}_{metric}"
        for statistic in STATISTICS
        for metric in sorted(metrics)
    ]


def get_source_metrics(names: Iterable[str]) -> list[str]:
    """Return the metrics that the named features are computed from."""
    parts = (name.partition("_") for name in names)
    return sorted(
        {metric for statistic, _, metric in parts if statistic in STATISTICS and metric}
    )


def feature_column(statistic: str, metric: str) -> str:
    """Return the column name for the given statistic and metric."""
    return f"{statistic}_{column_of(metric)}"


@dataclass(frozen=True)
class Features:
    """Series rows with an ``is_warm`` flag (the window is full) and a column per statistic and metric."""

    rows: DataFrame
    metrics: tuple[str, ...]
    statistics: tuple[str, ...]
    catalog: DataFrame | None = None

    @property
    def is_tall(self) -> bool:
        """Whether the rows are in long format, with ``instance`` encoding an (instance, metric) pair."""
        return self.catalog is not None

    @cached_property
    def names(self) -> list[str]:
        """The feature names of a model trained on these rows."""
        return feature_names(self._all_metrics)

    @cached_property
    def _all_metrics(self) -> Sequence[str]:
        return find_metrics(self.catalog) if self.is_tall else self.metrics

    def drop_warmup(self) -> Features:
        """Drop warm-up rows, whose window is not yet full."""
        return replace(self, rows=self.rows.filter("is_warm"))

    def values(self) -> Column:
        """Return a per-bucket map of original metric name to value, for use in ``keep`` of :meth:`vectors`."""
        return (
            map_from_arrays("pairs.metric", "pairs.value")
            if self.is_tall
            else metric_map(self.metrics)
        )

    def vectors(
        self, names: Sequence[str] | None = None, keep: Sequence[str | Column] = ()
    ) -> DataFrame:
        """Return ``instance``, ``t15``, the ``keep`` columns and a ``features`` array aligned to a model's features.

        Features not in ``names`` are dropped, and those whose metric is missing from the data are set to 0.
        Warm-up nulls are preserved so that attribution can skip them; scaling treats them as 0.
        """
        names = self.names if names is None else names
        available = {
            f"{s}_{metric}": (s, metric)
            for metric in self._all_metrics
            for s in self.statistics
        }
        if not self.is_tall:
            aligned = (
                feature_column(*available[name]) if name in available else "0D"
                for name in names
            )
            return self.rows.select(*KEYS, *keep, _build_feature_vector(aligned))
        statistics = _build_feature_vector(
            feature_column(statistic, LONG_FORMAT_METRIC)
            for statistic in self.statistics
        )
        index_by_name = {name: index for index, name in enumerate(available)}
        aligned = _gather_elements(
            flatten("pairs.features"), [index_by_name.get(name, -1) for name in names]
        )
        return _group_by_bucket(self.rows, ["is_warm"], statistics).select(
            *KEYS, *keep, aligned.alias("features")
        )

    def long(self) -> DataFrame:
        """Unpivot to one row per instance, bucket and metric, with ``value`` and a ``win_`` column per statistic."""
        fields = {
            f"win_{statistic}": partial(feature_column, statistic)
            for statistic in self.statistics
        }
        rows = stack_metrics(self.rows, self.metrics, KEYS, value=column_of, **fields)
        return rows.withColumns(decode_series_key()) if self.is_tall else rows


def window_features(
    series: Series, window: int, reduce_to: Mapping[str, Reduction] | None = None
) -> Features:
    """Compute the rolling mean, max, standard deviation and trend of each metric over the last ``window`` buckets.

    Until the window is full, mean and max are null, standard deviation is 0 and trend uses the available rows.

    ``reduce_to`` defines output columns that replace the metrics and features of a wide series. Each reduction
    runs in the same pass as the features, on vectors with a full window, and is null for warm-up rows.
    """
    if reduce_to and series.is_tall:
        raise ValueError("the rows of a tall series hold no whole vectors to reduce")
    return _rolling_features(series, window, STATISTICS, reduce_to)


def window_features_strict(series: Series, window: int) -> Features:
    """Compute rolling features with sample standard deviation and the latest ``change``, dropping rows with nulls."""
    features = _rolling_features(series, window, _STRICT_STATISTICS)
    # Unlike dropna, this keeps rows where a very large value has overflowed to NaN.
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in features.rows.columns
    )
    return replace(features, rows=features.rows.filter(not_null_filter))


def latest_features(series: Series, window: int) -> Features:
    """Compute features for each instance's latest row, using only the rows in its lookback window."""
    features = window_features(
        series.with_rows(get_latest_rows(series.rows, "instance", window + 1)), window
    )
    return replace(features, rows=features.rows.filter("recency = 1").drop("recency"))


def value_vectors(series: Series) -> tuple[DataFrame, Sequence[str]]:
    """Return ``instance``, ``t15`` and the raw metrics as ``features``, plus their names, for windowless models."""
    if series.is_tall:
        vectors = _group_by_bucket(series.rows, []).select(
            *KEYS, col("pairs.value").alias("features")
        )
        return materialize(vectors), find_metrics(series.catalog)
    return (
        series.rows.select(
            *KEYS, _build_feature_vector(map(column_of, series.metrics))
        ),
        series.metrics,
    )


def fill_null_features(vectors: DataFrame) -> DataFrame:
    """Replace nulls in the ``features`` array with 0."""
    return vectors.withColumn(
        "features", expr("transform(features, x -> coalesce(x, 0D))")
    )


def _build_feature_vector(expressions: Iterable[str]) -> Column:
    return expr(f"CAST(array({', '.join(expressions)}) AS ARRAY<DOUBLE>) AS features")


def _group_by_bucket(
    rows: DataFrame, extra_keys: Sequence[str], *fields: Column
) -> DataFrame:
    """Group long-format rows by instance and bucket into sorted ``pairs`` of ``metric``, ``value`` and ``fields``."""
    pair = struct("metric", col(column_of(LONG_FORMAT_METRIC)).alias("value"), *fields)
    return (
        rows.withColumns(decode_series_key())
        .groupBy(*KEYS, *extra_keys)
        .agg(sort_array(collect_list(pair)).alias("pairs"))
    )


def _gather_elements(values: Column, indices: Sequence[int]) -> Column:
    """Select the array elements at ``indices``, returning 0 for negative indices."""
    # An array captured by the lambda may be re-evaluated for every index. The repeats all reference one array.
    index_array = double_array(indices).cast("array<int>")
    repeats = array_repeat(values, len(indices))
    return zip_with(
        index_array,
        repeats,
        lambda i, elements: when(i < 0, 0.0).otherwise(elements[i]),
    )


def _reduce_batch(
    batch: pa.RecordBatch,
    kept: list[str],
    order: list[str],
    to: Mapping[str, Reduction],
) -> pa.RecordBatch:
    """Select the ``kept`` columns and append one column per reduction in ``to``, null for warm-up rows."""
    is_warm = np.asarray(batch["is_warm"])
    result = batch.select(kept)
    vectors = np.array(
        [batch[name].fill_null(0).to_numpy()[is_warm] for name in order]
    ).T
    for name, reduction in to.items():
        values = np.zeros(len(batch))
        if is_warm.any():
            values[is_warm] = reduction(vectors)
        result = result.append_column(name, pa.array(values, mask=~is_warm))
    return result


def _rolling_features(
    series: Series,
    window: int,
    statistics: Mapping[str, Callable[[RollingStatistics], pa.Array]],
    reduce_to: Mapping[str, Reduction] | None = None,
) -> Features:
    if window < 1:
        raise ValueError("window must be at least 1")
    is_complete = {
        column_of(metric): metric not in series.incomplete for metric in series.metrics
    }
    names = [
        feature_column(statistic, metric)
        for metric in series.metrics
        for statistic in statistics
    ]
    added_fields = [
        StructField("is_warm", BooleanType()),
        *(StructField(name, DoubleType()) for name in names),
    ]

    def compute_statistics(rows: pa.Table, position: np.ndarray) -> dict[str, pa.Array]:
        with np.errstate(all="ignore"):
            columns = (
                RollingStatistics(rows[name], position, window, complete)
                for name, complete in is_complete.items()
            )
            results = [
                statistic(column)
                for column in columns
                for statistic in statistics.values()
            ]
        return {"is_warm": pa.array(position >= window), **dict(zip(names, results))}

    def add_features(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rolling_fn = partial(
            roll_batches, keys=keys, depth=window, compute=compute_statistics
        )
        if not reduce_to:
            return sorted_df.mapInArrow(
                lambda batches: rolling_fn(batches),
                StructType([*sorted_df.schema, *added_fields]),
            )
        passthrough_schema = StructType(
            [*sorted_df.drop(*is_complete).schema, added_fields[0]]
        )
        feature_order = [
            feature_column(statistic, metric)
            for statistic in statistics
            for metric in sorted(series.metrics)
        ]
        reduce_fn = partial(
            _reduce_batch,
            kept=passthrough_schema.names,
            order=feature_order,
            to=reduce_to,
        )
        schema = StructType(
            [
                *passthrough_schema,
                *(StructField(name, DoubleType()) for name in reduce_to),
            ]
        )
        return sorted_df.mapInArrow(
            lambda batches: map(reduce_fn, rolling_fn(batches)), schema
        )

    def add_features_by_block(rows: DataFrame, _: str) -> DataFrame:
        return add_features(rows.sortWithinPartitions(*BLOCK_KEYS, "t15"), BLOCK_KEYS)

    if series.is_grouped:
        rows = add_features(series.rows, ["instance"])
    else:
        rows = apply_trailing_window(
            series.rows, window, add_features_by_block, series.timeline, series.n_rows
        )
    return (
        Features(rows, (), ())
        if reduce_to
        else Features(rows, series.metrics, tuple(statistics), series.catalog)
    )
