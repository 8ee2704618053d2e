"""Impute missing values in a series, choosing the strategy by metric name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, expr, lower, when

from faultcast.functions.literals import number_literal, string_array, text_literal
from faultcast.operators.grid import fill_forward, short_grid_rows
from faultcast.operators.quantiles import approximate_quantiles, exact_quantiles
from faultcast.operators.series import (
    KEYS,
    LONG_FORMAT_METRIC,
    Series,
    column_of,
    decode_series_key,
    stack_metrics,
)
from faultcast.workspace import checkpoints, materialize_lookup

_MEDIAN_RANK_ERROR = 0.0002


@dataclass(frozen=True)
class FillRules:
    """Lowercase substrings matched against a metric's name to select its imputation strategy.

    Attributes:
        zero_words: fill with 0, e.g. for a disk the server does not have. Takes precedence over ``carry_words``.
        carry_words: forward-fill, using the instance's median for leading nulls.

    Any remaining nulls are filled with the metric's fleet-wide median.
    """

    zero_words: tuple[str, ...] = ("disk",)
    carry_words: tuple[str, ...] = ("cpu", "mem")

    def zeroed(self, metrics: Sequence[str]) -> list[str]:
        """Return the metrics to zero-fill."""
        return [
            metric
            for metric in metrics
            if any(word in metric.lower() for word in self.zero_words)
        ]

    def carried(self, metrics: Sequence[str]) -> list[str]:
        """Return the metrics to forward-fill."""
        matched = [
            metric
            for metric in metrics
            if any(word in metric.lower() for word in self.carry_words)
        ]
        zero_filled = self.zeroed(matched)
        return [metric for metric in matched if metric not in zero_filled]

    def zeroes(self, metric: Column) -> Column:
        """Return the :meth:`zeroed` rule as a predicate on a column of metric names."""
        return exists(
            string_array(self.zero_words), lambda word: lower(metric).contains(word)
        )

    def carries(self, metric: Column) -> Column:
        """Return the :meth:`carried` rule as a predicate on a column of metric names."""
        is_match = exists(
            string_array(self.carry_words), lambda word: lower(metric).contains(word)
        )
        return is_match & ~self.zeroes(metric)


BY_RESOURCE = FillRules()
MEDIAN_ONLY = FillRules(zero_words=(), carry_words=())


def impute(
    series: Series, rules: FillRules = BY_RESOURCE, exact: bool = True
) -> Series:
    """Return a regular series with all nulls imputed. Each rule runs on the output of the previous ones."""
    return fill_fleet_median(impute_within_instances(series, rules), exact)


def impute_within_instances(series: Series, rules: FillRules = BY_RESOURCE) -> Series:
    """Return a regular series imputed using only each instance's own data."""
    if series.is_tall:
        return _impute_pairs(series, rules, impute_within_instances)
    ffill_metrics = rules.carried(series.metrics)
    if not series.is_short:
        return fill_instance_median(impute_from_past(series, rules), ffill_metrics)
    # The task that builds an instance's grid already has all of its rows, so the medians need no extra pass.
    with checkpoints():
        regular_series = Series.of(
            short_grid_rows(series, ffill_metrics), series.metrics, series.timeline
        )
    return fill_zero(
        replace(regular_series, is_grouped=True), rules.zeroed(series.metrics)
    )


def _impute_pairs(
    series: Series, rules: FillRules, impute_fn: Callable[[Series, FillRules], Series]
) -> Series:
    """Split long-format values into a forward-fill column and a plain column, apply ``impute_fn`` and merge them."""
    value = column_of(LONG_FORMAT_METRIC)
    metric = decode_series_key()["metric"]
    strategies = ("carried", "plain")
    strategy_columns = (
        when(rules.carries(metric) == (strategy == "carried"), col(value))
        for strategy in strategies
    )
    rows = series.rows.select(*KEYS, *strategy_columns).toDF(
        *KEYS, *map(column_of, strategies)
    )
    split_series = replace(
        series,
        rows=rows,
        metrics=strategies,
        incomplete=frozenset(strategies),
        catalog=None,
    )
    filled = impute_fn(split_series, FillRules(zero_words=(), carry_words=("carried",)))
    merged = coalesce(
        *map(column_of, filled.metrics), when(rules.zeroes(metric), 0.0)
    ).alias(value)
    rows = filled.rows.select(*KEYS, merged)
    return replace(
        series, rows=rows, incomplete=frozenset(series.metrics), n_rows=filled.n_rows
    )


def impute_from_past(series: Series, rules: FillRules = BY_RESOURCE) -> Series:
    """Return a regular series imputed without lookahead, using only zero fill and forward fill."""
    if series.is_tall:
        return _impute_pairs(series, rules, impute_from_past)
    return fill_zero(
        fill_forward(series, rules.carried(series.metrics)),
        rules.zeroed(series.metrics),
    )


def fill_zero(series: Series, metrics: Sequence[str]) -> Series:
    """Fill nulls in ``metrics`` with 0."""
    return series.fill(dict.fromkeys(series.lacking(metrics), 0.0))


def fill_instance_median(series: Series, metrics: Sequence[str]) -> Series:
    """Fill nulls in ``metrics`` with the exact per-instance median, where one exists.

    Medians are computed only for instances where one of these metrics has both null and non-null values.
    """
    metrics = series.lacking(metrics)
    if not metrics:
        return series
    columns = [column_of(metric) for metric in metrics]
    is_partially_null = " OR ".join(
        f"count({name}) NOT IN (0, count(*))" for name in columns
    )
    instances_to_fill = (
        series.rows.groupBy("instance")
        .agg(expr(f"{is_partially_null} AS needs"))
        .filter("needs")
    )
    instance_rows = series.rows.join(
        materialize_lookup(instances_to_fill), "instance", "left_semi"
    )
    values = stack_metrics(instance_rows, metrics, ["instance"], value=column_of)
    pivot_exprs = (
        expr(
            f"max(IF(metric = {text_literal(metric)}, quantiles[0], NULL)) AS median_{column_of(metric)}"
        )
        for metric in metrics
    )
    long_medians = exact_quantiles(
        values, "value", [0.5], ["instance", "metric"], largest_group=len(series.slots)
    )
    medians = long_medians.groupBy("instance").agg(*pivot_exprs)
    fill_exprs = (
        f"coalesce({name}, median_{name}) AS {name}" if name in columns else name
        for name in series.rows.columns
    )
    return series.with_rows(
        series.rows.join(materialize_lookup(medians), "instance", "left").selectExpr(
            *fill_exprs
        )
    )


def fill_fleet_median(series: Series, exact: bool = True) -> Series:
    """Fill remaining nulls with each metric's fleet-wide median. Approximate medians need only a single pass."""
    return fill_and_mark(series, "is_filled", exact)[0]


def fill_and_mark(
    series: Series, flag_column: str, exact: bool = True
) -> tuple[Series, DataFrame]:
    """Return the :func:`fill_fleet_median` result and its long format, where ``flag_column`` marks imputed values."""
    if series.is_tall:
        medians = materialize_lookup(
            _fleet_medians(series.long(), series.n_rows, exact)
        )
        rows = series.rows.withColumn("metric", decode_series_key()["metric"])
        value = column_of(LONG_FORMAT_METRIC)
        rows = rows.join(medians, "metric").selectExpr(
            *KEYS, f"coalesce({value}, median) AS {value}"
        )
        filled = replace(series, rows=rows, incomplete=frozenset())
        long_df = series.long().join(medians, "metric")
    else:
        values = stack_metrics(series.rows, series.lacking(), [], value=column_of)
        median_by_metric = (
            dict(_fleet_medians(values, series.n_rows, exact).collect())
            if series.lacking()
            else {}
        )
        fields = {
            "value": column_of,
            "median": lambda metric: number_literal(median_by_metric.get(metric)),
        }
        filled = series.fill(median_by_metric)
        long_df = stack_metrics(series.rows, series.metrics, KEYS, **fields)
    return filled, long_df.selectExpr(
        *KEYS,
        "metric",
        "coalesce(value, median) AS value",
        f"value IS NULL AS {flag_column}",
    )


def _fleet_medians(values: DataFrame, n_rows: int, exact: bool) -> DataFrame:
    if exact:
        medians = exact_quantiles(
            values, "value", [0.5], ["metric"], largest_group=n_rows
        )
    else:
        approx_median = approximate_quantiles("value", [0.5], _MEDIAN_RANK_ERROR)
        medians = values.groupBy("metric").agg(approx_median.alias("quantiles"))
    return medians.selectExpr("metric", "quantiles[0] AS median")
