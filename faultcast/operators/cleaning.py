"""Parse raw samples into typed rows and report a rejection reason for each invalid row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, isnull, struct, when
from pyspark.sql.types import DoubleType, TimestampType

from faultcast.errors import InvalidInputError
from faultcast.functions.labels import host_of
from faultcast.functions.parsing import (
    coerce_timestamp,
    finite_or_null,
    parse_decimal,
    strip,
)
from faultcast.functions.timeline import QUARTER_HOURS, Timeline

# The four sample fields in validation order, mapped to their rejection reasons.
REJECTION_REASONS = {
    "timestamp_utc": "bad_timestamp",
    "instance": "missing_instance",
    "metric": "missing_metric",
    "value": "bad_value",
}
SAMPLE_FIELDS = tuple(REJECTION_REASONS)


def require_sample_fields(columns: Sequence[str]) -> None:
    """Raise ``InvalidInputError`` if any of the four sample fields is missing from ``columns``."""
    missing = [name for name in SAMPLE_FIELDS if name not in columns]
    if missing:
        raise InvalidInputError(
            f"The samples lack the columns {missing}; found {list(columns)}."
        )


def parse_samples(raw: DataFrame, timestamp_format: str | None = None) -> DataFrame:
    """Add ``parsed``, a struct of the four typed fields, with invalid fields set to null.

    Timestamps and values that already have the target type are not parsed again.
    """
    require_sample_fields(raw.columns)
    types = {field.name: field.dataType for field in raw.schema}
    timestamp, instance, metric, value = (col(name) for name in SAMPLE_FIELDS)
    if not isinstance(types["timestamp_utc"], TimestampType):
        timestamp = coerce_timestamp(timestamp.cast("string"), timestamp_format)
    if not isinstance(types["value"], DoubleType):
        value = parse_decimal(value.cast("string"))
    # The generator blocks predicate pushdown, so each string is parsed once rather than once per reference.
    generator = inline(array(struct(timestamp, strip(instance.cast("string")), value)))
    parsed = struct(
        col("_time").alias("timestamp_utc"),
        when(col("_instance") != "", col("_instance")).alias("instance"),
        when(metric.cast("string") != "", metric.cast("string")).alias("metric"),
        finite_or_null(col("_value")).alias("value"),
    )
    temp_cols = ("_time", "_instance", "_value")
    return (
        raw.select("*", generator.alias(*temp_cols))
        .withColumn("parsed", parsed)
        .drop(*temp_cols)
    )


def rejection_reason() -> Column:
    """Return the reason for the first invalid field in a :func:`parse_samples` row, or null if the row is valid."""
    return coalesce(
        *(
            when(isnull(f"parsed.{name}"), reason)
            for name, reason in REJECTION_REASONS.items()
        )
    )


def valid_samples(parsed: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``passthrough_cols`` followed by the typed fields from the valid rows of :func:`parse_samples`."""
    return parsed.select(*passthrough_cols, "parsed.*").dropna(
        subset=list(SAMPLE_FIELDS)
    )


def rejected_samples(parsed: DataFrame) -> DataFrame:
    """Select the raw fields and rejection ``reason`` from the invalid rows of :func:`parse_samples`."""
    return parsed.select(*SAMPLE_FIELDS, rejection_reason().alias("reason")).filter(
        "reason IS NOT NULL"
    )


def clean(
    raw: DataFrame,
    passthrough_cols: Sequence[str] = (),
    timestamp_format: str | None = None,
) -> DataFrame:
    """Parse raw samples and drop invalid rows. Does not deduplicate or apply range checks."""
    return valid_samples(parse_samples(raw, timestamp_format), passthrough_cols)


def with_host_and_bucket(
    samples: DataFrame, timeline: Timeline = QUARTER_HOURS
) -> DataFrame:
    """Add the host (``ip``) and time bucket (``t15``) columns to typed samples."""
    return samples.withColumns(
        {"ip": host_of("instance"), "t15": timeline.bucket("timestamp_utc")}
    )


def metric_series(raw: DataFrame, metric: str) -> DataFrame:
    """Return all valid samples of one metric. The metric filter is applied at the scan, before parsing."""
    return clean(raw.filter(col("metric") == metric)).select(
        "instance", "timestamp_utc", "value"
    )
