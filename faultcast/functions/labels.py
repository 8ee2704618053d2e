"""Host, resource and severity labels for scores and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnan,
    lit,
    lower,
    nanvl,
    substring_index,
    when,
)

from faultcast.functions.parsing import strip

# The substring that identifies each resource class. The first match wins.
RESOURCE_KEYWORDS = {"CPU": "cpu", "DISK": "disk", "MEMORY": "mem"}
OTHER_RESOURCE = "OTHER"
RESOURCES = (*RESOURCE_KEYWORDS, OTHER_RESOURCE)

# Each severity's exclusive lower score bound, and its numeric rank for dashboards.
SEVERITY_THRESHOLDS = {"CRITICAL": 0.80, "HIGH": 0.65, "MEDIUM": 0.55}
SEVERITY_RANKS = {"NONE": 0, "LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}

# Sentinel for both resource and severity when a server has no active alert.
NO_ALERT = "NONE"


def host_of(instance: Column | str) -> Column:
    """Extract the host from ``host:port``: the text before the first colon, with whitespace trimmed."""
    return strip(substring_index(instance, ":", 1))


def resource_class(name: Column | str) -> Column:
    """Map a metric name, feature name or free text to a resource class by keyword."""
    lowercase_name = lower(name)
    matches = (
        when(lowercase_name.contains(keyword), resource)
        for resource, keyword in RESOURCE_KEYWORDS.items()
    )
    return coalesce(*matches, lit(OTHER_RESOURCE))


def severity_label(score: Column) -> Column:
    """Map a score to a severity from LOW to CRITICAL. Null and NaN scores map to LOW."""
    filled_score = nanvl(score, lit(0.0))
    return coalesce(
        *(
            when(filled_score > threshold, level)
            for level, threshold in SEVERITY_THRESHOLDS.items()
        ),
        lit("LOW"),
    )


def severity_rank(level: Column) -> Column:
    """Map a severity name to its rank from 0 to 4. Values without an exact match map to 0."""
    return coalesce(
        *(when(level == name, rank) for name, rank in SEVERITY_RANKS.items()), lit(0)
    )


def meets_threshold(score: Column, threshold: Column | float | None) -> Column:
    """Return whether a score is at or above the anomaly threshold, or false if either is missing."""
    return coalesce(~isnan(score) & (score >= lit(threshold)), lit(False))
