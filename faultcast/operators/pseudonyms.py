"""Pseudonymize host and instance names so that samples can be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnotnull, lit

from faultcast.functions.labels import host_of
from faultcast.operators.running import with_row_numbers


def build_pseudonym_mapping(
    samples_df: DataFrame, baseline_hosts_df: DataFrame | None
) -> DataFrame:
    """Map each ``instance`` to its ``new_instance``, ``new_ip`` and host-level ``is_baseline`` flag.

    Hosts, and the instances within each host, are numbered from 1 in code point order, e.g. ``host-12:1``.
    If ``baseline_hosts_df`` is None, all hosts are treated as healthy. Instance numbers are offsets from the
    host's first global row number, which avoids a skewed partition when a host has many ports.
    """
    instances_df = (
        samples_df.select("instance").distinct().withColumn("ip", host_of("instance"))
    )
    numbered_df = with_row_numbers(instances_df, ["ip", "instance"], "place")
    hosts_df = with_row_numbers(
        numbered_df.groupBy("ip").agg(F.min("place").alias("first_place")),
        ["ip"],
        "host_no",
    )
    baseline_flags_df = (
        (hosts_df if baseline_hosts_df is None else baseline_hosts_df)
        .select("ip", lit(True).alias("is_listed"))
        .distinct()
    )
    return numbered_df.join(
        hosts_df.join(baseline_flags_df, "ip", "left"), "ip"
    ).select(
        "instance",
        format_string(
            "host-%d:%d", "host_no", col("place") - col("first_place") + 1
        ).alias("new_instance"),
        format_string("host-%d", "host_no").alias("new_ip"),
        isnotnull("is_listed").alias("is_baseline"),
    )


def pseudonymize_samples(samples_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Apply a mapping from :func:`build_pseudonym_mapping` to typed samples.

    Adds the pseudonymized ``ip`` and the ``is_baseline`` flag. Duplicates are preserved.
    """
    return samples_df.join(mapping_df, "instance").selectExpr(
        "timestamp_utc",
        "new_instance AS instance",
        "metric",
        "value",
        "new_ip AS ip",
        "is_baseline",
    )
