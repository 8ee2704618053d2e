"""SparkSession factory with defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints; long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Samples compress to a few bytes each, so even a small file is worth splitting across several cores.
    "spark.sql.files.openCostInBytes": "524288",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "131072",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One job compiles more classes than the default codegen cache holds, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # On wide tables, capturing a call site for every column costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession, or return the active one."""
    conf = (
        SparkConf()
        .setAppName("faultcast")
        .setAll(list({**DEFAULTS, **(overrides or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
