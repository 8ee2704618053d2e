"""Scratch storage for a job's intermediate tables in the cluster's shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultcast.sources.files import Location
from faultcast.workspace import new_output_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Truncates lineage by writing Parquet tables, which are several times smaller than checkpoints for narrow rows."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_output_path(spark, name)
        self._n_tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Its shuffle files are cleaned up immediately."""
        self._n_tables += 1
        path = f"{self._folder}/{self._n_tables}"
        previous_setting = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        """Delete the tables written by this instance."""
        Location(self._spark, self._folder).remove()
