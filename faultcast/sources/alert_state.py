"""Storage for the event counters persisted between alerting runs and the published Prometheus exposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultcast.errors import MissingInputError
from faultcast.sources.files import Location
from faultcast.sources.store import Store, Table
from faultcast.sources.tables import get_schema_ddl

_COUNTERS_TABLE = Table("event_counters", get_schema_ddl("event_counters"))
_EXPOSITION_NAME = "exposition"


class CounterStore:
    """Persistent per-server counts of triggered alerts. Empty if no state has been saved."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = Store(spark, folder)

    def load(self) -> DataFrame:
        """Load ``server``, ``event_start_total`` and ``last_t15`` (the latest bucket already counted)."""
        return self._store.read(_COUNTERS_TABLE)

    def save(self, counters: DataFrame) -> DataFrame:
        """Atomically replace the counters and return the saved rows."""
        self._store.write(_COUNTERS_TABLE, counters)
        self._store.commit()
        return self.load()


def publish_text(lines: DataFrame, folder: str) -> None:
    """Write sorted lines as UTF-8 part files, visible to readers only once all files are complete."""
    store = Store(lines.sparkSession, folder)
    lines.write.text(store.new_path(_EXPOSITION_NAME))
    store.commit()


def list_published_files(spark: SparkSession, folder: str) -> list[str]:
    """List the part files of the latest published exposition, in concatenation order."""
    path = Store(spark, folder).path_of(_EXPOSITION_NAME)
    if path is None:
        raise MissingInputError(
            f"Nothing is published in {folder}. Run alerting first."
        )
    return [
        f"{path}/{name}"
        for name in Location(spark, path).names()
        if name.startswith("part-")
    ]
