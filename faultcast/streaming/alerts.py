"""Maintain each server's alert state from a stream of scores, including late and rescored buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from faultcast.functions.labels import resource_class, severity_label
from faultcast.operators.alerts import alert_columns
from faultcast.operators.flags import current_scores, flag_newest
from faultcast.operators.running import get_latest_rows
from faultcast.settings import SUSTAIN
from faultcast.sources.store import Store, Table
from faultcast.sources.tables import get_schema_ddl
from faultcast.streaming.runner import start_update_stream

_RECENT_SCORES_TABLE = Table(
    "recent_scores", get_schema_ddl("score_log") + ", recency int"
)
_ALERT_STATE_TABLE = Table(
    "alert_state",
    "server string, t15 timestamp, anomaly_score double, sustained int, resource string, severity string, "
    "severity_value int, event_start int",
)


def start_alert_state(
    log: DataFrame, folder: str, sustain: int = SUSTAIN, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert state row per server from a score log that may arrive out of order.

    A server's state depends only on its latest ``sustain + 1`` buckets. Older buckets can never re-enter
    that window, so they are not retained.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        score_versions_df = (
            store.read(_RECENT_SCORES_TABLE)
            .select(*batch_df.columns)
            .unionByName(batch_df)
        )
        store.write(
            _RECENT_SCORES_TABLE,
            get_latest_rows(current_scores(score_versions_df), "server", sustain + 1),
        )
        state_df = flag_newest(store.read(_RECENT_SCORES_TABLE), sustain).select(
            *alert_columns(
                resource_class("dominant_metric"), severity_label(col("anomaly_score"))
            ),
            col("is_onset").alias("event_start"),
        )
        store.write(_ALERT_STATE_TABLE, state_df)

    return start_update_stream(log, folder, process_batch, every)


def read_alert_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alert state for each server's latest bucket."""
    return Store(spark, folder).read(_ALERT_STATE_TABLE)
