"""Schemas, readers and writers for the monitoring tables, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from faultcast.errors import InvalidInputError, MissingInputError
from faultcast.sources.files import Location

TABLE_SCHEMAS = {
    "metric_samples": {
        "timestamp_utc": "string",
        "instance": "string",
        "metric": "string",
        "value": "string",
    },
    "export_files": {
        "file_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp",
        "body": "string",
    },
    "baseline_hosts": {"ip": "string"},
    "incidents": {
        "incident_id": "bigint",
        "server": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "cause": "string",
    },
    "score_log": {
        "t15": "timestamp",
        "server": "string",
        "anomaly_score": "double",
        "threshold": "double",
        "dominant_metric": "string",
        "scored_at": "timestamp",
    },
    "event_counters": {
        "server": "string",
        "event_start_total": "bigint",
        "last_t15": "timestamp",
    },
    "model_features": {
        "feature_name": "string",
        "feature_no": "bigint",
        "center": "double",
        "spread": "double",
    },
    "model_nodes": {
        "tree_id": "bigint",
        "node_no": "bigint",
        "feature_name": "string",
        "cut": "double",
        "n_rows": "bigint",
    },
    "model_settings": {"setting": "string", "amount": "double"},
    "model_instances": {"instance": "string", "ip": "string", "n_buckets": "bigint"},
}


def get_schema_ddl(name: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[name].items()
    )


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema. Raise if the table or a declared column is missing."""
    path = table_path(folder, name)
    if not Location(spark, path).exists():
        raise MissingInputError(f"The table {name} is missing: {path}")
    df = spark.read.parquet(path)
    missing_columns = [
        column for column in TABLE_SCHEMAS[name] if column not in df.columns
    ]
    if missing_columns:
        raise InvalidInputError(
            f"The table {path} lacks the columns {missing_columns}."
        )
    if "timestamp_ntz" in dict(df.dtypes).values():
        # Re-read timestamp_ntz columns as timestamp to interpret them as UTC. A cast would use the session time zone.
        read_schema = ", ".join(
            f"`{column}` {dtype.removesuffix('_ntz')}" for column, dtype in df.dtypes
        )
        df = spark.read.schema(read_schema).parquet(path)
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in TABLE_SCHEMAS[name].items()
        )
    )


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the named table to ``folder``, overwriting any previous run's output, and return it as stored."""
    path = table_path(folder, name)
    make_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def make_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer in overwrite mode. Raise if ``path`` contains anything other than previous Spark output."""
    unexpected = [
        name
        for name in Location(df.sparkSession, path).names()
        if not name.startswith(("part-", "_", "."))
    ]
    if unexpected:
        raise InvalidInputError(
            f"{path} is not overwritten, because it holds {unexpected[:3]}."
        )
    return df.write.mode("overwrite")
