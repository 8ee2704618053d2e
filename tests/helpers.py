"""Build small inputs, and compare results."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from faultcast.functions.timeline import QUARTER_HOURS

BLOCK_BUCKETS = QUARTER_HOURS.block_buckets
RAW_SCHEMA = "timestamp_utc string, instance string, metric string, value string"


def bucket_start(bucket: int) -> datetime:
    """The start of a bucket, counted from a midnight at which a time block begins."""
    return datetime.fromtimestamp(954 * BLOCK_BUCKETS * 900, timezone.utc) + timedelta(
        minutes=15 * bucket
    )


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """A result in pandas, with times as UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, table.column_names).to_pandas()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """The given columns, or all, as tuples sorted by those columns. Times are aware."""
    columns = columns or rows.columns
    return [
        tuple(row.values())
        for row in rows.select(*columns).orderBy(*columns).toArrow().to_pylist()
    ]


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan as ``explain`` prints it. Unlike captured output, this works in several threads at once."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


class SimulatedCrash(Exception):
    """Stands for the sudden end of a job."""


def crash_at_call(owner: type, method: str, number: int = 1, after: bool = False):
    """A context in which a job stops just before, or just ``after``, that call of a method."""
    original, calls = getattr(owner, method), count(1)

    def stopping(*arguments, **keywords):
        if next(calls) != number:
            return original(*arguments, **keywords)
        if after:
            original(*arguments, **keywords)
        raise SimulatedCrash

    return patch.object(owner, method, stopping)


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run DuckDB's SQL over the tables of a folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}{'/*.parquet' if path.is_dir() else ''}'"
            )
        return to_pandas(pa.table(connection.sql(sql)))


def assert_same_rows(
    actual: DataFrame | pd.DataFrame, expected: DataFrame | pd.DataFrame
) -> None:
    """The same columns and, in any order, the same rows. Fractions may differ in their last digits."""
    actual, expected = (
        side if isinstance(side, pd.DataFrame) else to_pandas(side)
        for side in (actual, expected)
    )
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    fractions = [name for name in actual.columns if actual[name].dtype.kind == "f"]
    order = [name for name in actual.columns if name not in fractions] + fractions
    actual, expected = (
        side.sort_values(order, ignore_index=True) for side in (actual, expected)
    )
    for name in order:
        if name in fractions:
            np.testing.assert_allclose(
                actual[name],
                expected[name].astype(float),
                rtol=1e-10,
                atol=1e-9,
                err_msg=name,
            )
        else:
            pd.testing.assert_series_equal(
                actual[name], expected[name], check_dtype=False
            )
