"""Helpers for adding result columns to a DataFrame while preserving its other columns.

All operators follow the same convention: an output column replaces an input column of the same name,
and all other input columns are passed through unchanged.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    translate,
    unhex,
    xxhash64,
)

from faultcast.workspace import materialize, materialize_and_check_broadcast

# In a shuffle join, each key gets one salt bucket per this many rows.
ROWS_PER_SALT = 20_000
# Broadcast the hashes of at most this many of the most frequent keys. No other key can hold a large share of the rows.
_MAX_HOT_KEYS = 100_000


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_hash(text: Column) -> Column:
    """Return the SHA-256 digest of the text as 32 bytes."""
    return unhex(sha2(text, 256))


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def with_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct_col)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns that ``derive`` builds from each match (a struct, or null if none).

    ``keys`` maps each join key of the lookup table to an expression over ``rows``. See :func:`join_lookup`
    for the join strategy.
    """
    match_col = temp_column_name()
    aliases = {key: temp_column_name() for key in keys}
    keyed = rows.withColumns(
        {
            aliases[key]: expr.cast(lookup_df.schema[key].dataType)
            for key, expr in keys.items()
        }
    )
    materialized, can_broadcast = materialize_and_check_broadcast(lookup_df)
    matches = materialized.select(
        *(col(key).alias(name) for key, name in aliases.items()),
        struct("*").alias(match_col),
    )
    joined = _skew_aware_join(
        keyed, matches, can_broadcast, list(aliases.values()), "left"
    )
    return joined.withColumns(dict(derive(col(match_col)))).drop(
        match_col, *aliases.values()
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left or inner join on ``key``, which must have the same type on both sides and may be skewed in ``rows``.

    If the lookup table is small enough to broadcast, ``rows`` is not shuffled. Otherwise ``rows`` is
    scanned twice: once to count its keys, and once to shuffle it with the hot keys salted.
    """
    return _skew_aware_join(
        rows, *materialize_and_check_broadcast(lookup_df), [key], how
    )


def _skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    can_broadcast: bool,
    keys: list[str],
    how: str,
) -> DataFrame:
    if can_broadcast:
        return rows.join(broadcast(lookup_df), keys, how)
    # Salt manually: AQE detects skew by compressed size, and duplicate texts compress to almost nothing.
    hash_col = temp_column_name()
    n_salts_col = temp_column_name()
    salt_col = temp_column_name()
    salt_counts = rows.groupBy(xxhash64(*keys).alias(hash_col)).agg(
        ceil(count("*") / ROWS_PER_SALT).alias(n_salts_col)
    )
    hot_keys = broadcast(
        materialize(
            salt_counts.filter(col(n_salts_col) > 1)
            .orderBy(desc(n_salts_col))
            .limit(_MAX_HOT_KEYS)
        )
    )
    n_salts = coalesce(n_salts_col, lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        with_salt_counts = df.withColumn(hash_col, xxhash64(*keys)).join(
            hot_keys, hash_col, "left"
        )
        return with_salt_counts.withColumn(salt_col, salt_expr).drop(
            hash_col, n_salts_col
        )

    # Salt by partition id: it spreads even identical rows and, unlike a random salt, is stable across task retries.
    salted_rows = add_salt(rows, spark_partition_id() % n_salts)
    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, salt_col], how
    ).drop(salt_col)
