"""Parse delivered export files into raw samples, using each file's header for its column order.

A delivery is a row with ``file_id``, ``file_name``, ``delivered_at`` and the file contents in ``body``.
Bodies are split into chunks of lines before parsing, so a very large file is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    get,
    greatest,
    isnull,
    lit,
    posexplode_outer,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from faultcast.functions.delimited import is_fully_split, split_fields, unquote
from faultcast.functions.literals import string_array
from faultcast.operators.cleaning import (
    SAMPLE_FIELDS,
    clean,
    parse_samples,
    rejection_reason,
)
from faultcast.workspace import materialize_lookup

CHUNK_LINES = 1000


def superseded_file_ids(deliveries: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each delivery superseded by a later one with the same file name.

    On a timestamp tie, the higher id counts as later. Does not read ``body``.
    """
    versions = deliveries.select(
        "file_name", struct("delivered_at", "file_id").alias("version")
    )
    redelivered = (
        versions.groupBy("file_name")
        .agg(F.max("version").alias("latest"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        versions.join(redelivered, "file_name")
        .filter("version < latest")
        .select("version.file_id")
    )


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name."""
    return deliveries.join(
        materialize_lookup(superseded_file_ids(deliveries)), "file_id", "left_anti"
    )


def delivered_samples(
    deliveries: DataFrame, passthrough_cols: tuple[str, ...] = ("file_id",)
) -> DataFrame:
    """Return the valid, typed samples from all given deliveries, with ``passthrough_cols`` as the leading columns."""
    return clean(_parse_raw_lines(deliveries, passthrough_cols), passthrough_cols)


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Report each delivery's ``is_current`` flag, ``verdict``, and total, accepted and rejected line counts."""
    counts = (
        parse_samples(_parse_raw_lines(deliveries, ("file_id", "file_name")))
        .groupBy("file_id", "file_name", "verdict")
        .agg(
            count_if("is_line").alias("n_lines"),
            count_if(rejection_reason().isNull()).alias("n_kept"),
        )
    )
    superseded = superseded_file_ids(deliveries).withColumn("is_replaced", lit(True))
    return counts.join(superseded, "file_id", "left").select(
        "file_id",
        "file_name",
        isnull("is_replaced").alias("is_current"),
        "verdict",
        "n_lines",
        "n_kept",
        (col("n_lines") - col("n_kept")).alias("n_rejected"),
    )


def _parse_raw_lines(
    deliveries: DataFrame, passthrough_cols: tuple[str, ...]
) -> DataFrame:
    """Extract the four raw fields from each data line. All are null if the line or its file is malformed.

    A file with no data lines still produces one row, with ``is_line`` set to false.
    """
    line, fields = col("line"), col("fields")
    lines = (
        _split_into_chunks(deliveries, passthrough_cols)
        .withColumn("line", explode_outer("chunk"))
        .withColumn("fields", when(col("verdict") == "ok", split_fields(line)))
        .withColumn(
            "fits", (array_size(fields) <= col("width")) & is_fully_split(line, fields)
        )
    )
    field_exprs = {
        name: unquote(get(fields, col(f"{name}_at") - 1)) for name in SAMPLE_FIELDS
    }
    return lines.select(
        *passthrough_cols,
        "verdict",
        line.isNotNull().alias("is_line"),
        *(when(col("fits"), field).alias(name) for name, field in field_exprs.items()),
    )


def _split_into_chunks(
    deliveries: DataFrame, passthrough_cols: tuple[str, ...]
) -> DataFrame:
    """Split data lines into repartitioned chunks, each with its header's verdict, column count and field positions."""
    body = coalesce("body", lit(""))
    text = when(body.startswith("\ufeff"), substr(body, lit(2))).otherwise(body)
    lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    first_line = get("lines", 0)
    header_fields = split_fields(first_line)
    has_all_fields = (
        array_size(array_except(string_array(SAMPLE_FIELDS), "header")) == 0
    )
    chunk_starts = sequence(lit(2), greatest(size("lines"), lit(2)), lit(CHUNK_LINES))
    return (
        deliveries.select(*passthrough_cols, lines.alias("lines"))
        .withColumn(
            "header",
            when(
                is_fully_split(first_line, header_fields),
                transform(header_fields, unquote),
            ),
        )
        .select(
            *passthrough_cols,
            when(first_line.isNull(), "empty")
            .when(has_all_fields, "ok")
            .otherwise("bad_header")
            .alias("verdict"),
            array_size("header").alias("width"),
            *(
                array_position("header", name).cast("int").alias(f"{name}_at")
                for name in SAMPLE_FIELDS
            ),
            transform(
                chunk_starts, lambda start: F.slice("lines", start, CHUNK_LINES)
            ).alias("chunks"),
        )
        .select("*", posexplode_outer("chunks").alias("chunk_no", "chunk"))
        .drop("chunks")
        .repartition(*passthrough_cols, "chunk_no")
    )
