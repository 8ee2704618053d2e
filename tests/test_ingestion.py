"""Tests for export file ingestion. All files are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import pytest

from faultcast.operators import exports
from faultcast.operators.exports import audit_deliveries, delivered_samples
from faultcast.sources.tables import read_table, get_schema_ddl
from tests.helpers import bucket_start, collect_sorted_tuples

HEADER = "timestamp_utc;instance;metric;value"
TIME = bucket_start(0).isoformat()


def create_deliveries_df(spark, *files):
    """Create a deliveries DataFrame from (name, delivery bucket, body) tuples, with IDs starting at 0."""
    return spark.createDataFrame(
        [
            (n, name, bucket_start(bucket), body)
            for n, (name, bucket, body) in enumerate(files)
        ],
        get_schema_ddl("export_files"),
    )


def build_readings_csv(*values):
    return "\n".join([HEADER, *(f"{TIME};a;cpu;{value}" for value in values)])


def test_csv_parsing_follows_header_and_quoting_rules(spark):
    instance_by_valid_line = {
        f"1;plain;cpu;{TIME};9;note": "plain",
        f'"2";"a;""b""";"cpu";"{TIME}";"";""': 'a;"b"',
        f'3;19" rack;cpu;{TIME}': '19" rack',
        f'4;"""";cpu;{TIME};;"{"long; " * 20_000}"': '"',
    }
    invalid_lines = [
        f"5;a;cpu;{TIME};9;note;",
        f'6;a;cpu;{TIME};9;"open',
        f'7;a;cpu;{TIME};"open""',
        "8;a;cpu",
        " ",
    ]
    header = 'value;"instance";metric;timestamp_utc;value;note'
    deliveries_df = create_deliveries_df(
        spark,
        (
            "f",
            0,
            "\ufeff\r\n"
            + "\r\n".join(
                [header, *instance_by_valid_line, "", header, *invalid_lines]
            ),
        ),
    )
    assert collect_sorted_tuples(
        delivered_samples(deliveries_df), "value", "instance"
    ) == list(enumerate(instance_by_valid_line.values(), start=1))
    assert collect_sorted_tuples(audit_deliveries(deliveries_df)) == [
        (0, "f", True, "ok", 10, 4, 6)
    ]


def test_large_file_is_parsed_across_multiple_partitions(spark, monkeypatch, setting):
    monkeypatch.setattr(exports, "CHUNK_LINES", 7)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    samples_df = delivered_samples(
        create_deliveries_df(spark, ("f", 0, build_readings_csv(*range(700))))
    )
    values, partition_ids = zip(
        *collect_sorted_tuples(
            samples_df.selectExpr("value", "spark_partition_id() AS task")
        )
    )
    assert (values, len(set(partition_ids))) == (tuple(range(700)), 8)
