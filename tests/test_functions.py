"""Tests for parsing and labelling functions. All malformed inputs are synthetic."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime, timezone

from pyspark.sql.functions import col, unix_micros

from faultcast.functions.labels import (
    host_of,
    meets_threshold,
    resource_class,
    severity_label,
    severity_rank,
)
from faultcast.functions.literals import double_array, string_array
from faultcast.functions.parsing import (
    WHITE_SPACE,
    coerce_numeric,
    coerce_timestamp,
    strip,
)
from faultcast.functions.timeline import Timeline, utc_day

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def apply(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame([(x,) for x in inputs], f"x {data_type}")
    return df.select(column_fn(col("x")).alias("y")).toArrow()["y"].to_pylist()


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def mutate_strings(seeds, alphabet, count):
    """Return the seed strings plus ``count`` variants with up to three characters deleted, inserted or replaced."""
    rng = random.Random(1)
    texts = list(seeds)
    for _ in range(count):
        chars = list(rng.choice(seeds))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 1)] = rng.choice(["", *alphabet])
        texts.append("".join(chars))
    return texts


def test_timestamp_parsing_matches_standard_library(spark):
    def parse_with_stdlib(text):
        text = text.strip(WHITE_SPACE)
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
            text,
            re.ASCII,
        ):
            return None
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return (
            timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc) - EPOCH
        ) // EPOCH.resolution

    seeds = [
        "2025-09-08T10:15:59Z",
        "2024-02-29 23:59:59",
        "2025-09-08T05:45:00.239+05:45",
        "1969-12-31T19:00:00.000001-05:00",
        "0001-01-01 00:00:00.5",
        "1582-10-10T12:00:00+23:59",
        "\u00a02025-12-31T00:00:00-18:00\t",
    ]
    texts = mutate_strings(seeds, "0123456789-:+.TZz \n\u2003٤", 30_000)
    parsed = apply(spark, lambda text: unix_micros(coerce_timestamp(text)), texts)
    assert [
        (text, actual)
        for text, actual in zip(texts, parsed)
        if actual != parse_with_stdlib(text)
    ] == []


def test_numeric_parsing_matches_standard_library(spark):
    def parse_with_stdlib(text):
        text = text.strip(WHITE_SPACE)
        is_decimal = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    seeds = [
        "41.7",
        ".5",
        "+18",
        "4.15e1",
        "-2.5E-4",
        "1e999",
        "0x1.8p1",
        "NaN",
        "Infinity",
        "7.",
        "1d",
        "9" * 400,
        "",
    ]
    texts = mutate_strings(seeds, "0123456789+-.,eEdfxXp_% \t\u00a0\x00٤", 20_000)
    parsed = apply(spark, coerce_numeric, texts)
    assert [
        (text, actual)
        for text, actual in zip(texts, parsed)
        if actual != parse_with_stdlib(text)
    ] == []


def test_custom_format_timestamps_are_parsed_as_utc(spark):
    cases = {
        " 08/09/2025 10:15": datetime(2025, 9, 8, 10, 15, tzinfo=timezone.utc),
        "soon": None,
        None: None,
    }
    assert_cases(spark, lambda text: coerce_timestamp(text, "dd/MM/yyyy HH:mm"), cases)


def test_strip_removes_only_surrounding_whitespace(spark):
    cases = {
        f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
        "à": "à",
        "~x\u00a0": "~x",
        "\u200bx": "\u200bx",
        " ": "",
        None: None,
    }
    assert_cases(spark, strip, cases)


def test_host_is_the_text_before_the_first_colon(spark):
    assert_cases(
        spark,
        host_of,
        {
            "10.0.0.2:9100": "10.0.0.2",
            " 10.0.0.1 :9100": "10.0.0.1",
            "host": "host",
            "[::1]:9100": "[",
        },
    )


def test_resource_class_uses_first_matching_keyword(spark):
    cases = {
        "max_CPU_pct": "CPU",
        "disk_cpu": "CPU",
        "mem_disk": "DISK",
        "memory_usage": "MEMORY",
        "net": "OTHER",
        None: "OTHER",
    }
    assert_cases(spark, resource_class, cases)


def test_severity_thresholds_are_exclusive(spark):
    scores = [0.55, 0.56, 0.65, 0.66, 0.80, 0.81, math.nan, None]
    assert apply(spark, severity_label, scores, "double") == [
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
        "HIGH",
        "CRITICAL",
        "LOW",
        "LOW",
    ]
    assert_cases(
        spark,
        severity_rank,
        {
            "NONE": 0,
            "LOW": 1,
            "MEDIUM": 2,
            "HIGH": 3,
            "CRITICAL": 4,
            "high": 0,
            None: 0,
        },
    )


def test_threshold_is_inclusive_and_missing_scores_are_normal(spark):
    scores = [0.59, 0.6, math.nan, None]
    assert apply(
        spark, lambda score: meets_threshold(score, 0.6), scores, "double"
    ) == [False, True, False, False]


def test_pre_epoch_timestamps_floor_to_utc_buckets(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=timezone.utc)
    assert_cases(
        spark,
        Timeline(step_seconds=600).bucket,
        {timestamp: timestamp.replace(minute=50, second=0, microsecond=0)},
        "timestamp",
    )
    assert_cases(spark, utc_day, {timestamp: timestamp.date()}, "timestamp")


def test_array_literals_preserve_edge_case_values(spark):
    texts = ["it's", "\\", "${env:HOME}", "°\n", ""]
    numbers = [0.1 + 0.2, -1e-320, math.inf]
    assert tuple(
        spark.range(1).select(string_array(texts), double_array(numbers)).first()
    ) == (texts, numbers)
