"""Tests for sample files with different CSV layouts. All lines are synthetic, and some are intentionally malformed."""

import logging

import pytest

from faultcast.cli import main
from faultcast.operators.cleaning import clean
from faultcast.plans.scoring import run_scoring
from tests.helpers import bucket_start, collect_sorted_tuples

DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"
FILES = {
    "plain.csv": 'timestamp_utc;instance;metric;value\nt;a;cpu;1\nt;a;cpu;41;7\nt;"open;cpu;9\nt;a;cpu;2\nt;a;cpu;"9',
    "other_order.csv": '\ufeff\r\nvalue;note;"metric";instance;timestamp_utc\r\n3;"x;y";cpu;b"c;t\r\n\r\n',
    "breaks.csv": 'instance;timestamp_utc;metric;value\n"c\n\n""d";t;cpu;4\n"e\n";t;"m\nn";5\n"f;t;m;8\n"g;t;m;8\n',
    "empty.csv": "",
}


def test_job_accepts_custom_separator_and_time_pattern(spark, tmp_path, caplog):
    input_path = tmp_path / "samples.csv"
    input_path.write_text(
        "timestamp_utc|instance|metric|value\n2026/01/05 10:00|a|cpu|1\n"
    )
    options = ["--sep", "|", "--time-pattern", "yyyy/MM/dd HH:mm"]
    with caplog.at_level(logging.INFO, "faultcast"):
        assert main(["prepare", str(input_path), str(tmp_path / "out"), *options]) == 0
    assert "a 2026-01-05 10:00:00 {'cpu': 1.0}" in caplog.messages
