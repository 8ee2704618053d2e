"""Tests for model persistence and the scoring job's options and outputs."""

from __future__ import annotations

import random
import shutil
from dataclasses import replace

import pandas as pd
import pytest
from faultcast.operators.flags import STATE_COLUMNS
from faultcast.plans.scoring import ScoringSettings, detect, run_scoring
from faultcast.plans.variants import run_refinement
from faultcast.settings import LIGHT
from faultcast.sources import models
from faultcast.sources.models import load_model
from faultcast.sources.tables import read_table
from tests.helpers import RAW_SCHEMA, bucket_start, collect_sorted_tuples

FAULT_BUCKETS = range(40, 60)


@pytest.fixture(scope="module")
def raw(spark):
    """Return raw samples for two healthy instances, one with too little history to train on and one with a memory leak."""
    rng = random.Random(0)
    buckets_by_instance = {
        "good:1": range(-150, 150),
        "good:2": range(-150, 150),
        "brief:1": range(3),
        "faulty:1": range(-20, 60),
    }
    rows = []
    for instance, buckets in buckets_by_instance.items():
        for bucket in buckets:
            mean_memory = (
                2 * bucket if instance == "faulty:1" and bucket in FAULT_BUCKETS else 50
            )
            rows.append(
                (
                    bucket_start(bucket).isoformat(),
                    instance,
                    "cpu",
                    str(rng.gauss(30, 2)),
                )
            )
            rows.append(
                (
                    bucket_start(bucket).isoformat(),
                    instance,
                    "mem",
                    str(rng.gauss(mean_memory, 2)),
                )
            )
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_refinement_removes_faulty_rows_first_and_saves_usable_model(
    spark, raw, tmp_path
):
    refined_df = run_refinement(raw, str(tmp_path), LIGHT, passes=1)
    assert set(
        collect_sorted_tuples(refined_df.where("removed_in = 1"), "instance", "t15")
    ) <= {("faulty:1", bucket_start(bucket)) for bucket in FAULT_BUCKETS}
    rescored_df = detect(
        raw, load_model(spark, str(tmp_path)), ScoringSettings(drop_warmup=True)
    )
    assert collect_sorted_tuples(
        rescored_df, "instance", "t15", "anomaly_score"
    ) == collect_sorted_tuples(refined_df, "instance", "t15", "anomaly_score")
