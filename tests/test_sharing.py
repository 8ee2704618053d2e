"""Tests for sample pseudonymization. All hosts are synthetic."""

from __future__ import annotations
from faultcast.operators.cleaning import clean
from faultcast.operators.pseudonyms import build_pseudonym_mapping
from faultcast.plans.sharing import run_pseudonymization
from tests.helpers import bucket_start, collect_sorted_tuples

PSEUDONYMS = {
    "Web:80": "host-1:1",
    "web": "host-2:1",
    "web:100": "host-2:2",
    "web:99": "host-2:3",
    "web-b:1": "host-3:1",
    "wéb:80": "host-4:1",
}


def test_host_with_many_ports_is_numbered_consecutively_across_partitions(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    samples_df = spark.range(3000).selectExpr(
        "IF(id < 2000, 'm:', IF(id < 2500, 'a', 'z')) || id AS instance"
    )
    pseudonyms = dict(
        collect_sorted_tuples(
            build_pseudonym_mapping(samples_df, None), "instance", "new_instance"
        )
    )
    host_instances = sorted(
        instance for instance in pseudonyms if instance.startswith("m:")
    )
    assert [pseudonyms[instance] for instance in host_instances] == [
        f"host-501:{n}" for n in range(1, 2001)
    ]
    assert (pseudonyms["a2000"], pseudonyms["z2999"]) == ("host-1:1", "host-1001:1")
