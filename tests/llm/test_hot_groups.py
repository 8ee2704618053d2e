"""Test that a hot key (a third of all rows) is spread across tasks when lookups are too large to broadcast."""

import pytest
from pyspark.sql.functions import spark_partition_id

from faultcast import workspace
from faultcast.llm import frames
from faultcast.llm.mixing import allocate_documents
from faultcast.llm.repeats import remove_repeats
from faultcast.llm.secret_scan import SecretLedger
from faultcast.llm.simhash import near_duplicate_groups

N_ROWS = 12_000
OPERATORS = {
    "scan": lambda df: SecretLedger(df.sparkSession).scan(df),
    "redact": lambda df: SecretLedger(df.sparkSession).redact(df),
    "near_duplicates": near_duplicate_groups,
    "repeats": lambda df: remove_repeats(df, 64),
    "mix": lambda df: allocate_documents(df, (5, 2, 1)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_spread_across_partitions(spark, setting, monkeypatch, name):
    # Synthetic hex strings that the scanner detects as secrets.
    docs_df = spark.range(0, N_ROWS, 1, 8).selectExpr(
        "id AS doc_id",
        "sha2(string(IF(id % 3 = 0, 0, id)), 512) AS text",
        "string(IF(id % 3 = 0, 0, id % 300)) AS source",
    )
    broadcast_result = sorted(OPERATORS[name](docs_df).collect())

    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 500)
    setting("spark.sql.shuffle.partitions", "32")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = workspace.materialize(OPERATORS[name](docs_df))
    assert sorted(result_df.collect()) == broadcast_result
    sizes = [
        row["count"]
        for row in result_df.filter("doc_id % 3 = 0")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == N_ROWS // 3 and max(sizes) <= sum(sizes) / 2
