"""End-to-end tests for the CLI commands, chained through files as a scheduler would run them."""

from __future__ import annotations

import random
from pathlib import Path

from faultcast.cli import main
from faultcast.sources.models import load_model
from tests.helpers import bucket_start


def test_pipeline_from_sample_files_to_published_alerts(spark, tmp_path, capsys):
    input_dir, ingest_dir, model_dir, results_dir, counters_dir, publish_dir = (
        str(tmp_path / name)
        for name in ("files", "ingested", "model", "results", "counters", "published")
    )
    Path(input_dir).mkdir()
    rng = random.Random(0)
    cpu_by_host = {
        "good": [rng.gauss(20, 2) for _ in range(200)] + [20, 20],
        "bad": [20] * 201 + [99],
    }
    for host, values in cpu_by_host.items():
        lines = [
            f"{bucket_start(n).isoformat()};{host}:9100;cpu_pct;{value}"
            for n, value in enumerate(values)
        ]
        Path(input_dir, f"{host}.csv").write_text(
            "\n".join(["timestamp_utc;instance;metric;value", *lines])
        )

    assert main(["score", input_dir, model_dir, results_dir]) == 1
    assert "Run training first" in capsys.readouterr().err

    assert main(["ingest", input_dir, ingest_dir]) == 0
    samples_path = f"{ingest_dir}/samples.parquet"
    assert (
        main(
            [
                "train",
                samples_path,
                model_dir,
                "--host",
                "good",
                "--preset",
                "light",
                "--window",
                "2",
            ]
        )
        == 0
    )
    assert (
        load_model(spark, model_dir).settings.window,
        load_model(spark, model_dir).settings.trees,
    ) == (2, 100)
    assert main(["score", input_dir, model_dir, results_dir, "--sustain", "1"]) == 0
    assert main(["alert", results_dir, counters_dir, publish_dir]) == 0
    assert main(["published", publish_dir]) == 0
    exposition = "".join(
        Path(path).read_text() for path in capsys.readouterr().out.split()
    )
    assert 'ia_event_start_total{exported_instance="bad:9100"} 1.0\n' in exposition
    assert (
        'ia_dominant_resource{exported_instance="bad:9100",resource="CPU"} 1.0\n'
        in exposition
    )
    assert 'ia_anomaly_sustained{exported_instance="good:9100"} 0.0\n' in exposition


def test_commands_accept_comma_separated_samples(spark, tmp_path, capsys):
    samples_path = tmp_path / "samples.csv"
    samples_path.write_text(
        f"instance,metric,value,timestamp_utc\na,disk,8,{bucket_start(0).isoformat()}\na,disk,4,{bucket_start(2).isoformat()}\n"
    )
    for command, *options in (["clean"], ["explore"], ["prepare", "--median-only"]):
        assert (
            main(
                [
                    command,
                    str(samples_path),
                    str(tmp_path / command),
                    "--sep",
                    ",",
                    *options,
                ]
            )
            == 0
        )
    assert "n_instances" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "clean" / "kept.parquet")).count() == 2
    processed_df = spark.read.parquet(str(tmp_path / "prepare" / "processed.parquet"))
    assert sorted(row.metrics["disk"] for row in processed_df.collect()) == [4, 6, 8]
