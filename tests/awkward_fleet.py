"""Generate a small synthetic fleet that covers the jobs' edge cases.

Its time series cross block boundaries and skip whole blocks, its names need escaping, some metric names
differ only in case, and its raw text is deliberately malformed. All of the data is made up for the tests.
"""

from __future__ import annotations

import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import BLOCK_BUCKETS, bucket_start

SERVERS = (
    "10.0.0.1:9100",
    "10.0.0.1:9101",
    "10.0.0.2 :9100",
    'rack "b";1,x:9100',
    "LAB\\nœud\nB\r1",
    "[::1]:9100",
    "bare",
)
METRICS = (
    "cpu_pct",
    "CPU_pct",
    "mem_pct",
    "disk_pct_C:",
    "Disk_cpu_wait",
    "net_mbps",
    "temp °C`.x",
)
BAD_TIMES = (
    None,
    "",
    "2025-02-30T00:00:00Z",
    "2025-09-21T24:00:00",
    "2025-09-21",
    "0000-01-01 00:00:00",
    "soon",
)
BAD_VALUES = (
    None,
    "",
    "NaN",
    "+Inf",
    "1e999",
    "41,7",
    "88%",
    "1d",
    "0x1p3",
    "1_0",
    "٤٢",
)
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")


def write_edge_case_fleet(folder: Path, model_folder: Path, seed: int = 7) -> None:
    """Write all monitoring tables. The model is a reduced, partly corrupted copy of the one in ``model_folder``."""
    rng = random.Random(seed)
    str_type = pa.string()

    def write_table(name: str, rows: list[tuple], **columns: pa.DataType) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")

    write_table(
        "metric_samples",
        _generate_samples(rng, range(-60, 50)),
        timestamp_utc=str_type,
        instance=str_type,
        metric=str_type,
        value=str_type,
    )
    write_table(
        "export_files",
        _generate_deliveries(rng),
        file_id=pa.int64(),
        file_name=str_type,
        delivered_at=_UTC_TIMESTAMP,
        body=str_type,
    )
    write_table(
        "baseline_hosts",
        [(ip,) for ip in ("10.0.0.1", "10.0.0.1", "10.0.0.2", None, "bare:1", "gone")],
        ip=str_type,
    )
    write_table(
        "incidents",
        _generate_incidents(rng),
        incident_id=pa.int64(),
        server=str_type,
        started_at=_UTC_TIMESTAMP,
        ended_at=_UTC_TIMESTAMP,
        cause=str_type,
    )
    write_table(
        "score_log",
        _generate_score_log(rng),
        t15=_UTC_TIMESTAMP,
        server=str_type,
        anomaly_score=pa.float64(),
        threshold=pa.float64(),
        dominant_metric=str_type,
        scored_at=_UTC_TIMESTAMP,
    )
    counters = [
        (SERVERS[0], 5, bucket_start(2 * BLOCK_BUCKETS + 39)),
        (SERVERS[1], 2, bucket_start(-10)),
        (SERVERS[3], 9, None),
        ("retired", 4, bucket_start(-900)),
    ]
    write_table(
        "event_counters",
        counters,
        server=str_type,
        event_start_total=pa.int64(),
        last_t15=_UTC_TIMESTAMP,
    )
    _write_model(rng, folder, model_folder)


def _generate_samples(rng: random.Random, buckets: range) -> list[tuple]:
    rows = []
    for server_index, server in enumerate(SERVERS):
        active_buckets = {5: buckets[10:30], 6: buckets[-1:]}.get(
            server_index, buckets[3 * server_index :]
        )
        for metric in METRICS:
            # Some metrics are missing on a server, and some start late.
            start_offset = (
                rng.choice([0, 0, 0, 15, len(buckets)]) if metric != "net_mbps" else 0
            )
            for bucket in active_buckets[start_offset:]:
                is_outage = server_index == 1 and -4 <= bucket < 3
                for _ in range(
                    0 if is_outage else rng.choice([0, 1, 1, 1, 1, 1, 1, 3])
                ):
                    mean = 95 if server_index == 3 and bucket > -5 else 40
                    rows.append(
                        _generate_sample(
                            rng, bucket, server, metric, rng.gauss(mean, 4)
                        )
                    )
    # Simulate a clock reset: one sample is timestamped more than two blocks early.
    rows.append(
        (
            bucket_start(buckets[0] - 2 * BLOCK_BUCKETS - 70).isoformat(),
            SERVERS[4],
            "cpu_pct",
            "12.5",
        )
    )
    rng.shuffle(rows)
    return rows


def _generate_sample(
    rng: random.Random, bucket: int, server: str, metric: str, value: float
) -> tuple:
    timestamp = bucket_start(bucket) + timedelta(
        seconds=rng.choice([0, 1, 450.25, 899.999999])
    )
    tz = timezone(timedelta(minutes=rng.choice([0, 345, -300, 23 * 60])))
    timestamp_str = rng.choice(
        [
            timestamp.astimezone(tz).isoformat(),
            f"{timestamp:%Y-%m-%d %H:%M:%S}",
            f" {timestamp:%Y-%m-%dT%H:%M:%SZ}\t",
        ]
    )
    row = [
        timestamp_str,
        rng.choice([server, server, f"\u00a0{server}\u2003"]),
        metric,
        rng.choice([f"{value:.3f}", f" {value:+.4e}"]),
    ]
    if rng.random() < 0.08:
        field_index = rng.randrange(4)
        row[field_index] = rng.choice(
            [BAD_TIMES, (None, "", " \t"), (None, ""), BAD_VALUES][field_index]
        )
    return tuple(row)


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    def format_csv_field(field: str | None) -> str:
        field = (field or "").replace("\n", " ")
        return (
            '"' + field.replace('"', '""') + '"'
            if ";" in field or rng.random() < 0.2
            else field
        )

    samples = _generate_samples(rng, range(40, 90))
    bodies = [
        None,
        "",
        "\ufeff\r\n\n",
        "timestamp_utc;instance;metric;value",
        "timestamp_utc,instance,metric,value\n1,2,3,4\n",
    ]
    for file_index in range(8):
        header = rng.sample(["timestamp_utc", "instance", "metric", "value", "site"], 5)
        lines = [";".join(map(format_csv_field, header))]
        for sample in samples[file_index::8]:
            fields = dict(
                zip(("timestamp_utc", "instance", "metric", "value"), sample),
                site='north; "2"',
            )
            line = ";".join(format_csv_field(fields[name]) for name in header)
            bad_lines = [
                "",
                lines[0],
                line + ";more",
                line + ';"open',
                line.rpartition(";")[0],
            ]
            lines += rng.choices([line, *bad_lines], [30, 1, 1, 1, 1, 1])
        bodies.append(
            rng.choice(["", "\ufeff", "\n"]) + rng.choice(["\n", "\r\n"]).join(lines)
        )
    # Some files are redelivered, including with tied timestamps, and an empty delivery replaces a non-empty one.
    file_names = ["e", "f", "g", "h", "i", "a", "a", "b", "b", "c", "d", "e", "j"]
    delivery_hours = [60, 1, 2, 3, 4, 30, 5, 6, 6, 7, 28, 8, 55]
    rows = [
        (file_id, f"{name}.csv", bucket_start(4 * hour), body)
        for file_id, (name, hour, body) in enumerate(
            zip(file_names, delivery_hours, bodies)
        )
    ]
    rng.shuffle(rows)
    return rows


def _generate_score_log(rng: random.Random) -> list[tuple]:
    # One block has only three rows, so a run of anomalies can span two block boundaries.
    buckets = [
        *range(-60, 40),
        *range(BLOCK_BUCKETS + 5, BLOCK_BUCKETS + 8),
        *range(2 * BLOCK_BUCKETS, 2 * BLOCK_BUCKETS + 40),
    ]
    rows = [(bucket_start(0), "lonely", 0.9, 0.6, None, bucket_start(1))]
    for server_index, server in enumerate(SERVERS):
        is_anomaly = False
        for bucket_index, bucket in enumerate(buckets):
            is_anomaly ^= rng.random() < (0.05 if is_anomaly else 0.2)
            score = round(
                rng.uniform(0.6, 0.9) if is_anomaly else rng.uniform(0.3, 0.6), 2
            )
            score = rng.choices([score, None, float("nan")], [60, 1, 1])[0]
            # Use fixed scores so that the first four servers' alerts start exactly in their latest bucket.
            remaining_buckets = len(buckets) - bucket_index
            use_fixed_score = server_index < 4 and remaining_buckets <= 9
            if use_fixed_score:
                score = 0.1 if remaining_buckets == 9 else 0.7
            dominant_metric = rng.choice(
                [
                    "max_CPU_pct",
                    "std_disk_cpu",
                    "mean_disk_io",
                    "trend_memory",
                    "net",
                    None,
                ]
            )
            rows += [
                (
                    bucket_start(bucket),
                    server,
                    score,
                    0.6,
                    dominant_metric,
                    bucket_start(bucket // 4 * 4 + 4),
                )
            ] * rng.choice([1, 1, 1, 2])
            if not use_fixed_score and rng.random() < 0.06:
                rows.append(
                    (
                        bucket_start(bucket),
                        server,
                        rng.choice([0.65, 0.8, 0.2, None]),
                        0.6,
                        None,
                        bucket_start(bucket + 120),
                    )
                )
        rows.append(
            (bucket_start(-70 - server_index), server, 0.7, 0.6, None, bucket_start(20))
        )
    rng.shuffle(rows)
    return rows


def _generate_incidents(rng: random.Random) -> list[tuple]:
    rows = []
    for incident_id in range(40):
        bucket = rng.choice(
            [rng.randrange(-70, 45), 2 * BLOCK_BUCKETS + rng.randrange(45)]
        )
        started_at = bucket_start(bucket) + timedelta(minutes=rng.choice([0, 0, 7]))
        default_end = started_at + timedelta(minutes=15 * rng.randrange(-2, 14))
        (ended_at,) = rng.choices(
            [default_end, started_at + timedelta(days=44), None], [12, 1, 1]
        )
        server = rng.choice([*SERVERS, *SERVERS, None, "unknown"])
        cause = rng.choice(["CPU hog", "Disk full", "out of MEMORY", "?", None])
        rows.append(
            (
                incident_id,
                server,
                None if incident_id == 0 else started_at,
                ended_at,
                cause,
            )
        )
    return rows


def _write_model(rng: random.Random, folder: Path, source_folder: Path) -> None:
    """Write a 60-tree model with non-contiguous tree IDs, some null splits, and one metric with no imputation rule."""

    def rename_feature(name: str | None) -> str | None:
        return name and name.replace("disk_pct_C:", "net_mbps")

    for name in ("model_features", "model_nodes", "model_settings"):
        table = pq.read_table(source_folder / f"{name}.parquet")
        rows = table.to_pylist()
        if name == "model_features":
            rows = [
                {
                    **row,
                    "feature_name": rename_feature(row["feature_name"]),
                    "feature_no": 2 * row["feature_no"],
                }
                for row in rows
            ]
        if name == "model_nodes":
            rows = [
                {**row, "feature_name": rename_feature(row["feature_name"])}
                for row in rows
                if row["tree_id"] in range(3, 123, 2)
            ]
            for row in rng.sample(rows, 200):
                row[rng.choice(["feature_name", "cut"])] = None
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
