"""Small synthetic traces for tests, with deliberately injected data quality issues."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tracetide.functions.time import SECOND
from tracetide.schema import METRICS, RECORD_COLUMNS, USAGE_SCHEMA
from tracetide.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
}
LARGE_JOB_ID = 6_000_000_007


def record(
    start_s, end_s, job=1, task=0, machine=10, cpu=1.0, file_no=0, **overrides
) -> dict:
    """Build a usage record from times given in seconds. Every metric defaults to ``cpu`` unless overridden."""
    times = {"start_time": start_s, "end_time": end_s}
    times = {
        name: None if seconds is None else round(seconds * SECOND)
        for name, seconds in times.items()
    }
    ids = {"job_id": job, "task_index": task, "machine_id": machine, "file_no": file_no}
    return times | ids | dict.fromkeys(METRICS, cpu) | overrides


def to_arrow(rows: list[dict], schema: str) -> pa.Table:
    """Convert rows to an Arrow table, given a Spark DDL schema of primitive types."""
    fields = [column.split() for column in schema.split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def to_spark(
    spark: SparkSession, rows: list[dict], schema: str = USAGE_SCHEMA
) -> DataFrame:
    """Convert rows to a Spark DataFrame."""
    return spark.createDataFrame(to_arrow(rows, schema))


def write_parquet(path: Path, rows: list[dict], schema: str) -> None:
    """Write rows to a Parquet file atomically, so a stream watching the directory never reads a partial file."""
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(to_arrow(rows, schema), temp_path)
    temp_path.rename(path)


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def to_csv_line(row: dict, **fields: str) -> str:
    """Serialize a record as a CSV line, overriding the raw text of any columns given in ``fields``."""
    return ",".join(
        fields.get(name, "" if row[name] is None else str(row[name]))
        for name in RECORD_COLUMNS
    )


def write_input_folder(input_dir: Path, rows: list[dict]) -> str:
    """Write records as raw CSV input files, one per ``file_no``, and return the directory path."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for file_no in {row["file_no"] for row in rows}:
        lines = [to_csv_line(row) for row in rows if row["file_no"] == file_no]
        (input_dir / f"part-{file_no:05d}-of-00500.csv").write_text("\n".join(lines))
    return str(input_dir)


# Three files: the first two overlap in time, and the third starts after a gap.
HANDWRITTEN_RECORDS = [
    record(600, 900, job=1, cpu=0.5, mean_disk_io_time=0.125),
    record(600, 900, job=2, machine=11, cpu=0.25, mean_disk_io_time=None),
    record(900, 1200, job=1, cpu=1.0, mean_disk_io_time=0.25),
    record(1000, 1100, job=2, task=1, machine=None, cpu=8.0, mean_disk_io_time=0.5),
    record(1150, 1500, job=1, task=1, cpu=2.0, mean_disk_io_time=None),
    record(1200, 1500, job=2, machine=11, cpu=4.0, mean_disk_io_time=None, file_no=1),
    record(1500, 1500, job=2, machine=11, cpu=16.0, mean_disk_io_time=1.0, file_no=1),
    record(1800, 2100, job=2, machine=11, cpu=0.125, mean_disk_io_time=None, file_no=2),
]


def generate_adversarial_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all five tables with negative timestamps, infinities, hot keys, duplicates, ties and malformed text."""
    rng = random.Random(seed)
    usage = _generate_adversarial_usage(rng)
    return {
        "task_usage": usage,
        "usage_resends": _generate_adversarial_resends(rng, usage),
        "usage_lines": _generate_adversarial_usage_lines(rng, usage),
        "series_lines": _generate_adversarial_series_lines(rng),
        "series_requests": _generate_adversarial_requests(rng),
    }


def shift_records(rows: list[dict], offset_s: int) -> list[dict]:
    """Shift records forward by ``offset_s`` seconds and assign new job IDs, except for long-running jobs 1 and 2."""
    offsets = {
        "start_time": offset_s * SECOND,
        "end_time": offset_s * SECOND,
        "job_id": 10**10,
    }
    shifted_rows = [
        row
        | {name: row[name] + offsets[name] for name in offsets if row[name] is not None}
        for row in rows
    ]
    return [
        new | {"job_id": old["job_id"]} if old["job_id"] in (1, 2) else new
        for old, new in zip(rows, shifted_rows)
    ]


def _generate_adversarial_usage(rng: random.Random) -> list[dict]:
    def sample_metric() -> float | None:
        if rng.random() < 0.03:
            return rng.choice(
                [None, None, math.nan, math.inf, -math.inf, 0.0, -0.25, 4096.0]
            )
        return rng.randrange(1, 512) / 1024

    def generate_record(start_s: float, duration_s: float, *ids: int) -> dict:
        file_no = max(0, int(start_s // 1_600)) + rng.choice([0] * 12 + [1, 60, 130])
        return record(
            start_s,
            start_s + duration_s,
            *ids,
            file_no=file_no,
            **{name: sample_metric() for name in METRICS},
        )

    rows = [
        generate_record(-9_000.5, 400, 1, 0, 10),
        generate_record(700_000, 100.75, 2, 0, 10),
    ]
    for center_s in (0, 86_400, 259_200, 345_600, 660_000):
        for start_s in range(center_s - 4_500, center_s + 4_500, 300):
            recurring_tasks = [
                (LARGE_JOB_ID, 0, 10),
                (LARGE_JOB_ID, 1, 11),
                (1, 0, 10),
                (2, 0, rng.choice([10, 11, 11])),
            ]
            rows += [
                generate_record(start_s, 300, *ids)
                for ids in recurring_tasks
                if rng.random() < 0.85
            ]
        for _ in range(60):
            start_s = (
                center_s + rng.randrange(-24, 24) * 150 + rng.choice([0, 0, 0.25, 7])
            )
            duration_s = rng.choice(
                [-60, 0, 0.5, 45, 150, 300, 300, 900, 3_600, 11_000]
            )
            job = rng.choice(
                [
                    LARGE_JOB_ID,
                    -3,
                    center_s + rng.randrange(10, 22),
                    center_s + rng.randrange(10, 22),
                ]
            )
            rows.append(
                generate_record(
                    start_s,
                    duration_s,
                    job,
                    rng.randrange(8),
                    rng.choice([10, 10, 12, 13, 14]),
                )
            )
    rows += [
        generate_record(20_000 + 1_800 * burst + burst % 3 * 90, 120, 5, 0, 15)
        for burst in range(9)
    ]
    rows += [
        record(30_000 + 600 * step, 30_600 + 600 * step, job=6, cpu=0.5, file_no=20)
        for step in range(40)
    ]
    rows += [
        record(50_000, 50_300, job=job, cpu=float(job % 2), file_no=31)
        for job in range(30, 36)
    ]
    rows += [
        record(None, None, job=7, machine=99, file_no=777),
        record(5, None, job=8, file_no=778),
    ]
    rows += [row | {rng.choice(RECORD_COLUMNS): None} for row in rng.sample(rows, 150)]
    rows += [
        row | {"file_no": row["file_no"] + rng.choice([0, 200])}
        for row in rng.sample(rows, 60)
    ]
    rows += [rows[40]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_adversarial_resends(rng: random.Random, usage: list[dict]) -> list[dict]:
    originals = rng.sample(usage, 50) + [
        row for row in usage if row["machine_id"] is None
    ]
    overrides = [
        {},
        {"mean_cpu_usage": None},
        {"mean_cpu_usage": 3.0},
        {"job_id": 404},
        {"task_index": None},
    ]
    overrides += [
        {"end_time": 0},
        {"file_no": 900},
        {"start_time": 800_000 * SECOND, "end_time": 800_900 * SECOND},
    ]
    return [
        rng.choice(originals)
        | rng.choice(overrides)
        | {"resend_id": resend_id, "delivery_no": rng.randrange(1, 4)}
        for resend_id in range(160)
    ]


def _generate_adversarial_usage_lines(
    rng: random.Random, usage: list[dict]
) -> list[dict]:
    file_names = [
        f"part-{file_no:05d}-of-00500.csv"
        for file_no in (0, 1, 249, 250, 299, 300, 499, 612)
    ]
    file_names += [
        "part-00001-of-00002.csv",
        "PART-00002-of-00500.csv",
        "part-00003-of-00500.csv ",
        "notes (1)+%20.txt",
    ]
    file_names += [
        "_SUCCESS",
        ".hidden",
        "copy.csv.gz",
        "../up:here",
        "zażółć*.csv",
        "",
    ]
    edge_case_values = [
        "nan",
        "Inf",
        "1d",
        "0x10",
        " 7 ",
        "+7",
        "600.0",
        "1e3",
        "1e",
        ".",
        ".5",
        "5.",
        " NaN ",
        "١٢",
        '"3"',
    ]
    edge_case_values += [
        '"1,5"',
        '"',
        '""',
        " ",
        "9223372036854775808",
        "0000000000000000000042",
        "1e50",
        "\t1",
        "-",
    ]
    lines = ["", "  ", "\t", ",".join(RECORD_COLUMNS), "," * 19, "just words"]
    for row in rng.sample(usage, 260):
        intact_line = to_csv_line(row)
        corrupted_lines = [
            to_csv_line(
                row, **{rng.choice(RECORD_COLUMNS[:8]): rng.choice(edge_case_values)}
            )
        ] * 6
        corrupted_lines += [
            intact_line[:40],
            intact_line + ",",
            intact_line + ",x" * 3_000,
            intact_line.replace(",", ";"),
        ]
        lines.append(
            rng.choice(
                [intact_line] * 8
                + corrupted_lines
                + ['"' + intact_line.replace(",", '","') + '"']
            )
        )
    return [
        {
            "line_id": 3 * i,
            "file_name": rng.choice(file_names[:8] * 3 + file_names),
            "line": line,
        }
        for i, line in enumerate(lines)
    ]


def _generate_adversarial_series_lines(rng: random.Random) -> list[dict]:
    paths = [
        "resources/all/600000000_ms.csv",
        "resources/7/300000000_ms.csv",
        "resources/8/2000000_ms.csv",
    ] * 3
    paths += [
        "resources/../600000000_ms.csv",
        "resources/9/0_ms.csv",
        "resources/9/1.5_ms.csv",
        "other/9/6_ms.csv",
    ]
    raw_sums = [
        "1.5",
        "0.25",
        "2",
        "-1e-1",
        " 3.5 ",
        "",
        "",
        "",
        "nan",
        "NaN",
        "inf",
        "1e999",
        "x",
        "1d",
    ]
    lines = [
        "",
        "1,2,3",
        "1,2,3,4,5,",
        "1,2,3,4,5,tick",
        "1,2,3,4,5,6,7",
        "1,2,3,4,5,0.5",
        "1,2,3,4,5,1e30",
    ]
    for _ in range(150):
        tick = rng.randrange(-4, 30) * 600 * SECOND + rng.choice([0] * 9 + [17])
        formatted_tick = rng.choice(
            [f"{tick}", f"{tick}.0", f"{tick:.12E}", f" {tick} "]
        )
        lines += [",".join([*rng.choices(raw_sums, k=5), formatted_tick])] * rng.choice(
            [1, 1, 2]
        )
    return [
        {"line_id": line_id, "file_path": rng.choice(paths), "line": line}
        for line_id, line in enumerate(lines)
    ]


def _generate_adversarial_requests(rng: random.Random) -> list[dict]:
    time_ranges = [
        (None, 3_000),
        (-2_000, 2_000),
        (85_000, 90_000),
        (658_000.25, 662_000),
        (695_000, None),
        (9, 9),
        (9, 1),
    ]
    steps = [None, 0, -5, 70, 300, 600, 2**31 - 1]
    requests = []
    for request_id in range(50):
        from_time, to_time = (
            None if bound is None else round(bound * SECOND)
            for bound in rng.choice(time_ranges)
        )
        request = {
            "request_id": request_id,
            "job_id": rng.choice([None, LARGE_JOB_ID, 1, 404]),
            "step_s": rng.choice(steps),
        }
        requests.append(request | {"from_time": from_time, "to_time": to_time})
    return requests
