"""Synthetic fleet data covering edge cases. All names, values and malformed files are made up for the tests."""

import json
import math
import random
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crankwatch.settings import DEFAULT_SPECS, SENSORS

START = datetime(2026, 3, 1, tzinfo=UTC)
HEALTHY_VALUES = dict(zip(SENSORS, (95.0, 350.0, 77.0, 4.2, 9.0, 2.0)))
FAULT_VALUES = {
    "temperature_exhaust": 447.0,
    "pressure_lube": 1.6,
    "vibration_rms": 11.5,
}
HEADER = ",".join(["timestamp", *SENSORS, "fault_injected"])

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_DIMENSIONS_TYPE = pa.list_(
    pa.struct({"dim_name": pa.string(), "dim_value": pa.string()})
)
_TABLE_FIELDS = {
    "engine_readings": {
        "reading_id": pa.int64(),
        "engine_id": pa.string(),
        "run_id": pa.int64(),
        "ts": _TIMESTAMP_TYPE,
        **dict.fromkeys(SENSORS, pa.float64()),
        "fault_injected": pa.bool_(),
        "received_at": _TIMESTAMP_TYPE,
    },
    "upload_files": {
        "upload_id": pa.int64(),
        **dict.fromkeys(["engine_id", "bucket_name", "object_key"], pa.string()),
        "uploaded_at": _TIMESTAMP_TYPE,
        "file_text": pa.string(),
    },
    "upload_events": {
        "event_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        "payload": pa.string(),
    },
    "stored_objects": {
        **dict.fromkeys(["object_key", "bucket_name"], pa.string()),
        "size_bytes": pa.int64(),
        "last_modified": _TIMESTAMP_TYPE,
    },
    "metric_points": {
        "point_id": pa.int64(),
        "metric_name": pa.string(),
        "dimensions": _DIMENSIONS_TYPE,
        "metric_value": pa.float64(),
        "unit": pa.string(),
        "ts": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    },
    "engine_logbook": {
        "entry_id": pa.int64(),
        "engine_id": pa.string(),
        "logged_at": _TIMESTAMP_TYPE,
        "hour_meter": pa.int64(),
        **dict.fromkeys(SENSORS, pa.float64()),
    },
    "overhauls": {
        "overhaul_id": pa.int64(),
        "engine_id": pa.string(),
        "overhauled_at": _TIMESTAMP_TYPE,
        "hour_meter": pa.int64(),
        "reason": pa.string(),
    },
}


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def reading(reading_id: int, minute: float | None = None, **changes) -> dict:
    """Build a healthy reading, by default measured and received ``reading_id`` minutes after ``START``."""
    ts = at(reading_id if minute is None else minute)
    defaults = {
        "engine_id": "A",
        "run_id": 1,
        "ts": ts,
        **HEALTHY_VALUES,
        "fault_injected": False,
        "received_at": ts,
    }
    return {"reading_id": reading_id, **defaults, **changes}


def make_upload(
    upload_id: int,
    text: str,
    key: str | None = None,
    minute: float = 0,
    bucket: str = "harbour",
) -> dict:
    return {
        "upload_id": upload_id,
        "engine_id": "A",
        "bucket_name": bucket,
        "object_key": (
            f"engine-data/year=2026/month=03/day=01/{upload_id}.csv"
            if key is None
            else key
        ),
        "uploaded_at": at(minute),
        "file_text": text,
    }


def make_s3_event(event_id: int, *files: dict) -> dict:
    records = [
        {
            "s3": {
                "bucket": {"name": file["bucket_name"]},
                "object": {"key": quote_plus(file["object_key"], "/")},
            }
        }
        for file in files
    ]
    return {
        "event_id": event_id,
        "received_at": START,
        "payload": json.dumps({"Records": records}),
    }


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(_TABLE_FIELDS[table]))


def make_df(
    spark: SparkSession, rows: list[dict], table: str = "engine_readings"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(data_dir: Path, tables: dict[str, list[dict]], parts: int = 3) -> str:
    """Write the tables as Parquet, distributing rows round-robin across files so each group spans several tasks."""
    for table in _TABLE_FIELDS:
        (data_dir / f"{table}.parquet").mkdir(parents=True)
        for part in range(parts):
            rows = tables.get(table, [])[part::parts]
            pq.write_table(
                make_arrow_table(table, rows),
                data_dir / f"{table}.parquet" / f"{part}.parquet",
            )
    specs = pa.Table.from_pylist(
        [asdict(spec) for spec in reversed(DEFAULT_SPECS.values())]
    )
    schema = pa.schema(
        {f.name: pa.int32() if f.type == pa.int64() else f.type for f in specs.schema}
    )
    pq.write_table(specs.cast(schema), data_dir / "sensor_specs.parquet")
    return str(data_dir)


def make_noisy_values(rng: random.Random, load: float) -> dict[str, float]:
    """Generate sensor values correlated with ``load`` (between -1 and 1), with independent noise per sensor."""
    return {
        sensor: round(
            spec.static_mean + spec.static_std * (0.7 * load + rng.gauss(0, 0.4)), 2
        )
        for sensor, spec in DEFAULT_SPECS.items()
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    uploads = _make_uploads()
    return {
        "engine_readings": _make_readings(rng),
        "upload_files": uploads,
        "upload_events": _make_events(uploads),
        "stored_objects": _make_objects(),
        "metric_points": _points(rng),
        "engine_logbook": _make_logbook(rng),
        "overhauls": _make_overhauls(rng),
    }


def _make_readings(rng: random.Random) -> list[dict]:
    ids = iter(rng.sample(range(-500, 50_000), 5000))

    def make_run(engine_id: str, run_id: int, minutes, **overrides) -> list[dict]:
        rows, is_faulty = [], False
        for minute in minutes:
            is_faulty = rng.random() < (0.75 if is_faulty else 0.03)
            row = reading(
                next(ids),
                minute,
                engine_id=engine_id,
                run_id=run_id,
                fault_injected=is_faulty,
            )
            row.update(make_noisy_values(rng, math.sin(minute / 50)))
            if is_faulty:
                row.update(rng.sample(sorted(FAULT_VALUES.items()), rng.randint(0, 3)))
            if rng.random() < 0.05:
                row[rng.choice(SENSORS)] = rng.choice(
                    [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 9999.0]
                )
            if rng.random() < 0.03:
                row[rng.choice(["ts", "fault_injected"])] = None
            row["received_at"] = at(
                math.ceil(minute) + rng.choice([0, 0, 0, 1, 10, 11, -3, 3000])
            )
            rows.append({**row, **overrides})
        return rows

    busy_rows = make_run("BUSY", 1, (-100 + i / 3 for i in range(700))) + make_run(
        "BUSY", 2, range(-30, 60)
    )
    for row in busy_rows[280:330]:
        row["pressure_fuel"] = 9.07
    rows = [
        *busy_rows,
        *make_run("BUSY", 3, [2160] * 60),
        *make_run(
            "BUSY",
            4,
            (10_000 + i + (i > 40) * 5.000001 + (i > 80) * 4 for i in range(160)),
        ),
        *make_run("busy ", 4, range(-8100, 12_000, 97), pressure_fuel=None),
        *make_run('Ø "😀",\r\n\\', 5, range(2140, 2200), fault_injected=None),
        *make_run("", 6, range(-20, 20), **dict.fromkeys(SENSORS)),
        *make_run(
            "FLAT",
            7,
            range(-90, -20),
            rpm=95.13,
            temperature_cooling=77.7,
            fault_injected=False,
        ),
        *make_run("FLAT", 7, range(-20, 30), rpm=95.13),
        *make_run("FLAT", 7, [31], rpm=80.0, fault_injected=True),
        *make_run("NO-CLOCK", 8, range(5), ts=None),
        *make_run("SINGLE", 9, [0]),
        *make_run("FEW", 10, range(5), fault_injected=False),
        *make_run("BEFORE-1970", 11, (-29_538_740.5 + i for i in range(45))),
        *(
            reading(next(ids), m, engine_id="GAPS", **FAULT_VALUES)
            for m in (-15, -5, 5, 15 + 1e-6 / 60, 7000)
        ),
    ]
    duplicate_row = reading(
        next(ids), -45.1, engine_id="BUSY", temperature_exhaust=391.5
    )
    rows += [*rng.sample(rows, 80), *[duplicate_row] * 350]
    rng.shuffle(rows)
    return rows


def _make_uploads() -> list[dict]:
    healthy_fields = "95,350,77,4.2,9,2,False"
    faulty_fields = "95,447,77,1.6,9,11.5,True"
    valid_csv = f"{HEADER}\n2026-03-01T00:00:00Z,{healthy_fields}\n2026-03-01 00:01:00,{faulty_fields}\n"
    timestamps = [
        "2026-03-01T02:00:00.1234567+02:00",
        "2026-02-28T19:00:01-05:00",
        "2026-03-08 02:30:00",
        "2026-02-30T00:00:00",
        "2026-03-01T24:00:00",
        "2026-03-01T00:00",
        "2026-03-01T00:00:00+0100",
        " 2026-03-01T00:00:00",
        "",
        "NaN",
        "2026-03-01T00:00:00",
    ]
    valid_numbers = ["+9.5e1", "-0.5", "NaN", "", "112.218"]
    invalid_numbers = ["9 ", "0x1F", "Infinity", "nan", "1d", "1e", "9.9.9", "٩٥"]
    texts = [
        valid_csv,
        "",
        "\r\n\n",
        HEADER,
        "\n\n" + valid_csv.replace("\n", "\r\n\r\n").rstrip(),
        "\n".join([HEADER, *(f"{ts},{healthy_fields}" for ts in timestamps)]),
        "\n".join(
            [
                "rpm,timestamp",
                *(f"{number},2026-03-01T00:00:00" for number in valid_numbers),
            ]
        ),
        "\n".join(
            [
                "rpm,timestamp",
                *(
                    f"{number},2026-03-01T00:00:00"
                    for number in ["95", *invalid_numbers]
                ),
            ]
        ),
        f"{valid_csv}2026-03-01T00:02:00,{healthy_fields},\n",
        f"{valid_csv}{HEADER}\n",
        f"{valid_csv}2026-03-01T00:02:00,95,35",
        valid_csv.replace(",", ";"),
        'remarks,vibration_rms,fault_injected,timestamp,RPM\n "loud" 点検,12,1,2026-03-01T00:00:00,x\n,2,true\n',
        "<html>\n<p>no readings</p>\n</html>",
    ]
    reused_key = (
        "engine-data/year=2026/month=03/day=02/100% load + (año) engine-data.csv"
    )
    return [
        *(make_upload(upload_id, text) for upload_id, text in enumerate(texts)),
        make_upload(23, valid_csv, reused_key, minute=0),
        make_upload(21, "", reused_key, minute=5),
        make_upload(22, texts[6], reused_key, minute=5),
        make_upload(24, valid_csv, reused_key, bucket="quay"),
        make_upload(25, valid_csv, "engine-data/spoiled.csv", minute=0),
        make_upload(26, texts[7], "engine-data/spoiled.csv", minute=1),
        make_upload(27, valid_csv, "inbox/elsewhere.csv"),
        make_upload(28, valid_csv, "engine-data/SHOUT.CSV"),
        make_upload(29, valid_csv, ""),
        make_upload(30, texts[13], "engine-data/daily.html", minute=720),
        make_upload(31, texts[13], "reports/daily.html", minute=719),
    ]


def _make_events(uploads: list[dict]) -> list[dict]:
    valid_json = make_s3_event(0, uploads[0])["payload"]
    edge_case_keys = ["100% load", "%zz%4", "a+b%2Bc", "%2541"]
    records = [
        None,
        7,
        {"s3": {"bucket": {"name": "harbour"}}},
        {"s3": {"object": {"key": "x"}}},
        {"s3": []},
    ]
    records += [
        {"s3": {"bucket": {"name": "harbour"}, "object": {"key": key}}}
        for key in edge_case_keys
    ]
    payloads = [
        None,
        "",
        "{}",
        '{"Records": []}',
        valid_json[:-1],
        valid_json + "x",
        valid_json.replace('"', "'"),
        valid_json,
        valid_json,
    ]
    events = [
        {"event_id": event_id, "received_at": START, "payload": payload}
        for event_id, payload in enumerate(
            [*payloads, json.dumps({"Records": records})]
        )
    ]
    return [*events, *[make_s3_event(100, *uploads[1:15], *uploads[17:])] * 3]


def _make_objects() -> list[dict]:
    minutes_per_week = 7 * 24 * 60
    listing = [
        ("harbour", "engine-data/a.csv", 256, 0),
        ("harbour", "processed/a.csv", 1, 0),
        ("harbour", "engine-data/engine-data.csv", 768, -1 / 60),
        ("harbour", "processed/processed.csv", 1, -1),
        ("harbour", "engine-data/😀.csv", 0, 5),
        ("harbour", "engine-data/～.csv", 10**12, 5),
        ("harbour", "engine-data/b.CSV", 5, 9),
        ("quay", "engine-data/a.csv", 1280, 1),
        ("quay", "engine-data-old/a.csv", 5, 2),
        ("pier", "Engine-Data/a.csv", 5, minutes_per_week),
    ]
    return [
        {
            "bucket_name": bucket,
            "object_key": key,
            "size_bytes": size,
            "last_modified": at(minute),
        }
        for bucket, key, size, minute in listing
    ]


def _points(rng: random.Random) -> list[dict]:
    names = ["HealthScore"] * 6 + [
        "healthscore",
        "ExhaustTemperature",
        "LubeOilPressure",
        "VibrationRMS",
        "EngineRPM",
    ]
    points = []
    for point_id in rng.sample(range(10_000), 900):
        engine_dim = {
            "dim_name": "EngineId",
            "dim_value": rng.choice(["AUX", "AUX", "aux"]),
        }
        null_dim = {**engine_dim, "dim_value": None}
        site_dim = {"dim_name": "Site", "dim_value": "aft"}
        minute = rng.choice([rng.randint(-120, 120), rng.randint(5000, 5100)])
        points.append(
            {
                "point_id": point_id,
                "metric_name": rng.choice(names),
                "dimensions": rng.choice(
                    [[engine_dim]] * 20
                    + [[site_dim, None, engine_dim], [null_dim, engine_dim], [], None]
                ),
                "metric_value": rng.choice(
                    [60.0, 60.0, 59.99, 60.01, 35.5, 91.25, math.nan]
                ),
                "unit": "None",
                "ts": at(minute) if rng.random() > 0.02 else None,
                "received_at": at(minute + rng.choice([0, 0, 0, -2, 12, 15, 16])),
            }
        )
    return points + rng.sample(points, 100)


def _make_logbook(rng: random.Random) -> list[dict]:
    entries = [
        {
            "entry_id": entry_id,
            "engine_id": f"MAIN-{rng.randrange(12)}",
            "logged_at": rng.choice([None, *map(at, range(9))]),
            "hour_meter": rng.choice([None, *range(0, 12_000, 1000)]),
        }
        for entry_id in range(80)
    ]
    return entries + entries[:9] + _make_entries_with_values(random.Random(8))


def _make_entries_with_values(rng: random.Random) -> list[dict]:
    entries = [
        {
            "entry_id": entry_id,
            "engine_id": f"MAIN-{rng.choice([3, rng.randrange(12)])}",
            "logged_at": rng.choice(
                [
                    None,
                    at(-300_000),
                    at(300_000),
                    *(at(step / 2) for step in range(-1, 19)),
                ]
            ),
            "hour_meter": rng.randrange(0, 12_000, 1000)
            + rng.choice([0, 499, 500, 501]),
            **make_noisy_values(rng, rng.uniform(-3, 3)),
            rng.choice(SENSORS): rng.choice([None, math.nan, math.inf, 100.0]),
        }
        for entry_id in range(100, 1600)
    ]
    return entries + entries[:200]


def _make_overhauls(rng: random.Random) -> list[dict]:
    return [
        {
            "overhaul_id": overhaul_id,
            "engine_id": f"MAIN-{rng.choice([3, rng.randrange(3, 15)])}",
            "overhauled_at": at(rng.randrange(9)),
            "hour_meter": rng.randrange(0, 16_000, 1000),
            "reason": rng.choice(
                ["wear", "wear", "breakdown", "scheduled", "Wear", None]
            ),
        }
        for overhaul_id in rng.sample(range(1000), 120)
    ]
