"""Synthetic test tables, including a network that covers the edge cases the schemas allow."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from timepoint.schemas import FEED_FILES, TABLE_SCHEMAS, WEEKDAYS

Rows = list[dict]

START = datetime(2024, 1, 1, tzinfo=UTC)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "DECIMAL(10,6)": pa.decimal128(10, 6),
}

# Ids that are empty, differ only in case, or sort differently in UTF-16 than by code point.
_EDGE_CASE_IDS = ["", "r1", "s1", "a b/=%", "\N{FULLWIDTH TILDE}", "\N{BUS}"]
ROUTE_IDS = [f"R{number}" for number in range(1, 36)] + _EDGE_CASE_IDS
STOP_IDS = [f"S{number}" for number in range(1, 241)] + _EDGE_CASE_IDS
TRIP_IDS = [f"T{number}" for number in range(1, 71)] + _EDGE_CASE_IDS
SERVICE_IDS = [f"V{number}" for number in range(12)] + [""]

# Deliberately malformed and edge-case field values.
_PADDING = ["", "", "", " ", "\t", "\xa0", "\N{EM SPACE} ", "\N{IDEOGRAPHIC SPACE}\n"]
_INTEGERS = (
    "3|03|+3|-0||bus|3.0|1_0|2147483647|2147483648|-2147483648|"
    f"{7:031d}|\N{ARABIC-INDIC DIGIT THREE}|- 3|1e1"
).split("|")
_COORDINATES = (
    "| |north|NaN|Infinity|1,5|1d|0x1p3|.|1e|5.|.5|+1E+2|"
    "9999.9999994|9999.9999995|-0.0000005|0.00000049999999999999999|1e400"
).split("|")
_TIME_STRINGS = (
    "8:5:30|07:65:30|08:05:30:x|-1:05:00|+8: 5 :30||08:05|ab:05:00|::|"
    "08:05:30.5|90000000:00:00|69915400:00:00|-17733600:00:00|25:10:00|0:0:-1|"
    f"{10**24}:-{60 * 10**24}:07|{8:051d}:00:00|8:00:00 PM|8:0 0:00"
).split("|")
_NAMES = [
    "Mill Lane",
    "",
    'The "Anchor"',
    "Quay, Bay 2",
    "Two\nlines",
    "Gap\r\n\r\nhere",
    '"',
    "Ωmega",
]


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def arrivals(*overrides: Mapping) -> Rows:
    """Build one arrival per override. Defaults form a consistent trip run, one minute apart."""
    rows = []
    for number, override in enumerate(overrides, start=1):
        scheduled = override.get(
            "scheduled_time", START + timedelta(hours=8, minutes=number)
        )
        delay = override.get("delay_seconds", 0)
        defaults = {
            "arrival_id": number,
            "scheduled_time": scheduled,
            "actual_time": (
                None if delay is None else scheduled + timedelta(seconds=delay)
            ),
            "delay_seconds": delay,
            "trip_id": "T1",
            "stop_id": f"S{number}",
            "route_id": "R1",
            "stop_sequence": number,
            "departure_time": scheduled,
            "service_date": scheduled.date(),
            "loaded_at": scheduled,
        }
        rows.append(defaults | dict(override))
    return rows


def route(route_id: str, route_type: int = 3, agency_id: str = "A") -> dict:
    """Build a route row with fixed short and long names."""
    names = {"route_short_name": "7", "route_long_name": "Harbour line"}
    return {
        "route_id": route_id,
        "agency_id": agency_id,
        "route_type": route_type,
        **names,
    }


def stop(
    stop_id: str, lat: float | None = 10, lon: float | None = 20, zone_id: str = "Z"
) -> dict:
    """Build a stop row with a fixed name."""
    lat, lon = (
        None if value is None else Decimal(f"{value:.6f}") for value in (lat, lon)
    )
    attributes = {"stop_code": "", "stop_name": "Mill Lane", "zone_id": zone_id}
    return {"stop_id": stop_id, "stop_lat": lat, "stop_lon": lon, **attributes}


def csv_text(records: Iterable[Sequence[str]], **dialect: object) -> str:
    """Serialize records to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def generate_edge_case_network(seed: int = 7) -> dict[str, Rows]:
    """Generate all tables with ties, nulls, duplicates, hot keys and extremes where allowed."""
    rng = random.Random(seed)
    trips = [
        {
            "trip_id": trip_id,
            "route_id": rng.choice(ROUTE_IDS + ["R1"] * 12 + ["gone"]),
            "service_id": rng.choice([*SERVICE_IDS, "gone"]),
            "shape_id": rng.choice(["", "out"]),
        }
        for trip_id in TRIP_IDS
    ]
    return {
        "routes": [
            route(route_id, rng.choice([3, 3, 0, -1]), rng.choice(["A", "a", ""]))
            for route_id in ROUTE_IDS
        ],
        "stops": [
            stop(stop_id, *_generate_coordinates(rng), rng.choice(["", "Z"]))
            for stop_id in STOP_IDS
        ],
        "trips": trips[3:],
        "service_calendar": [
            _generate_service(rng, service_id) for service_id in SERVICE_IDS
        ],
        "bus_arrivals": _generate_history(rng, trips),
        **_generate_release(rng, 150),
        "feed_files": _generate_feed_folders(rng),
        "operators": [
            {
                "agency_id": "A",
                "agency_name": "",
                "agency_timezone": "Australia/Lord_Howe",
            },
            {"agency_id": "a", "agency_name": "", "agency_timezone": "europe/berlin"},
            {"agency_id": "", "agency_name": "", "agency_timezone": "America/Havana"},
        ],
        "season_arrivals": _generate_dst_arrivals(rng),
    }


def _generate_dst_arrivals(rng: random.Random) -> Rows:
    transitions = [
        "2024-03-10 05:00Z",
        "2024-04-06 15:00Z",
        "2024-10-05 15:30Z",
        "2024-11-03 05:00Z",
    ]
    overrides = (
        {
            "scheduled_time": datetime.fromisoformat(transition)
            + timedelta(
                minutes=15 * rng.randint(-8, 8), microseconds=rng.choice([0, -1])
            ),
            "delay_seconds": rng.choice([None, -30, 30, 301]),
            "route_id": rng.choice([*ROUTE_IDS, "gone"]),
        }
        for transition in transitions * 100
    )
    return arrivals(*overrides)


def _generate_coordinates(rng: random.Random) -> tuple[float | None, float | None]:
    cluster = (48 + rng.uniform(0, 0.006), 11 + rng.uniform(0, 0.009))
    date_line = (rng.uniform(0, 0.004), rng.choice([-1, 1]) * rng.uniform(179.997, 180))
    pole = (min(90, rng.uniform(89.996, 90.001)), rng.uniform(-180, 180))
    street = (-33, 151 + rng.uniform(0, 0.08))
    edge_case = rng.choice([(None, 11), (48, None), (0, 0), (151, -33), (0, 0.001)])
    return rng.choice(
        [cluster] * 6 + [(48.003, 11.004), date_line, pole, street, street, edge_case]
    )


def _generate_service(rng: random.Random, service_id: str) -> dict:
    start_dates = ["20231201"] * 6 + [
        "20240116",
        "20240107",
        "2024-01-01",
        "2024011",
        "00010101",
    ]
    end_dates = ["20241231"] * 6 + ["20240118", "20240231", "", "20241231 ", "99991231"]
    flags = {day: rng.choice([1, 1, 1, 0, 2]) for day in WEEKDAYS}
    return {
        "service_id": service_id,
        **flags,
        "start_date": rng.choice(start_dates),
        "end_date": rng.choice(end_dates),
    }


def _generate_history(rng: random.Random, trips: Rows) -> Rows:
    overrides = []
    for trip in trips:
        stop_ids = [
            rng.choice(STOP_IDS + ["S1"] * 40 + ["S2"] * 15 + ["gone"] * 4)
            for _ in range(9)
        ]
        start_offset = timedelta(
            hours=rng.choice([7, 8, 8, 8, 12, 23]), minutes=5 * rng.randrange(12)
        )
        base_delay = rng.choice([None, -200, 0, 0, 100, 280, 280, 500, 500, 1700])
        for day in rng.sample(range(15), rng.choice([1, 9, 14])):
            incident_delay = rng.choice([0, 0, 0, 0, 700])
            for position, stop_id in enumerate(stop_ids):
                scheduled = (
                    START + timedelta(days=day, minutes=2 * position) + start_offset
                )
                scheduled += timedelta(
                    microseconds=rng.choice([0] * 8 + [-1, 1, -120_000_000])
                )
                delay = base_delay and base_delay + incident_delay + rng.randrange(
                    -150, 150
                )
                overrides.append(
                    {
                        "scheduled_time": scheduled,
                        "delay_seconds": rng.choice(
                            [delay] * 20 + [None, None, delay and 300]
                        ),
                        "trip_id": trip["trip_id"],
                        "route_id": rng.choice([trip["route_id"]] * 50 + ["R2"]),
                        "stop_id": stop_id,
                        "stop_sequence": rng.choice([position + 1] * 9 + [0]),
                        "service_date": START.date() + timedelta(days=day),
                    }
                )
    # Add skew: one trip run holds a large share of all rows, with few distinct timestamps.
    hot_key = {"trip_id": "T9", "service_date": date(2024, 1, 9)}
    for override in rng.sample(overrides, 900):
        scheduled = START + timedelta(days=8, hours=8, minutes=rng.randrange(4))
        overrides.append(override | hot_key | {"scheduled_time": scheduled})
    overrides += [
        override | {"delay_seconds": rng.choice([None, 60, 61, 301])}
        for override in rng.sample(overrides, 200)
    ]
    outlier_run = {"trip_id": "T5", "route_id": "R5", "service_date": date(2024, 1, 3)}
    overrides += [
        outlier_run | {"delay_seconds": delay} for delay in [INT_MAX, INT_MIN, None] * 4
    ]
    overrides += [
        outlier_run | {"scheduled_time": datetime(1969, 12, 31, 23, 59, 59, 5, UTC)},
        outlier_run
        | {"scheduled_time": datetime(2031, 5, 5, tzinfo=UTC), "loaded_at": START},
    ]

    rows = arrivals(*overrides)
    lags = [
        timedelta(minutes=minutes)
        for minutes in [3] * 12 + [-9, 70, 1500, 4300, 4320, 9000]
    ]
    for row, base_id in zip(rows[:-1], rng.sample(range(-(2**40), -1), len(rows))):
        row["arrival_id"] = base_id * rng.choice([1, -(2**20)])
        row["loaded_at"] = row["scheduled_time"] + rng.choice(lags)
        row["actual_time"] = rng.choice(
            [row["actual_time"]] * 40 + [None, row["scheduled_time"]]
        )
        row["departure_time"] = rng.choice([row["departure_time"]] * 9 + [None])
    rng.shuffle(rows)
    return rows


def _generate_release(rng: random.Random, size: int) -> dict[str, Rows]:
    def sample_value(typical: Sequence[str], edge_cases: Sequence[str]) -> str:
        return rng.choice(edge_cases if rng.random() < 0.2 else typical)

    def generate_field(name: str) -> str | None:
        valid_time = f"{rng.randrange(5, 27):02d}:{rng.randrange(60):02d}:00"
        ids = {
            "route_id": ROUTE_IDS,
            "stop_id": STOP_IDS,
            "trip_id": TRIP_IDS,
            "service_id": SERVICE_IDS,
        }
        if name in ids:
            text = sample_value(ids[name][-size // 3 :], ["new", "NEW", *ids[name]])
        elif name in ("route_type", "stop_sequence", "monday"):
            text = sample_value(["1", "3"], _INTEGERS)
        elif name in WEEKDAYS:
            text = rng.choice("01")
        elif name in ("stop_lat", "stop_lon"):
            text = sample_value([f"{rng.uniform(-90, 90):.7f}"], _COORDINATES)
        elif name.endswith("_time"):
            text = sample_value([valid_time], _TIME_STRINGS)
        else:
            text = rng.choice(_NAMES)
        if rng.random() < 0.02:
            return None
        return rng.choice(_PADDING) + text + rng.choice(_PADDING)

    return {
        feed_file.line_table: [
            {
                "line_no": line_no,
                **{name: generate_field(name) for name in feed_file.columns},
            }
            for line_no in rng.sample(
                range(2**34), size * (6 if feed_file is FEED_FILES[-1] else 1)
            )
        ]
        for feed_file in FEED_FILES
    }


def _generate_feed_folders(rng: random.Random) -> Rows:
    contents = {
        "routes.txt": "route_id\nnot in a folder\n",
        "only notes/agency.txt": "agency_id\nA\n",
        "blank/routes.txt": "",
        "blank/stops.txt": "\N{BYTE ORDER MARK}\r\n\n",
        "blank/trips.txt": "trip_id,route_id",
        "blank/Calendar.txt": "service_id\nV1\n",
        "blank/stop_times.txt": "TRIP_ID, stop_id,departure_time\nT1,S1,08:00:00\n",
        "stray/routes.txt": (
            '\n\nroute_id,"two\nlines",route_long_name\n1,,5" nail\n2,x"y,"a""b"\n \n""\n'
        ),
    }
    for folder in ["north", "south/east", "100% a+b", "Ωmega", "west"]:
        release = _generate_release(rng, 24)
        for feed_file in FEED_FILES:
            optional = [
                name for name in feed_file.columns if name not in feed_file.required
            ]
            header = [
                *feed_file.required,
                *(name for name in optional if rng.random() < 0.8),
                "remark",
            ]
            rng.shuffle(header)
            records = [[header[-1], *header]]
            for line in release[feed_file.line_table]:
                record = [
                    "shadowed",
                    *(line.get(name, rng.choice(_NAMES)) for name in header),
                ]
                record = record[: record.index(None)] if None in record else record
                records += rng.choice(
                    [[record]] * 12 + [[record + ["surplus", ""]], [[], record]]
                )
            line_ending = rng.choice(["\n", "\r\n"])
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            text = csv_text(records, lineterminator=line_ending, quoting=quoting)
            bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
            text = bom + rng.choice([text, text.removesuffix(line_ending)])
            contents[f"{folder}/{feed_file.file_name}"] = text
    del contents["west/calendar.txt"]
    return [{"file_path": path, "file_text": text} for path, text in contents.items()]
