"""Small test datasets. All rides, files and corrupted messages are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import (
    COORDINATES,
    EVENT_FIELDS,
    RECORD_TYPES,
    STAGING_SCHEMA,
    STAGING_TYPES,
)

LOADED_AT = datetime(2015, 3, 2, 3, 30, tzinfo=UTC)

EVENT = {
    "pickup_datetime": "2015-01-20 09:10:00",
    "pickup_longitude": -73.985,
    "pickup_latitude": 40.758,
    "dropoff_longitude": -73.968,
    "dropoff_latitude": 40.785,
    "passenger_count": 2,
    "fare_amount": 11.5,
}

LOOSELY_TYPED_RECORDS = [
    "{}",
    ' \t{"passenger_count": 2.7, "fare_amount": "2.7"} ',
    '{"passenger_count": "2.7", "fare_amount": " 1e2 ", "extra": ".5", "mta_tax": "5.", "tip_amount": "+3"}',
    '{"passenger_count": " 3 ", "fare_amount": true, "extra": false, "mta_tax": "true"}',
    '{"passenger_count": true, "fare_amount": [1], "extra": {"a": 1}, "tip_amount": "x", "mta_tax": ""}',
    '{"passenger_count": "true", "fare_amount": "9f", "extra": "0x1p3", "mta_tax": "1_0", "tip_amount": "1d"}',
    '{"passenger_count": NaN, "fare_amount": NaN, "extra": Infinity, "mta_tax": -Infinity, "tip_amount": "NaN"}',
    '{"passenger_count": 2147483648, "fare_amount": 1e999, "extra": "Infinity", "mta_tax": -0.0}',
    '{"passenger_count": -2147483648.9, "fare_amount": 123456789012345678901234567890, "extra": 1E-7}',
    '{"passenger_count": 1e2, "fare_amount": 1, "fare_amount": 2, "extra": 3, "extra": null}',
    '{"passenger_count": -0.9, "Fare_Amount": 5, "trip": {"fare_amount": 6}, "fare\\u005famount": 7}',
    '{"passenger_count": "+4", "vendor_id": 7, "rate_code_id": 2.5, "store_and_fwd_flag": false}',
    '{"passenger_count": [2], "vendor_id": [1,"a"], "payment_type": {"kind":"card"}, "rate_code_id": NaN}',
    '{"passenger_count": "1e2", "pickup_datetime": "", "payment_type": " Cr\\u00e9dit \\"\\\\ \\n\u00e9\U0001f695"}',
    '{"passenger_count": "", "note": "INF, +Infinity and {\\"a\\": 1} are only text here", "": null}',
    '{"fare_amount": {"a": 1, "a": 2}, "extra": 3, "passenger_count": "5"}',
    '{"extra":{"k":{"a":1,"a":2},"fare_amount":99},"passenger_count":1}',
    '{"fare_amount":3,"fare_amount":{"a":1,"a":2},"passenger_count":1}',
    '{"extra":[{"a":1,"a":2}],"passenger_count":2.7,"mta_tax":" .5","tip_amount":true,"vendor_id":"v"}',
    '{"passenger_count": 1e30, "vendor_id": "\\"NaN\\"", "payment_type": "NaN", "extra": -0, "mta_tax": 0e0}',
]

MALFORMED_RECORDS = [
    "{",
    '{"fare_amount": 1',
    "{'fare_amount': 1}",
    '{"fare_amount": 1}{"fare_amount": 2}',
    '{"fare_amount": 1}, {"fare_amount": 2}',
    '{"fare_amount": 1} x',
    '{"fare_amount": 1}]',
    '{"fare_amount": 1}}',
    '{"fare_amount": 1,}',
    '{"fare_amount": 01}',
    '{"fare_amount": 1.}',
    '{"fare_amount": +1}',
    '{"fare_amount": nan}',
    '{"fare_amount": +Infinity}',
    '{"fare_amount": -INF}',
    '{"note": "a\ttab"}',
    '{"note": "\\x41"}',
    "{fare_amount: 1}",
    '\ufeff{"fare_amount": 1}',
    '[{"fare_amount": 1}]',
    "[]",
    "1, 2",
    "12.5",
    '"ride"',
    "true",
    "null",
    "NaN",
]

_EDGE_CASE_VALUES = {
    "pickup_datetime": [
        *(
            None,
            "",
            "nan",
            "20/01/2015 09:10",
            "2015-02-30 09:10:00",
            "2015-01-20 24:00:00",
            "2015-01-20 09:10:60",
        ),
        *(
            " 2015-01-20 09:10:00",
            "2015-01-20T09:10:00Z",
            "2015-01-20 09:10:00.999",
            "2015-01-31T23:59:59-05:00",
        ),
        *("2015-03-08 02:30:00", "2004-02-29 00:00:00 UTC", "2036-01-01 00:00:00"),
    ],
    "pickup_longitude": [
        None,
        nan,
        0.0,
        -0.0,
        -74.3,
        -73.7,
        -74.0,
        -73.95,
        -73.93,
        -74.05,
        -74.300001,
        40.75,
    ],
    "pickup_latitude": [
        None,
        inf,
        0.0,
        40.5,
        40.9,
        40.7,
        40.8,
        40.85,
        40.82,
        40.58,
        40.900001,
    ],
    "dropoff_longitude": [
        None,
        nan,
        -inf,
        0.0,
        -0.0,
        3.3e-05,
        0.0001,
        -740.5,
        -74.0,
        -73.980000000000001,
    ],
    "dropoff_latitude": [
        None,
        nan,
        0.0,
        -0.0,
        7e-06,
        404.2,
        40.7,
        40.9,
        40.91,
        40.123456789012345,
    ],
    "passenger_count": [None, 0, -1, 14, 15, 208],
    "fare_amount": [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -0.0,
        -5.0,
        0.005,
        1.005,
        20.25,
        1e7,
        123456789.125,
    ],
}


def staged(**overrides: object) -> dict:
    """Build a staging row for the default ride with the given field overrides."""
    defaults = {"source_file": "raw/a.jsonl", **EVENT, "ingestion_timestamp": LOADED_AT}
    return dict.fromkeys(STAGING_TYPES) | defaults | overrides


def make_staging_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        [tuple(row[name] for name in STAGING_TYPES) for row in rows], STAGING_SCHEMA
    )


def record(**overrides: object) -> str:
    """Build a JSON line for the default ride with the given field overrides."""
    return json.dumps(EVENT | overrides)


def message(
    offset: int,
    value: str | bytes | None,
    sent_at: datetime = LOADED_AT,
    partition: int = 0,
) -> dict:
    value = value.encode() if isinstance(value, str) else value
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": sent_at,
        "msg_key": None,
        "msg_value": value,
    }


def make_lake_object(
    key: str, *lines: str, landed: datetime = LOADED_AT, line_end: str = "\n"
) -> dict:
    return {"object_key": key, "last_modified": landed, "body": line_end.join(lines)}


def write_files(root: Path, files: Mapping[str, str]) -> None:
    """Write text files under the root directory, preserving line endings."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a dataset with edge cases, ties and skew, where one duplicated event makes up a third of staging."""
    rng = random.Random(7)
    edge_cases = [
        staged(**{name: value})
        for name, values in _EDGE_CASE_VALUES.items()
        for value in values
    ]
    swapped_coords = dict(zip(COORDINATES, (40.75, -73.98, 40.76, -73.97)))
    for columns in (COORDINATES[:2], COORDINATES[2:], COORDINATES):
        edge_cases.append(staged(**{name: swapped_coords[name] for name in columns}))
    edge_cases += [staged(**dict.fromkeys(EVENT_FIELDS))] * 2
    rides = edge_cases + [_random_ride(rng) for _ in range(900)]
    replays = [
        ride | _random_ingestion_metadata(rng)
        for ride in rng.choices(rides, k=200) + [staged()] * 600
    ]
    delta = [
        ride | _random_ingestion_metadata(rng) for ride in rng.choices(rides, k=80)
    ]
    delta += [_random_ride(rng) for _ in range(60)] + [
        staged(pickup_datetime="2015-03-20 10:00:00")
    ] * 2
    lines = [
        json.dumps({name: row[name] for name in RECORD_TYPES})
        for row in rides[:400] + replays[150:400]
    ]
    return {
        "rides_staging": rides + replays + _make_ride_burst(),
        "staging_delta": delta,
        "ride_messages": _make_messages(rng, lines),
        "lake_objects": _objects(rng, lines),
        "ride_csv_lines": _make_export_lines(rides[:200]),
    }


def _random_ride(rng: random.Random) -> dict:
    """Generate a random ride. About half cluster on one route within minutes of midnight at a month boundary."""
    if rng.random() < 0.5:
        start = datetime(2015, 2, 28, 23, 57) + timedelta(
            seconds=rng.randrange(0, 400, 2)
        )
        coords = [
            -73.99 + rng.choice([0, 0, 1e-4, 2e-4, 2e-3]),
            40.75,
            -73.96 + rng.randrange(4) ** 4 / 1e4,
            40.77,
        ]
    else:
        start = datetime(2015, 1, 28) + timedelta(
            days=rng.randrange(0, 46, 7), minutes=rng.randrange(2 * 1440)
        )
        coords = [
            round(rng.gauss(mean, 0.04), 3) for mean in (-73.96, 40.75, -73.96, 40.75)
        ]
    end = start + timedelta(
        seconds=rng.choice([59, 60, 420, 600, 777, 1500, 10_800, 10_801, -30])
    )
    return staged(
        pickup_datetime=f"{start}{rng.choice(['', ' UTC'])}",
        dropoff_datetime=rng.choice([None, str(end), f"{end.isoformat()}.5Z"]),
        **dict(zip(COORDINATES, coords)),
        passenger_count=rng.choice([1, 1, 2, 5, 0, None]),
        fare_amount=rng.choice(
            [8.1] * 6 + [8.3] * 6 + [7.5, 7.49, 8.9, 8.91, 52.0, 0.0, None]
        ),
        **_random_ingestion_metadata(rng),
    )


def _make_ride_burst() -> list[dict]:
    """Build a burst of rides with the same pickup time and closely spaced dropoff locations."""
    return [staged(dropoff_latitude=round(40.785 + n / 500_000, 6)) for n in range(150)]


def _random_ingestion_metadata(rng: random.Random) -> dict:
    time_offset = timedelta(
        hours=rng.randrange(-40, 41, 20), microseconds=rng.randrange(2)
    )
    return {
        "source_file": f"raw/{rng.choice('aAbZé')}.jsonl",
        "ingestion_timestamp": LOADED_AT + time_offset,
        "vendor_id": rng.choice([None, "", " ", "north", " North ", "ÖST"]),
        "payment_type": rng.choice(
            [None, None, "", "card", " CARD", "Cash", "CRÉDIT", "\tcash", "v" * 2000]
        ),
        "tip_amount": rng.choice([None, nan, -1.0, 0.0, 1.005, 2.0]),
        "extra": rng.choice([None, nan, 0.5, -0.5]),
        "total_amount": rng.choice([None, inf, 8.1, 8.6, 9.105, 10.3, -0.005]),
    }


def _make_messages(rng: random.Random, lines: list[str]) -> list[dict]:
    multiline_record = record().replace(", ", ",\r\n  ")
    invalid_payloads = [None, b"", b'{"note": "\xff"}', b"\xed\xa0\x80"]
    values = [
        *lines,
        *LOOSELY_TYPED_RECORDS,
        *MALFORMED_RECORDS,
        multiline_record,
        " ",
        *invalid_payloads,
    ]
    rng.shuffle(values)
    delay_hours = [0, 0, 0.5, 20.5, 24, 24.001, 170]
    return [
        message(
            3 * n + 5,
            value,
            LOADED_AT + timedelta(hours=rng.choice(delay_hours)),
            rng.choice([0, 0, 1, 7]),
        )
        for n, value in enumerate(values)
    ] + [message(9, record(), partition=3)]


def _objects(rng: random.Random, lines: list[str]) -> list[dict]:
    partition_path = "raw/ingestion_date=2015-03-02"
    next_day = LOADED_AT + timedelta(hours=24)
    return [
        make_lake_object(
            "raw/ingestion_date=2015-02-27/a.jsonl",
            *lines[:150],
            landed=LOADED_AT - timedelta(days=3),
        ),
        make_lake_object(
            f"{partition_path}/b.jsonl",
            *rng.sample(lines, 300),
            "",
            " \t",
            line_end="\r\n",
        ),
        make_lake_object(
            f"{partition_path}/depot/B.jsonl",
            "",
            *rng.sample(lines, 200),
            landed=next_day,
            line_end="\r",
        ),
        make_lake_object(
            "raw/loose.jsonl", *LOOSELY_TYPED_RECORDS, *lines[:60], landed=next_day
        ),
        make_lake_object(
            "raw/ingestion_date=2015-02-30/c.jsonl",
            *lines[60:90],
            landed=next_day + timedelta(microseconds=1),
        ),
        make_lake_object(f"{partition_path}/empty.jsonl"),
        make_lake_object(f"{partition_path}/blank.jsonl", " ", ""),
        make_lake_object(f"{partition_path}/d.JSONL", record(fare_amount=99)),
        make_lake_object(f"{partition_path}/e.jsonl.tmp", "{"),
        make_lake_object(
            "inbox/f.jsonl", record(), "", *MALFORMED_RECORDS, line_end="\r\n"
        ),
        make_lake_object("Raw/g.jsonl", record(fare_amount=98)),
    ]


def _make_export_lines(rides: list[dict]) -> list[dict]:
    def to_csv_lines(columns: Iterable[str]) -> list[str]:
        rows = [
            ["" if ride[name] is None else str(ride[name]) for name in columns]
            for ride in rides
        ]
        return [",".join(row) for row in [columns, *rows]]

    coords = "-73.98,40.75,-73.97,40.76"
    files = {
        "exports/plain.csv": to_csv_lines(EVENT_FIELDS),
        "exports/reversed.csv": ["", " ", *to_csv_lines(EVENT_FIELDS[::-1])],
        "exports/header_only.csv": [",".join(EVENT_FIELDS)],
        "exports/blank.csv": [""],
        "exports/few_columns.csv": ["fare_amount,Passenger_Count", "4.5,2"],
        "exports/remarks.csv": [
            f'remark,"pickup_datetime",{",".join(EVENT_FIELDS[1:])}',
            f'"said ""stop, here"", paid",2015-01-20 09:10:00,{coords},2.9," 7.5 "',
            f'é," 2015-01-20 09:10:00,",{coords},-1.9,1e1,surplus',
            f'5" tall,"",{coords},3000000000,-INFINITY',
            f",2015-01-20 09:10:00,{coords},NaN,1e999",
            f",2015-01-20 09:10:00,{coords},1,$9.50",
            f",2015-01-20 09:10:00,{coords},two,9.5",
            f",2015-01-20 09:10:00,{coords},1,9.5f",
            "short,2015-01-20 09:10:00,-73.98",
            ",,,,,,,",
            ",,,,,,,",
        ],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in reversed(list(enumerate(lines, start=1)))
    ]
