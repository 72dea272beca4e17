"""Pure Python, row-by-row reference parsers for messages, lake lines and CSV exports."""

import csv
import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from itertools import groupby

from farelake.schemas import EVENT_FIELDS, RECORD_TYPES

_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
_INTEGER = re.compile(r"[+-]?\d+", re.ASCII)
_MISSING_NUMBER = re.compile("([+-]?(nan|inf|infinity))?", re.IGNORECASE)


def parse(value: bytes | str | None) -> tuple[str | None, dict | None]:
    """Parse a message or line as a JSON object, returning (None, record) or (error_code, None)."""
    if not value:
        return "empty", None
    try:
        parsed = json.loads(value.decode() if isinstance(value, bytes) else value)
    except UnicodeDecodeError:
        return "bad_utf8", None
    except ValueError:
        return "not_json", None
    return (None, parsed) if isinstance(parsed, dict) else ("not_object", None)


def cast_staging_fields(record: Mapping) -> dict:
    """Extract the staging fields from a JSON object and cast them to their schema types."""
    converters = {"string": _as_text, "int": _as_count, "double": _as_double}
    return {
        name: converters[dtype](record.get(name))
        for name, dtype in RECORD_TYPES.items()
    }


def event_of(row: Mapping) -> tuple:
    return tuple(row[name] for name in EVENT_FIELDS)


def parse_local_datetime(text: str | None) -> datetime | None:
    if not re.match(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text[:19])))
    except ValueError:
        return None


def lake_lines(
    objects: Iterable[Mapping], prefix: str = "raw/"
) -> Iterator[tuple[Mapping, int, str]]:
    """Yield (object, line number, line) for each non-blank line of the JSONL objects under the prefix."""
    for obj in objects:
        if obj["object_key"].startswith(prefix) and obj["object_key"].endswith(
            ".jsonl"
        ):
            lines = enumerate(re.split("\r\n|\r|\n", obj["body"]), start=1)
            yield from ((obj, line_no, line) for line_no, line in lines if line.strip())


def parse_lake_objects(objects: Iterable[Mapping]) -> list[dict]:
    """Parse well-formed raw lines into staging rows, using the object's modification time as the ingestion time."""
    records = ((obj, parse(line)[1]) for obj, _, line in lake_lines(objects))
    return [
        {
            "source_file": obj["object_key"],
            **cast_staging_fields(record),
            "ingestion_timestamp": obj["last_modified"],
        }
        for obj, record in records
        if record is not None
    ]


def parse_topic_messages(messages: Iterable[Mapping]) -> list[dict]:
    """Return each valid message with its staging fields, using the message time as the ingestion time."""
    records = ((message, parse(message["msg_value"])[1]) for message in messages)
    return [
        {
            **message,
            **cast_staging_fields(record),
            "ingestion_timestamp": message["msg_time"],
        }
        for message, record in records
        if record is not None
    ]


def parse_csv_events(lines: Iterable[Mapping]) -> list[dict]:
    """Parse CSV rows into events with file name and line number, skipping rows with malformed numeric fields."""
    events = []
    sorted_lines = sorted(
        (line["file_name"], line["line_no"], line["line_text"]) for line in lines
    )
    for file_name, file_lines in groupby(sorted_lines, key=lambda line: line[0]):
        rows = [
            (line_no, next(csv.reader([text])))
            for _, line_no, text in file_lines
            if text.strip()
        ]
        for line_no, fields in rows[1:]:
            raw_record = dict(zip(rows[0][1], fields))
            raw_numbers = {
                name: raw_record.get(name, "").strip() for name in EVENT_FIELDS[1:]
            }
            if all(
                _DECIMAL.fullmatch(text) or _MISSING_NUMBER.fullmatch(text)
                for text in raw_numbers.values()
            ):
                numbers = {name: _as_double(text) for name, text in raw_numbers.items()}
                numbers["passenger_count"] = _as_count(numbers["passenger_count"])
                pickup_time = raw_record.get("pickup_datetime") or None
                events.append(
                    {
                        "file_name": file_name,
                        "line_no": line_no,
                        "pickup_datetime": pickup_time,
                        **numbers,
                    }
                )
    return events


def _as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _as_double(value: object) -> float | None:
    if isinstance(value, bool):
        return float(value)
    if isinstance(value, int | float | str) and _DECIMAL.fullmatch(str(value).strip()):
        number = float(str(value))
        return number if math.isfinite(number) else None
    return None


def _as_count(value: object) -> int | None:
    if isinstance(value, str) and not _INTEGER.fullmatch(value.strip()):
        return None
    number = _as_double(value)
    return (
        int(number) if number is not None and -(2**31) <= int(number) < 2**31 else None
    )
