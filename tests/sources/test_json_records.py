"""Check JSON decoding against Python's built-in parser, including on randomly corrupted records."""

import random

from farelake.schemas import RECORD_TYPES
from farelake.sources import json_records
from tests.support import plain
from tests.support.compare import to_dicts
from tests.support.samples import LOOSELY_TYPED_RECORDS, MALFORMED_RECORDS, record


def decode_records(spark, payloads):
    return to_dicts(
        json_records.decode(
            spark.createDataFrame(payloads, "string"), "value", RECORD_TYPES
        )
    )


def test_casts_loosely_typed_fields_independently(spark):
    for row in decode_records(spark, [record(), *LOOSELY_TYPED_RECORDS]):
        payload = row.pop("value")
        assert row == {
            "fault": None,
            **plain.cast_staging_fields(plain.parse(payload)[1]),
        }, payload


def test_corrupt_records_report_expected_parse_error(spark):
    # Simulate corruption by deleting or replacing one character of a valid record.
    rng = random.Random(8)
    payloads = [
        None,
        "",
        " ",
        '{},{"_seal":"0"}]}',
        '{"_seal": 1, "unparsed": 2}',
        *MALFORMED_RECORDS,
    ]
    for payload in rng.choices([record(), *LOOSELY_TYPED_RECORDS], k=2000):
        index = rng.randrange(len(payload))
        payloads.append(
            payload[:index]
            + rng.choice(["", *"{}[],:\"'\\ +-.0eN"])
            + payload[index + 1 :]
        )

    for row in decode_records(spark, payloads):
        assert row["fault"] == plain.parse(row["value"])[0], row["value"]


def test_oversized_number_decodes_to_null_without_rejecting_record(spark):
    digits = "7" * 1101
    valid_payload = f'{{"vendor_id": "\\"{digits}", "fare_amount": {digits}, "extra": -0.{digits}e2, "passenger_count": 2}}'
    malformed_payloads = [
        f'{{"extra": {number}}}'
        for number in (f"0{digits}", f"{digits}.", f"+{digits}", f"{digits}-1")
    ]
    row, *rejected_rows = decode_records(
        spark, [valid_payload, *malformed_payloads, digits]
    )
    assert (row["value"], row["fault"], row["vendor_id"], row["passenger_count"]) == (
        valid_payload,
        None,
        f'"{digits}',
        2,
    )
    assert (row["fare_amount"], row["extra"]) == (None, None)
    assert [rejected_row["fault"] for rejected_row in rejected_rows] == [
        "not_json"
    ] * 4 + ["not_object"]
    fields_df = json_records.top_level_fields(
        spark.createDataFrame([valid_payload], "string"), "value"
    )
    assert [field.json_type for field in fields_df.collect()] == [
        "string",
        "number",
        "number",
        "number",
    ]
