"""Parsing and cleaning rules. The corrupted messages are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import parse_utc, create_df, collect_sorted_rows
from wardflow import schemas
from wardflow.functions.messages import extract_field_names
from wardflow.functions.times import parse_iso_time
from wardflow.operators import cleaning

ARRIVAL_TIME = parse_utc("2025-04-01 12:00")


def create_bronze_df(spark, *payloads):
    return create_df(
        spark,
        schemas.BRONZE,
        [(seq, payload, ARRIVAL_TIME) for seq, payload in enumerate(payloads)],
    )


def test_payloads_are_decoded_without_validation(spark):
    payloads = [None, b"", " Gériatrie\n".encode(), b"a\xffb"]
    rows = [{"seq": seq, "payload": payload} for seq, payload in enumerate(payloads)]
    decoded_df = cleaning.decode_payload(
        create_df(spark, schemas.BROKER_MESSAGES, rows)
    )
    expected = [None, "", " Gériatrie\n", "a�b"]
    assert collect_sorted_rows(decoded_df, "seq", "raw_json") == list(
        enumerate(expected)
    )


def test_payload_other_than_single_json_object_parses_to_nulls(spark):
    valid_json = '{"patient_id": "p", "age": 7}'
    payloads = [
        None,
        "",
        "null",
        "7",
        '"p"',
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json[:-8],
        valid_json + "}",
    ]
    payloads += [
        valid_json + " x",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        r'{"patient_id": "\u12", "age": 7}',
    ]
    suffixes = [
        ',"bed_id":"b"',
        ',"body":{"patient_id":"other"}',
        ',"body_ended":true} garbage',
    ]
    suffixes += ["]", "]}", ",", ",{}", f'],"body":[{valid_json}', ',{"a":', ",["]
    bronze_df = create_bronze_df(
        spark, *payloads, *(valid_json + suffix for suffix in suffixes)
    )
    assert (
        collect_sorted_rows(cleaning.parse_events(bronze_df), *schemas.EVENT.names)
        == [(None,) * 8] * 23
    )
    assert (
        collect_sorted_rows(cleaning.find_invalid_messages(bronze_df), "reason")
        == [("unreadable",)] * 23
    )
    assert bronze_df.filter(
        extract_field_names(F.col("raw_json")).isNotNull()
    ).isEmpty()


def test_type_mismatch_nulls_only_affected_field(spark):
    ages = ['"47"', "36.5", "4000000000", "true", "[1]", '{"age": 1}', '""']
    payloads = [
        f'{{"patient_id": "p", "age": {age}, "extra": 1, "bed_id": "b"}}'
        for age in ages
    ]
    parsed_df = cleaning.parse_events(create_bronze_df(spark, *payloads))
    assert collect_sorted_rows(parsed_df, "patient_id", "age", "bed_id") == [
        ("p", None, "b")
    ] * len(ages)


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    expected = {
        "2025-04-01T02:00:00+02:00": parse_utc("2025-04-01 00:00"),
        "2025-04-01T02:00:00-0130": parse_utc("2025-04-01 03:30"),
        "2025-04-01T02:00:00.1234567Z": parse_utc("2025-04-01 02:00:00.123456"),
        "2025-03-09T02:30:00": parse_utc("2025-03-09 02:30"),
        "2025-04-01T02:00+01": parse_utc("2025-04-01 01:00"),
        **dict.fromkeys(["2025-02-30T10:15:00Z", "2025", "10:15:00", "now", "", None]),
    }
    input_df = create_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(
            collect_sorted_rows(
                input_df.withColumn("time", parse_iso_time(F.col("text")))
            )
        )
        == expected
    )


def test_missing_and_future_timestamps_fall_back_to_arrival_time(spark):
    times = [None, "unknown", "2025-04-01T12:00:00.000001Z", "2025-04-01T11:59:00Z"]
    payloads = [
        json.dumps({"bed_id": str(time), "activity_time": time}) for time in times
    ]
    actual = collect_sorted_rows(
        cleaning.clean_events(create_bronze_df(spark, *payloads)),
        "seq",
        "activity_time",
    )
    assert actual == list(
        enumerate([ARRIVAL_TIME] * 3 + [parse_utc("2025-04-01 11:59")])
    )


@pytest.mark.parametrize(
    ("spellings", "standard"),
    [
        (["m", "M", "male", "Male"], "Male"),
        (["f", "FEMALE"], "Female"),
        ([" M", "F\n", "", "X", "Unknown", None], "Unknown"),
    ],
)
def test_gender_is_normalized_without_trimming(spark, spellings, standard):
    events_df = create_df(
        spark, "gender string", [(spelling,) for spelling in spellings]
    )
    flagged_df = cleaning.flag_unknown_gender(cleaning.normalize_gender(events_df))
    assert set(collect_sorted_rows(flagged_df)) == {(standard, standard == "Unknown")}


def test_out_of_range_ages_are_flagged_but_kept(spark):
    expected = {0: True, 1: False, 110: False, 111: True, None: None}
    events_df = create_df(spark, "age int", [(age,) for age in expected])
    assert dict(collect_sorted_rows(cleaning.flag_invalid_age(events_df))) == expected


def test_dedup_keeps_all_fields_from_earliest_message(spark):
    def make_message(seq, age, arrival_time):
        return (
            seq,
            json.dumps({"age": age, "activity_time": "2025-04-01T08:00Z"}),
            parse_utc(arrival_time),
        )

    rows = [
        make_message(1, 31, "2025-04-01 09:01"),
        make_message(3, 33, "2025-04-01 09:00"),
        make_message(2, None, "2025-04-01 09:00"),
    ]
    cleaned_df = cleaning.clean_events(create_df(spark, schemas.BRONZE, rows * 2))
    assert collect_sorted_rows(cleaned_df, "seq", "age", "invalid_age") == [
        (2, None, None)
    ]
