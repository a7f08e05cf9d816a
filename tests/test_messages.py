"""Tests for message encoding, decoding and validation. The corrupted messages are synthetic."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    utc_timestamp,
    day,
    make_df,
    make_messages_df,
    physical_plan,
    rows,
)
from vidlake.audits.topics import cast_counters_to_int32, profile_fields
from vidlake.entities import CHANNEL, COMMENT, VIDEO
from vidlake.operators.frames import filter_not_null
from vidlake.operators.messages import decode, encode, validate

_STRATEGIES_BY_TYPE = {
    "string": st.text(),
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "date": st.dates(dt.date(1900, 1, 1)),
    "timestamp": st.datetimes(
        dt.datetime(1900, 1, 1), timezones=st.just(dt.timezone.utc)
    ),
}
video_strategy = st.tuples(
    *(st.none() | _STRATEGIES_BY_TYPE[dtype] for _, dtype in VIDEO.fields)
)


@settings(max_examples=8, deadline=None, database=None)
@given(records=st.lists(video_strategy, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, records):
    original_df = make_df(spark, VIDEO.schema, records)
    assert rows(decode(encode(original_df, VIDEO), VIDEO)) == rows(original_df)


def test_encode_keeps_null_fields_and_serializes_counters_as_strings(spark):
    record = {
        "view_count": 2**60,
        "published_at": utc_timestamp(5, 1, 2, 3, 4),
        "date": day(6),
    }
    [(value,)] = rows(encode(make_df(spark, VIDEO.schema, [record]), VIDEO))
    assert json.loads(value) == dict.fromkeys(VIDEO.columns) | {
        "view_count": str(2**60),
        "published_at": "2024-01-05T01:02:03.000004Z",
        "date": "2024-01-06",
    }


def test_decode_returns_nulls_unless_payload_is_single_json_object(spark):
    values = [
        None,
        "",
        "timed out",
        '{"text": "x"',
        '{"text": "x", "author": "cu',
        '[{"text": "x"}]',
        "{'text': 'x'}",
        '{"text": "x"} and more',
        '{"text": "x"}}',
        '{"text": "x"}{"text": "y"}',
        b'{"text": "\xff"}',
        '{"comment_id":"a"},"x":1',
        '1,"object":{"comment_id":"c"}',
        '{"text": "x"},{"text": "y"}',
        '{"text": "x"},{"_end": "guess"}]',
        '{"text": "x"}]',
        '{"text": 01.5}',
        '{"text": 1.}',
        '{"text": 1.5, 2.5: "x"}',
        "null",
    ]
    decoded_df = decode(make_messages_df(spark, values), COMMENT)
    reasons = rows(validate(make_messages_df(spark, values[2:]), COMMENT), "reason")
    assert set(reasons) == {("not_object",)}
    assert rows(decoded_df, *COMMENT.columns) == [(None,) * 7] * len(values)


def test_invalid_field_does_not_affect_other_fields(spark):
    value = {
        "text": 12,
        "Author": "x",
        "published_at": "soon",
        "like_count": " 7 ",
        "extra": [1],
    }
    decoded_df = decode(make_messages_df(spark, [value]), COMMENT)
    assert rows(decoded_df, "text", "author", "published_at", "like_count") == [
        ("12", None, None, 7)
    ]


def test_filters_do_not_duplicate_json_parsing(spark):
    filtered_df = filter_not_null(
        decode(make_messages_df(spark, ["{}"]), COMMENT), "comment_id", "published_at"
    )
    assert physical_plan(filtered_df).count("from_json") == 1


def test_validation_reports_first_failure_reason(spark):
    valid_record = {"video_id": "v", "date": "2024-01-05"}
    cases = [
        (None, "no_value"),
        ("", "no_value"),
        (" ", "not_object"),
        ("[]", "not_object"),
        ({}, "missing_key"),
        (valid_record | {"date": None, "published_at": "soon"}, "missing_key"),
        (valid_record | {"date": "", "view_count": "x"}, "bad_time"),
        (valid_record | {"published_at": ""}, "bad_time"),
        (valid_record | {"like_count": ""}, "bad_counter"),
        (valid_record | {"view_count": 12.5}, "bad_counter"),
        (valid_record | {"view_count": True}, "bad_counter"),
        (valid_record | {"view_count": None, "subscriber_count": "x"}, None),
    ]
    validated_df = validate(
        make_messages_df(spark, [value for value, _ in cases]), VIDEO
    )
    assert rows(validated_df, "msg_offset", "reason") == list(
        enumerate(reason for _, reason in cases)
    )


def test_field_profile_uses_last_value_of_duplicate_json_key(spark):
    values = [
        '{"text": 1, "text": "x", "Text": null}',
        '{"text": 1e400, "deep": {"inner": 1, "inner": 2}}',
        '{"text": true}',
        '[{"text": "x"}]',
    ]
    assert rows(
        profile_fields(make_messages_df(spark, values), COMMENT).drop("entity")
    ) == [
        ("Text", False, 1, 0, 0, 1, 0),
        ("deep", False, 1, 0, 0, 0, 1),
        ("text", True, 3, 1, 1, 0, 1),
    ]


def test_only_out_of_range_numbers_are_flagged_as_overflow(spark):
    values = [
        {"view_count": 2**31, "video_count": "12.7"},
        {"view_count": "1e30"},
        None,
    ]
    typed_df = cast_counters_to_int32(make_messages_df(spark, values), CHANNEL)
    assert rows(typed_df, "msg_offset", "view_count", "video_count", "overflowed") == [
        (0, None, 12, True),
        (1, None, None, False),
        (2, None, None, False),
    ]


def test_unquoted_numbers_are_preserved_verbatim(spark):
    numbers = ["12345678.9", "1e3", "3000000000.5", "-0.10", "9" * 1500]
    values = [
        f'{{"title": "a\\": 1.50,", "video_count": 7, "country": {n} , "view_count":{n}}}'
        for n in numbers
    ]
    decoded = rows(
        decode(make_messages_df(spark, values), CHANNEL),
        "msg_offset",
        "title",
        "country",
    )
    assert decoded == [
        (offset, 'a": 1.50,', number) for offset, number in enumerate(numbers)
    ]
    typed_df = cast_counters_to_int32(make_messages_df(spark, values), CHANNEL)
    assert [
        row[1:] for row in rows(typed_df, "msg_offset", "view_count", "overflowed")
    ] == [
        (12345678, False),
        (None, False),
        (None, True),
        (0, False),
        (None, True),
    ]
