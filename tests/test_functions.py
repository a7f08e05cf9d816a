import datetime as dt

import pytest
from pyspark.sql.functions import col

from tests.support import utc_timestamp, day, make_df, rows, settings
from vidlake.functions import aggregates, parsing, text, times
from vidlake.functions.partitions import (
    LoadDay,
    load_date,
    list_load_days,
    loaded_between,
    loaded_on,
)


def assert_maps(spark, function, cases, input_type="string"):
    input_df = make_df(spark, f"n int, value {input_type}", enumerate(cases))
    actual = [value for _, value in rows(input_df, "n", function(col("value")))]
    assert dict(zip(cases, actual)) == cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parses_64_bit_integers(spark, either_ansi_mode):
    valid = {" 7 ": 7, "+3": 3, "-1": -1, "007": 7, str(2**63 - 1): 2**63 - 1}
    invalid = [None, "", "abc", "1e3", "12.7", "1,204", "1 2", "7\n", "٣", str(2**63)]
    assert_maps(spark, parsing.whole_number, valid | dict.fromkeys(invalid))


def test_int32_parsing_truncates_decimals_and_returns_null_on_overflow(
    spark, either_ansi_mode
):
    valid = {
        "12.7": 12,
        "-0.9": 0,
        " 7 ": 7,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [None, "", "1e3", "1,204", "2147483648", "9" * 50]
    assert_maps(spark, parsing.truncated_int32, valid | dict.fromkeys(invalid))


def test_parses_iso_timestamps(spark, either_ansi_mode):
    valid = {
        "2024-01-05T10:20:30Z": utc_timestamp(5, 10, 20, 30),
        "2024-01-05T10:20:30.000007Z": utc_timestamp(5, 10, 20, 30, 7),
        "2024-01-05T03:00:00+07:00": utc_timestamp(4, 20),
        "2024-01-05T03:00:00-0130": utc_timestamp(5, 4, 30),
        "2024-01-05T03:00+01": utc_timestamp(5, 2),
        "2024-01-05T10:20:30": utc_timestamp(5, 10, 20, 30),
        "2024-01-05": utc_timestamp(5),
    }
    invalid = [
        None,
        "",
        "now",
        "2024",
        "10:20:30",
        "2024-13-01T00:00:00Z",
        "2023-02-29",
        "17",
    ]
    assert_maps(spark, parsing.instant, valid | dict.fromkeys(invalid))


def test_parses_iso_dates(spark, either_ansi_mode):
    invalid = [
        None,
        "",
        "2024-1-5",
        "2024-02-30",
        "2024-01-05T00:00:00Z",
        " 2024-01-05",
    ]
    assert_maps(
        spark, parsing.calendar_day, {"2024-01-05": day(5)} | dict.fromkeys(invalid)
    )


def test_extracts_utc_date_and_hour_before_and_after_epoch(spark):
    pre_epoch = dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, dt.timezone.utc)
    timestamps = [utc_timestamp(5), utc_timestamp(5, 23, 59, 59, 999_999), pre_epoch]
    assert_maps(spark, times.utc_day, {ts: ts.date() for ts in timestamps}, "timestamp")
    assert_maps(spark, times.utc_hour, {ts: ts.hour for ts in timestamps}, "timestamp")


def test_weeks_start_on_monday(spark):
    assert_maps(
        spark,
        times.week_start,
        {day(1): day(1), day(7): day(1), day(8): day(8)},
        "date",
    )


def test_tokenization_preserves_combining_marks_and_digits_within_words(spark):
    accented = "ve\N{COMBINING ACUTE ACCENT}ry"
    cases = {
        f"{accented.upper()} GOOD2go, 42x it's": [accented, "good2go", "x", "it", "s"],
        "": [],
    }
    assert_maps(spark, text.words, cases)


def test_hashtags_follow_ascii_whitespace_and_are_deduplicated(spark):
    cases = {"#A #a x#no ##no\n#два_2!\xa0#no #": ["a", "два_2"], None: None}
    assert_maps(spark, text.hashtags, cases)


def test_text_normalization_lowercases_and_collapses_only_ascii_whitespace(spark):
    assert_maps(spark, text.wording, {"\t Buy\nNOW \x0b x\xa0 ": "buy now x\xa0"})


def test_fingerprints_distinguish_null_positions_and_column_boundaries(spark):
    pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        ("a", "bc"),
    ]
    hashes_df = make_df(spark, "a string, b string", pairs).select(
        aggregates.fingerprint(["a", "b"])
    )
    assert hashes_df.distinct().count() == len(set(pairs))


def test_load_day_partitions_allow_invalid_dates(spark):
    days = [(2023, 12, 6), (2024, 1, 6), (2024, 2, 30), (2024, 3, 1)]
    df = make_df(spark, "year int, month int, day int", days)
    assert (
        list_load_days(df.filter(loaded_on([day(6), LoadDay(2024, 2, 30)])))
        == days[1:3]
    )
    assert (
        list_load_days(df.filter(loaded_between(day(7), dt.date(2024, 3, 1))))
        == days[2:]
    )
    assert list_load_days(df.filter(load_date().isNull())) == [(2024, 2, 30)]
    assert list_load_days(df.filter(loaded_on([]))) == []
