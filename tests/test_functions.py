"""Tests for column expressions and date periods."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from salesmart.functions import dates, geo, money, text
from salesmart.period import Period
from tests.support import at, make_df


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression("value")).collect()]


@pytest.mark.parametrize(
    ("written", "first", "last"),
    [
        ("2024", date(2024, 1, 1), date(2024, 12, 31)),
        ("2024-02", date(2024, 2, 1), date(2024, 2, 29)),
        ("2023-12-31", date(2023, 12, 31), date(2023, 12, 31)),
    ],
)
def test_period_parses_year_month_or_day(written, first, last):
    assert Period.parse(written) == Period(first, last)


@pytest.mark.parametrize(
    "written", ["", "24", "2024-1", "2024-13", "2024-00", "2023-02-29"]
)
def test_period_rejects_invalid_strings(written):
    with pytest.raises(ValueError):
        Period.parse(written)


def test_period_returns_overlapping_months():
    assert Period(date(2023, 11, 30), date(2024, 1, 1)).months == {
        "2023-11",
        "2023-12",
        "2024-01",
    }


def test_period_cannot_end_before_it_starts():
    with pytest.raises(ValueError):
        Period(date(2024, 1, 2), date(2024, 1, 1))


def test_day_period_includes_start_and_excludes_next_midnight(spark):
    timestamps = [
        "2024-03-09 23:59:59.999999",
        "2024-03-10 00:00",
        "2024-03-10 23:59:59.999999",
        "2024-03-11 00:00",
        None,
    ]
    in_period = evaluate(
        spark, "timestamp_ntz", timestamps, Period.parse("2024-03-10").contains
    )
    assert in_period == [False, True, True, False, None]


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    def build_calendar_struct(column):
        parts = dates.calendar_parts(column)
        return F.struct(
            *(parts[name] for name in ("year", "quarter", "week_number", "is_weekend"))
        )

    days = ["2016-02-29", "2017-01-01", "2018-03-31", "2018-12-31", "2021-01-03", None]
    assert evaluate(spark, "timestamp_ntz", days, build_calendar_struct) == [
        (2016, 1, 9, 0),
        (2017, 1, 52, 1),
        (2018, 1, 13, 1),
        (2018, 4, 1, 0),
        (2021, 1, 53, 1),
        (None, None, None, 0),
    ]


def test_timestamp_in_session_dst_gap_is_preserved(spark):
    gap_times = ["2024-03-10 00:30:00.25"]
    assert evaluate(spark, "timestamp_ntz", gap_times, dates.hour_start) == [
        at("2024-03-10 00:00")
    ]
    assert evaluate(spark, "timestamp_ntz", gap_times, dates.day_key) == ["20240310"]
    noon = dates.wall_clock(at("2024-03-10 12:00"))
    seconds = evaluate(
        spark, "timestamp_ntz", gap_times, lambda t: dates.seconds_between(t, noon)
    )
    assert seconds == [11.5 * 3600 - 0.25]


def test_amounts_round_to_cents_before_they_are_summed(spark):
    amounts = [0.1, 0.2, 0.004, 0.004, -0.006, None]
    assert evaluate(spark, "double", amounts, money.cents) == [10, 20, 0, 0, -1, 0]
    assert evaluate(spark, "double", amounts, money.money_sum) == [0.29]


def test_half_a_cent_rounds_away_from_zero(spark):
    assert evaluate(spark, "double", [0.125, -0.125, 19.99], money.cents) == [
        13,
        -13,
        1_999,
    ]
    boundary_amounts = [1.005, 0.285, 1.115, -1.005, 1.00499]
    assert evaluate(spark, "double", boundary_amounts, money.cents) == [
        101,
        29,
        112,
        -101,
        100,
    ]


def test_labels_are_lowercased_and_trimmed(spark):
    labels = evaluate(spark, "string", [" Bank Slip ", "", " ", None], text.label)
    assert labels == ["bank slip", "unknown", "unknown", "unknown"]


def test_place_key_strips_composed_and_decomposed_accents(spark):
    names = ["São  João", " são-joao!", "- -", None]
    assert evaluate(spark, "string", names, text.place_key) == [
        "sao joao",
        "sao joao",
        "",
        None,
    ]


def test_tokenisation_preserves_accents_and_does_not_truncate(spark):
    texts = ["CAFÉ café,cafe2x\U0001f600ok", None, "a " * 50_000 + "end"]
    mixed_tokens, null_tokens, long_tokens = evaluate(
        spark, "string", texts, text.words
    )
    assert mixed_tokens == ["café", "café", "cafe", "x", "ok"]
    assert null_tokens == []
    assert (len(long_tokens), long_tokens[-1]) == (50_001, "end")


def test_distance_across_the_date_line_and_to_the_antipode(spark):
    origin = F.struct(F.lit(0.0).alias("lat"), F.lit(179.5).alias("lng"))
    points = [{"lat": 0.0, "lng": lng} for lng in (179.5, -179.5, -0.5)] + [None]
    data_type = "struct<lat: double, lng: double>"
    same, near, far, unknown = evaluate(
        spark, data_type, points, lambda p: geo.distance_km(origin, p)
    )
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    assert (same, unknown) == (0, None)
    assert (near, far) == pytest.approx((half_circumference / 180, half_circumference))
