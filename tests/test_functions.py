"""Example-based tests for the column expressions."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridcast.functions import clock, numbers, seasons, text
from tests.support import make_dataframe, hour, collect_rows

ONE_MICROSECOND = timedelta(microseconds=1)
NAN, INF = float("nan"), float("inf")


def assert_maps_cases(spark, column_fn, input_type: str, cases: dict) -> None:
    """Assert that ``column_fn`` maps each key of ``cases`` to its value."""
    result_df = make_dataframe(spark, f"x {input_type}", [(x,) for x in cases]).select(
        column_fn("x")
    )
    assert (
        dict(zip(cases, (value for (value,) in collect_rows(result_df)), strict=True))
        == cases
    )


def test_ceil_hour(spark):
    cases = {
        hour(0.5): hour(1),
        hour(1): hour(1),
        hour(1) + ONE_MICROSECOND: hour(2),
        None: None,
    }
    assert_maps_cases(spark, clock.ceil_hour, "timestamp_ntz", cases)


def test_hour_number_handles_pre_epoch_timestamps_and_dst_transition(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23),
        hour(2.5): hour(2),
    }
    assert_maps_cases(
        spark,
        lambda ts: clock.hour_start(clock.hour_number(ts)),
        "timestamp_ntz",
        cases,
    )


def test_round_hour_rounds_half_to_even(spark):
    cases = {
        hour(0.5): hour(0),
        hour(1): hour(1),
        hour(1.5): hour(2),
        hour(23.5): hour(24),
    }
    cases |= {
        hour(0.5) + ONE_MICROSECOND: hour(1),
        hour(1.5) - ONE_MICROSECOND: hour(1),
        None: None,
    }
    assert_maps_cases(spark, clock.round_hour, "timestamp_ntz", cases)


def test_interval_minutes_is_signed_and_fractional(spark):
    cases = {
        hour(3): 180.0,
        hour(-0.25): -15.0,
        hour(0) + timedelta(seconds=1.5): 0.025,
    }
    start = clock.instant(hour(0))
    assert_maps_cases(
        spark, lambda end: clock.interval_minutes(start, end), "timestamp_ntz", cases
    )


@pytest.mark.parametrize("start", [hour(0), datetime(1960, 1, 1)])
def test_mean_time_truncates_to_microseconds(spark, start):
    timestamps_df = make_dataframe(
        spark, "ts timestamp_ntz", [(start,), (None,), (start + 3 * ONE_MICROSECOND,)]
    )
    assert collect_rows(timestamps_df.agg(clock.mean_time("ts"))) == [
        (start + ONE_MICROSECOND,)
    ]


def test_instant_accepts_strings_dates_and_timezone_aware_datetimes(spark):
    paris_time = datetime(2022, 3, 27, 1, tzinfo=timezone(timedelta(hours=1)))
    equivalent_inputs = [
        "2022-03-27",
        date(2022, 3, 27),
        hour(0).replace(tzinfo=UTC),
        paris_time,
    ]
    assert collect_rows(
        spark.range(1).select(F.array(*map(clock.instant, equivalent_inputs)))
    ) == [([hour(0)] * 4,)]


def test_unknown_anchor_is_rejected(spark):
    with pytest.raises(ValueError, match="anchor"):
        clock.point_interval("start", "position", "minutes", anchor="middle")


def test_parse_point_time(spark):
    valid_inputs = [
        "2022-03-27T02:15Z",
        "2022-03-27 02:15:00",
        "2022-03-27T02:15+00:00Z",
        "2022-03-27T03:15+01:00Z",
        "2022-03-26T22:45-03:30Z",
    ]
    invalid_inputs = [
        None,
        "",
        "2022-02-30T00:00Z",
        "2022-03-27T02:15",
        "2022-03-27T02:15+01:00",
    ]
    cases = dict.fromkeys(valid_inputs, hour(2.25)) | dict.fromkeys(invalid_inputs)
    assert_maps_cases(spark, text.parse_point_time, "string", cases)


def test_time_formats(spark):
    assert_maps_cases(
        spark,
        text.format_point_time,
        "timestamp_ntz",
        {hour(2.25): "2022-03-27T02:15+00:00Z"},
    )
    assert_maps_cases(
        spark,
        text.format_plain_time,
        "timestamp_ntz",
        {hour(2.25): "2022-03-27 02:15:00"},
    )


def test_parse_resolution(spark):
    cases = {
        "PT15M": 15,
        "PT060M": 60,
        "PT1440M": 1440,
        "PT0M": None,
        "PT1H": None,
        None: None,
    }
    assert_maps_cases(spark, text.parse_resolution, "string", cases)


def test_parse_quantity(spark):
    cases = {"12": 12.0, " -1.50 ": -1.5} | dict.fromkeys(
        ["NaN", "1e3", "1,250", "5.", "-", ""]
    )
    assert_maps_cases(spark, text.parse_quantity, "string", cases)


def test_formatted_quantities_round_trip_exactly(spark):
    values = [0.1 + 0.2, 12345678.9, -1e-4, 1.5e300, 5e-324, None]
    round_trip_cases = dict(zip(values, values, strict=True))
    assert_maps_cases(
        spark,
        lambda x: text.parse_quantity(text.format_quantity(x)),
        "double",
        round_trip_cases,
    )


def test_finite(spark):
    assert_maps_cases(
        spark,
        numbers.finite,
        "double",
        {1.5: 1.5, NAN: None, INF: None, -INF: None, None: None},
    )


def test_row_sum_skips_nulls(spark):
    df = make_dataframe(
        spark, "a double, b double", [(5.0, None), (5.0, 7.0), (None, None)]
    )
    assert collect_rows(df.select(numbers.row_sum(["a", "b"]))) == [(5,), (12,), (0,)]


def test_floor_fraction_is_exact(spark):
    assert_maps_cases(
        spark,
        lambda n: numbers.floor_fraction(F.col(n), 0.29),
        "bigint",
        {100: 29, 3: 0},
    )


def test_seasonal_features_for_saturday_in_previous_iso_year(spark):
    feature_columns = seasons.cyclical_calendar("ts") | seasons.seasonal_fourier(
        "ts", 52, 4
    )
    new_year_df = make_dataframe(
        spark, "ts timestamp_ntz", [(datetime(2022, 1, 1, 6, 30),)]
    )
    row = new_year_df.withColumns(feature_columns).first()
    assert (row.month_sin, row.hour_sin, row.hour_cos) == (0.5, 1, 0)
    assert (row.week_sin, row.week_cos, row.day_sin) == (0, 1, 1)
    assert row.weekday_sin == -0.974927912182
