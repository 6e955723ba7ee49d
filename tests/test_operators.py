"""Example-based and property-based tests for the panel operators."""

from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.functions.clock import hour_number, instant
from gridcast.operators import grid, impute, ordering, resample, reshape, rolling, runs
from gridcast.operators.skew import skew_join_unique, join_lookup
from gridcast.plans import masters
from gridcast.plans.model_input import clean_generation, clean_load
from gridcast.sources.tables import SCHEMAS, national_zones
from tests.support import (
    assert_same_rows,
    collect_column_in_time_order,
    make_dataframe,
    hour,
    get_physical_plan,
    collect_rows,
    setting,
)

_ = None
KEYS = ["meter"]
PANEL_SCHEMA = "meter bigint, ts timestamp_ntz, v double"

panel_test_settings = settings(deadline=None, max_examples=8, derandomize=True)
readings_by_hour = st.dictionaries(
    st.integers(0, 140), st.none() | st.floats(-1e3, 1e3), min_size=1, max_size=120
)
panels = st.lists(readings_by_hour, min_size=3, max_size=12)


def series(spark, values, step: float = 1):
    return make_dataframe(
        spark, PANEL_SCHEMA, [(1, hour(i * step), v) for i, v in enumerate(values)]
    )


def make_panel(spark, meter_readings):
    rows = [
        (m, hour(n), v)
        for m, values in enumerate(meter_readings)
        for n, v in values.items()
    ]
    return make_dataframe(spark, PANEL_SCHEMA, rows)


def span(first_hour: int, last_hour: int) -> grid.Span:
    return grid.Span(
        hour_number(instant(hour(first_hour))), hour_number(instant(hour(last_hour)))
    )


def test_interpolation_fills_edges_with_nearest_value(spark):
    readings_df = series(spark, [_, 10, _, _, 40, _])
    filled_df = impute.interpolate_linear(
        readings_df, KEYS, "v", grid.Span.of(readings_df)
    )
    assert collect_column_in_time_order(filled_df, "v") == [10, 10, 20, 30, 40, 40]


@panel_test_settings
@given(panels)
def test_interpolation_matches_numpy_and_uses_readings_outside_span(
    spark, meter_readings
):
    expected = []
    for meter, values in enumerate(meter_readings):
        observed = {n: v for n, v in sorted(values.items()) if v is not None}
        for n in range(20, 101):
            value = (
                np.interp(n, list(observed), list(observed.values()))
                if observed
                else None
            )
            expected.append((meter, hour(n), value, n not in observed))
    filled_df = impute.interpolate_linear(
        make_panel(spark, meter_readings), KEYS, "v", span(20, 100)
    )
    assert_same_rows(filled_df, expected)


@panel_test_settings
@given(panels)
def test_find_gaps_matches_brute_force(spark, meter_readings):
    dense_readings = [
        dict.fromkeys(range(141), 1.0) | values for values in meter_readings
    ]
    expected = []
    for meter, values in enumerate(meter_readings + dense_readings):
        for is_gap, hours in groupby(
            range(141), lambda n, readings=values: readings.get(n) is None
        ):
            run = list(hours)
            expected += [(meter, hour(run[0]), hour(run[-1]), len(run))] * is_gap
    readings_df = make_panel(spark, meter_readings + dense_readings)
    gaps_df = runs.find_gaps(
        readings_df.union(readings_df), KEYS, F.col("v").isNotNull(), span(0, 140)
    )
    assert_same_rows(gaps_df.drop("place"), expected)


@panel_test_settings
@given(st.lists(st.none() | st.integers(-99, 99), min_size=1, max_size=60))
def test_resampling_preserves_total(spark, values):
    readings_df = series(spark, values, step=1 / 6)
    total = sum(filter(None, values))
    nearest_hour_df = resample.sum_by_nearest_hour(readings_df, KEYS, "v")
    closing_hour_df = resample.sum_by_closing_hour(
        readings_df, [], ["ts"], KEYS, "v", time="ts"
    )
    assert [
        hourly_df.agg(F.sum("v")).first()[0]
        for hourly_df in (nearest_hour_df, closing_hour_df)
    ] == [total, total]


def test_on_hour_filter_and_closing_hour_handle_pre_epoch_timestamps(spark):
    rows = [(1, hour(-500_000), 1), (2, hour(-500_000.25), 1), (3, None, 1)]
    readings_df = make_dataframe(spark, PANEL_SCHEMA, rows)
    assert collect_rows(resample.filter_on_hour(readings_df)) == rows[:1]
    closing_hour_df = resample.with_closing_hour(readings_df, "ts")
    assert collect_column_in_time_order(closing_hour_df, "ts") == [hour(-500_000)] * 2


def test_hourly_aggregation_keeps_first_row_labels_even_if_null(spark):
    rows = [
        (2, "B", hour(0.5), 5),
        (1, None, hour(0.75), 5),
        (3, "C", hour(1.25), None),
    ]
    points_df = make_dataframe(
        spark, "line bigint, area string, end_time timestamp_ntz, quantity double", rows
    )
    hourly_df = resample.sum_by_closing_hour(points_df, [], ["line"], ["area"])
    assert_same_rows(hourly_df, [(hour(1), None, 10), (hour(2), "C", 0)])


def test_only_all_null_series_are_zero_filled(spark):
    readings_df = make_panel(spark, [{0: _, 1: _}, {0: _, 1: 5}])
    filled_df = impute.zero_fill_empty_series(readings_df, KEYS, ["v"]).orderBy(
        "meter", "ts"
    )
    assert collect_rows(filled_df.select("v")) == [(0,), (0,), (_,), (5,)]


def test_neighbour_mean_applies_only_to_single_row_gaps(spark):
    filled_df = impute.impute_neighbour_mean(
        series(spark, [_, 10, _, 30, _, _, 60]), KEYS, "v"
    )
    assert collect_column_in_time_order(filled_df, "v") == [0, 10, 20, 30, 0, 0, 60]


@pytest.mark.parametrize(
    ("roll", "step", "expected"),
    [
        (rolling.rolling_trailing, 1, [_, 1.5, 2.5, _, _, 5.5]),
        (rolling.rolling_same_hour, 24, [_, _, 1.5, 2.5, _, _]),
        (rolling.rolling_same_hour, 12, [_, _, _, _, 2, _]),
        (rolling.rolling_same_hour_weekday, 168, [_, _, 1.5, 2.5, _, _]),
        (rolling.rolling_same_hour_weekday, 24, [_] * 6),
    ],
)
def test_rolling_mean_requires_full_window(spark, roll, step, expected):
    readings_df = series(spark, [1, 2, 3, float("nan"), 5, 6], step)
    assert (
        collect_column_in_time_order(
            roll(readings_df, KEYS, "v", 2, ["mean"]), "rolling_mean"
        )
        == expected
    )
    with pytest.raises(ValueError, match="Unknown aggregate"):
        roll(readings_df, KEYS, "v", 2, ["median"])


@pytest.mark.parametrize(("n", "n_tasks"), [(1, 8), (5, 8), (60, 1)])
def test_skewed_series_is_split_without_changing_result(spark, n, n_tasks):
    rows = [
        (i, 1 if i % 5 else None if i % 10 else i, hour(i // 150), i % 17)
        for i in range(300)
    ]
    readings_df = make_dataframe(spark, f"id bigint, {PANEL_SCHEMA}", rows)
    rolling_df = rolling.rolling_trailing(
        readings_df, KEYS, "v", n, ["sum"], ["ts", "id"], min_hot_rows=0
    )
    assert "_slice" in get_physical_plan(rolling_df)
    partition_ids_df = rolling_df.select("meter", "rolling_sum", F.spark_partition_id())
    assert (
        len(
            {
                partition_id
                for meter, _, partition_id in collect_rows(partition_ids_df)
                if meter == 1
            }
        )
        >= n_tasks
    )

    expected = []
    for row in rows:
        window_values = [
            other[3] for other in rows[: row[0] + 1] if other[1] == row[1]
        ][-n:]
        expected.append((*row, sum(window_values) if len(window_values) == n else None))
    assert_same_rows(rolling_df, expected)


def test_large_lookup_table_is_joined_on_salted_keys(spark):
    fact_df = make_dataframe(
        spark, "id bigint, code string", [(i, "ABBB"[i % 4]) for i in range(200)]
    )
    lookup_df = make_dataframe(spark, "code string, zone bigint", [("B", 7), ("C", 8)])
    broadcast_join_df = join_lookup(fact_df, lookup_df, ["code"], spread_by="id")
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        salted_join_df = join_lookup(fact_df, lookup_df, ["code"], spread_by="id")
        assert "_salt" in get_physical_plan(
            salted_join_df
        ) and "Broadcast" not in get_physical_plan(salted_join_df)
        assert_same_rows(salted_join_df, broadcast_join_df)


def test_skew_join_uses_broadcast_for_hot_key(spark):
    fact_df = make_dataframe(
        spark, "id bigint, code bigint", [(i, i if i % 2 else 0) for i in range(200)]
    )
    lookup_df = make_dataframe(
        spark, "code bigint, v bigint", [(i, -i) for i in range(0, 200, 3)]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = skew_join_unique(fact_df, lookup_df, ["code"], min_hot_rows=0)
        assert "BroadcastHashJoin" in get_physical_plan(joined_df)
        assert_same_rows(joined_df, fact_df.join(lookup_df, "code"))


def test_chronological_split_and_series_holdout_differ_by_one_row(spark):
    readings_df = series(spark, range(11))
    splits = collect_column_in_time_order(
        ordering.chronological_split(readings_df), "split"
    )
    assert splits == ["train"] * 8 + ["test"] * 3
    is_train = collect_column_in_time_order(
        ordering.series_holdout(readings_df, KEYS), "is_train"
    )
    assert is_train == [True] * 9 + [False] * 2


def test_row_index_is_contiguous_across_months(spark):
    indexed_df = ordering.add_row_index(
        series(spark, range(60), step=400).repartition(5), first=1
    )
    assert collect_column_in_time_order(indexed_df, "row_no") == list(range(1, 61))


def test_pivot_takes_first_value_and_names_columns_by_template(spark):
    rows = [(1, "SP", None), (2, "SP", 5), (3, "SP", 9), (4, "FR", 1)]
    long_df = make_dataframe(spark, "line bigint, country string, Load double", rows)
    args = long_df, [], "country", ["SP", "NL"], ["Load"]
    wide_df = reshape.pivot_wide(*args, "first", "line", "{label}_{value}")
    assert wide_df.first().asDict() == {"SP_Load": 5, "NL_Load": None}
    for aggregate in ("first", "mode"):
        with pytest.raises(ValueError, match="aggregate"):
            reshape.pivot_wide(*args, aggregate)


def test_explicit_bounds_extend_grid_and_drop_out_of_range_rows(spark):
    readings = [(1, "B01", 1, 5), (2, "B02", 2, 6), (3, "B03", 9, 7)]
    rows = [(0, hour(n), zone, _, _, code, v, hour(9)) for zone, code, n, v in readings]
    hour_range = grid.HourRange(hour(0), hour(3))
    dense_df = masters.dense_generation(
        make_dataframe(spark, SCHEMAS["master_load"], rows), hour_range
    )
    assert dense_df.count() == 2 * 2 * 4
    expected = [(1, "B01", hour(1), 5, 1), (2, "B02", hour(2), 6, 1)]
    assert_same_rows(dense_df.filter("n_rows > 0"), expected)


def test_interpolation_fills_every_hour_of_multi_year_gap(spark):
    endpoints_df = make_dataframe(
        spark, "ts timestamp_ntz, v double", [(hour(0), 0), (hour(20_000), 20_000)]
    )
    filled_df = impute.interpolate_linear(
        endpoints_df.withColumn("meter", F.lit(1)), KEYS, "v"
    )
    assert collect_column_in_time_order(filled_df, "v") == pytest.approx(range(20_001))


def test_explicit_hour_range_excludes_outlier_timestamp(spark):
    readings = [(hour(1), 10), (hour(3), 30), (hour(70_000_000 - 100_000), 99)]
    rows = [(0, ts, 2, None, None, "B16", value, None) for ts, value in readings]
    master_df = make_dataframe(spark, SCHEMAS["master_load"], rows)
    zones_df = national_zones(spark)
    hour_range = grid.HourRange(hour(0), hour(4))
    expected_filled = [10, 10, 20, 30, 30]
    assert collect_column_in_time_order(
        masters.regular_load(master_df, hour_range), "load_mw"
    ) == [_, 10, _, 30, _]
    assert (
        collect_column_in_time_order(
            clean_load(master_df, zones_df, hours=hour_range), "load_mw"
        )
        == expected_filled
    )
    assert (
        collect_column_in_time_order(
            clean_generation(master_df, zones_df, hours=hour_range), "b16"
        )
        == expected_filled
    )
