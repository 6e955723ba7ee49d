"""Test that incremental prediction builds only the part of the hourly grid the models need."""

from pyspark.sql import functions as F

from gridcast.functions.clock import instant
from gridcast.plans.model_input import model_input, recent_model_input
from gridcast.sources.tables import national_zones
from tests.support import assert_same_rows, make_dataframe, hour

MASTER_SCHEMA = "zone_id bigint, psr_type string, ts timestamp_ntz, quantity double"


def test_recent_input_uses_span_of_all_zones_and_interpolates_from_earlier_readings(
    spark,
):
    readings = [(2, 0, 0.0), (2, 10, 100.0), (3, 0, 1.0), (3, 12, 1.0)]
    load_df, generation_df = (
        make_dataframe(
            spark,
            MASTER_SCHEMA,
            [(zone, psr_type, hour(n), value) for zone, n, value in readings],
        )
        for psr_type in ("All", "B16")
    )
    zones_df = national_zones(spark)
    start_ts = instant(hour(9))
    requested_zones_df = make_dataframe(spark, "zone_id bigint", [(2,), (2,), (7,)])
    recent_input_df = recent_model_input(
        load_df, generation_df, zones_df, requested_zones_df, start_ts
    )

    expected = [(2, hour(9), 90.0), *((2, hour(n), 100.0) for n in (10, 11, 12))]
    assert_same_rows(recent_input_df.select("zone_id", "ts", "load_mw"), expected)
    full_input_df = model_input(load_df, generation_df, zones_df)
    assert_same_rows(
        recent_input_df,
        full_input_df.filter((F.col("zone_id") == 2) & (F.col("ts") >= start_ts)),
    )
