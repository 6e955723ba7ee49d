"""Green energy surplus calculations and rankings for observed, modelled and published values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.domain import (
    BROAD_GREEN_TYPES,
    GREEN_MEASURES,
    GREEN_TYPES,
    LOAD,
    MEASURES,
    MODELLED_COUNTRY_IDS,
    TOLERANCE_MW,
)
from gridcast.functions.clock import add_hours
from gridcast.functions.numbers import row_sum
from gridcast.functions.text import format_month
from gridcast.operators.ranking import leader, places
from gridcast.operators.reshape import pivot_cells
from gridcast.operators.runs import consecutive_runs
from gridcast.plans.masters import actuals
from gridcast.plans.zones import modelled_zones, with_country

ALL = "all"


def align_measures(predictions: DataFrame, value_col: str = "prediction") -> DataFrame:
    """Pivot rows keyed by ``zone_id``, ``measure`` and ``ts`` to the wide model input format."""
    return predictions.groupBy("zone_id", "ts").agg(
        *pivot_cells("measure", value_col, MEASURES, "max")
    )


def with_surplus(zone_hours: DataFrame) -> DataFrame:
    """Add ``green_mw`` and the unclipped ``surplus`` to a table in the model input format."""
    with_green_total = zone_hours.withColumn(
        "green_mw", row_sum(GREEN_MEASURES.values())
    )
    return with_green_total.withColumn("surplus", F.col("green_mw") - F.col("load_mw"))


def zone_surplus(zone_hours: DataFrame) -> DataFrame:
    """Return total green generation, load and surplus for zone-hours with non-null load."""
    surplus = with_surplus(zone_hours.filter(F.col("load_mw").isNotNull()))
    return surplus.select("zone_id", "ts", "green_mw", "load_mw", "surplus")


def country_surplus(
    surplus: DataFrame, zones: DataFrame, countries: DataFrame
) -> DataFrame:
    """Sum :func:`zone_surplus` per hour and modelled country, counting zones in ``n_zones``."""
    totals = (
        with_country(surplus, modelled_zones(zones))
        .groupBy("ts", "country")
        .agg(
            F.count("*").alias("n_zones"),
            *(F.sum(name).alias(name) for name in ("green_mw", "load_mw", "surplus")),
        )
    )
    return totals.join(countries, "country").drop("country")


def hourly_leader(
    surplus: DataFrame, zones: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the ``target`` country with the largest surplus per hour, even if all are negative."""
    leaders = leader(
        country_surplus(surplus, zones, countries), ["ts"], "country_id", "surplus"
    )
    return leaders.withColumnsRenamed(
        {"country_id": "target", "n_contenders": "n_countries"}
    )


def leader_with_all_zones(
    surplus: DataFrame, zones: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each hour's ``target`` and its ``surplus``, with ``n_zones`` across all countries."""
    totals = country_surplus(surplus, zones, countries).select(
        "ts",
        "country_id",
        "surplus",
        F.expr("sum(n_zones) OVER (PARTITION BY ts) AS n_zones"),
    )
    leaders = leader(totals, ["ts"], "country_id", "surplus")
    return leaders.select(
        "ts", F.col("country_id").alias("target"), "surplus", "n_zones"
    )


def country_ranking(
    surplus: DataFrame, zones: DataFrame, countries: DataFrame
) -> DataFrame:
    """Rank countries by surplus within each hour, with the rank in ``place``."""
    ranked = places(
        country_surplus(surplus, zones, countries), ["ts"], "country_id", "surplus"
    )
    return ranked.select(
        "country_id", "ts", "n_zones", "green_mw", "load_mw", "surplus", "place"
    )


def top_zones(surplus: DataFrame, zones: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` zones by surplus for each hour."""
    top = places(
        surplus.select("zone_id", "ts", "surplus"), ["ts"], "zone_id", "surplus", limit
    )
    return with_country(top, zones).select(
        "ts", "place", "zone_id", "country", "surplus"
    )


def surplus_matrix(surplus: DataFrame, zones: DataFrame) -> DataFrame:
    """Pivot to one row per hour with a ``surplus_<id>`` column for each modelled country."""
    column_names = {
        code: f"surplus_{country_id}"
        for code, country_id in MODELLED_COUNTRY_IDS.items()
    }
    joined = with_country(surplus, zones.filter(F.col("country").isin(*column_names)))
    return joined.groupBy("ts").agg(
        *pivot_cells("country", "surplus", column_names, "sum")
    )


def leader_streaks(leaders: DataFrame) -> DataFrame:
    """Find runs of consecutive hours with the same leader, and the ``next_target`` after each."""
    streaks = consecutive_runs(
        leaders, ["target"], [F.max("surplus").alias("peak_surplus")]
    )
    # Key each streak by its last hour and the hour before it starts, to pair adjacent streaks.
    is_current = F.col("streak_end") == F.col("run_end")
    streak_fields = F.struct(
        F.col("run_start").alias("streak_start"), "target", "n_hours", "peak_surplus"
    )
    return (
        streaks.withColumn(
            "streak_end", F.explode(F.array("run_end", add_hours("run_start", -1)))
        )
        .groupBy("streak_end")
        .agg(
            F.max(F.when(is_current, streak_fields)).alias("_own"),
            F.max(F.when(~is_current, F.col("target"))).alias("next_target"),
        )
        .filter(F.col("_own").isNotNull())
        .select("_own.*", "streak_end", "next_target")
        .select(
            "streak_start",
            "streak_end",
            "target",
            "n_hours",
            "peak_surplus",
            "next_target",
        )
    )


def surplus_episodes(surplus: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which a zone's green generation exceeds its load."""
    aggregates = [
        F.sum("surplus").alias("surplus_mwh"),
        F.max("surplus").alias("peak_mw"),
    ]
    runs = consecutive_runs(
        surplus.filter(F.col("surplus") > TOLERANCE_MW), ["zone_id"], aggregates
    )
    return runs.withColumnsRenamed(
        {"run_start": "episode_start", "run_end": "episode_end"}
    )


def green_definition_effect(
    master_load: DataFrame, master_generation: DataFrame
) -> DataFrame:
    """Compare reported energy and surplus hours per zone for narrow and broad green definitions."""
    column_names = {measure: measure for measure in (LOAD, *BROAD_GREEN_TYPES)}
    load = F.col(LOAD)
    narrow_total = row_sum(GREEN_TYPES)
    broad_total = row_sum(BROAD_GREEN_TYPES)
    return (
        actuals(master_load, master_generation)
        .filter(F.col("measure").isin(*column_names))
        .groupBy("zone_id", "ts")
        .agg(*pivot_cells("measure", "quantity", column_names))
        .filter(load.isNotNull())
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.sum(load).alias("load_mwh"),
            F.sum(narrow_total).alias("green10_mwh"),
            F.sum(broad_total).alias("green12_mwh"),
            F.count_if(narrow_total - load > TOLERANCE_MW).alias("n_surplus10"),
            F.count_if(broad_total - load > TOLERANCE_MW).alias("n_surplus12"),
        )
    )


def green_share_summary(surplus: DataFrame, zones: DataFrame) -> DataFrame:
    """Return green energy, load and their ratio by country and month, with ``all`` subtotals."""
    energy_sums = [F.sum(name).alias(name) for name in ("green_mwh", "load_mwh")]
    zone_months = (
        surplus.withColumnsRenamed({"green_mw": "green_mwh", "load_mw": "load_mwh"})
        .groupBy("zone_id", F.trunc(F.col("ts").cast("date"), "month").alias("month"))
        .agg(*energy_sums)
    )
    # Roll up months per zone first so that counting zones does not require a distinct count.
    zone_rollup = (
        zone_months.withColumn(
            "year_month", F.explode(F.array(format_month("month"), F.lit(ALL)))
        )
        .groupBy("zone_id", "year_month")
        .agg(*energy_sums)
    )
    return (
        with_country(zone_rollup, zones)
        .withColumn("country", F.explode(F.array("country", F.lit(ALL))))
        .groupBy("country", "year_month")
        .agg(F.count("*").alias("n_zones"), *energy_sums)
        .withColumn("green_share", F.try_divide("green_mwh", "load_mwh"))
    )


def leader_confusion(observed: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return the leader confusion matrix as hour counts and shares per observed leader."""
    pair_counts = _count_leader_pairs(observed, forecast)
    observed_total = F.sum("n_hours").over(Window.partitionBy("observed_target"))
    return pair_counts.withColumn("hour_share", F.col("n_hours") / observed_total)


def leader_scores(
    observed: DataFrame, forecast: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute precision, recall and F1 of the forecast leader for each country."""
    is_observed = F.col("observed_target") == F.col("country_id")
    is_predicted = F.col("forecast_target") == F.col("country_id")
    conditions = {
        "n_observed": is_observed,
        "n_predicted": is_predicted,
        "n_correct": is_observed & is_predicted,
    }
    country_ids = F.explode(
        F.array_distinct(F.array("observed_target", "forecast_target"))
    )
    counts = (
        _count_leader_pairs(observed, forecast)
        .withColumn("country_id", country_ids)
        .groupBy("country_id")
        .agg(
            *(
                F.sum(F.when(cond, F.col("n_hours"))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    f1_denominator = F.col("n_predicted") + F.col("n_observed")
    return (
        countries.select("country_id")
        .join(counts, "country_id", "left")
        .fillna(0, list(conditions))
        .withColumns(
            {
                "precision_score": F.try_divide("n_correct", "n_predicted"),
                "recall_score": F.try_divide("n_correct", "n_observed"),
                "f1_score": F.try_divide(2 * F.col("n_correct"), f1_denominator),
            }
        )
    )


def _count_leader_pairs(observed: DataFrame, forecast: DataFrame) -> DataFrame:
    return (
        observed.select("ts", F.col("target").alias("observed_target"))
        .join(forecast.select("ts", F.col("target").alias("forecast_target")), "ts")
        .groupBy("observed_target", "forecast_target")
        .agg(F.count("*").alias("n_hours"))
    )
