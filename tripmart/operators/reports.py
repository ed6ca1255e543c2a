"""Dashboard, demo and summary reports over the fact and the two marts.

Top-k reports break ties on their group keys (ascending, NULL last) so the
result never depends on partitioning; each sorts a handful of aggregated rows
with ``TakeOrderedAndProject`` rather than a full sort.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import round_half_away, safe_ratio
from tripmart.operators.analytics import money_order_key

ZONE_GROUP = ("pickup_borough", "pickup_zone")

# Late-night window of pickup hours, inclusive.
LATE_NIGHT_HOURS = (0, 5)


def _ties(*keys: str):
    return [F.col(k).asc_nulls_last() for k in keys]


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row: trips, gross revenue, mean total, mean distance and airport trip percent."""
    return fact.agg(
        F.count(F.lit(1)).alias("trip_count"),
        round_half_away(F.sum("total_amount")).alias("gross_revenue"),
        round_half_away(F.avg("total_amount")).alias("avg_fare"),
        round_half_away(F.avg("trip_distance")).alias("avg_distance"),
        round_half_away(
            F.avg(F.when(F.col("is_airport_trip"), 100.0).otherwise(0.0))
        ).alias("airport_trip_pct"),
    )


def daily_revenue_trend(daily: DataFrame) -> DataFrame:
    """Per pickup date, ascending: revenue, trips and the plain mean of zone revenue-per-mile means."""
    return (
        daily.groupBy("pickup_date")
        .agg(
            F.sum("gross_revenue").alias("gross_revenue"),
            F.sum("trip_count").cast("bigint").alias("trip_count"),
            F.avg("avg_revenue_per_mile").alias("avg_revenue_per_mile"),
        )
        .orderBy(F.col("pickup_date").asc_nulls_last())
    )


def demand_heatmap(hourly: DataFrame) -> DataFrame:
    """Trips per weekday name and pickup hour of day (at most 168 rows)."""
    return hourly.groupBy("pickup_day_name", "pickup_hour_of_day").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count")
    )


def top_zones_by_trips(hourly: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (borough, zone name) groups with the most trips, revenue rounded to cents."""
    agg = hourly.groupBy(*ZONE_GROUP).agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        round_half_away(F.sum("gross_revenue")).alias("gross_revenue"),
    )
    return agg.orderBy(F.col("trip_count").desc_nulls_last(), *_ties(*ZONE_GROUP)).limit(k)


def _airport_by_hour(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("pickup_hour_of_day").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        F.sum("airport_trip_count").cast("bigint").alias("airport_trip_count"),
    )


def airport_pct_by_hour(hourly: DataFrame) -> DataFrame:
    """Per pickup hour of day: trips, airport trips and their percentage to two places."""
    agg = _airport_by_hour(hourly)
    pct = round_half_away(safe_ratio(F.col("airport_trip_count") * 100.0, "trip_count"))
    return agg.withColumn("airport_trip_pct", pct).orderBy(F.col("pickup_hour_of_day").asc_nulls_last())


def airport_share_by_hour(hourly: DataFrame) -> DataFrame:
    """Per pickup hour of day: trips, airport trips and the unrounded airport share."""
    agg = _airport_by_hour(hourly)
    share = safe_ratio("airport_trip_count", "trip_count")
    return agg.withColumn("airport_trip_share", share).orderBy(F.col("pickup_hour_of_day").asc_nulls_last())


def top_zones_by_revenue(daily: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (borough, zone name) groups with the highest gross revenue, with revenue per trip."""
    agg = daily.groupBy(*ZONE_GROUP).agg(
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("trip_count").cast("bigint").alias("trip_count"),
    )
    agg = agg.withColumn("revenue_per_trip", safe_ratio("gross_revenue", "trip_count"))
    return agg.orderBy(money_order_key("gross_revenue").desc_nulls_last(), *_ties(*ZONE_GROUP)).limit(k)


def filter_late_night(hourly: DataFrame, lo: int = LATE_NIGHT_HOURS[0], hi: int = LATE_NIGHT_HOURS[1]) -> DataFrame:
    """Hourly mart rows with ``lo <= pickup_hour_of_day <= hi``."""
    return hourly.where(F.col("pickup_hour_of_day").between(lo, hi))


def late_night_zones(
    hourly: DataFrame, lo: int = LATE_NIGHT_HOURS[0], hi: int = LATE_NIGHT_HOURS[1], k: int = 20
) -> DataFrame:
    """The ``k`` zone groups with the most late-night trips, with their unrounded revenue."""
    agg = filter_late_night(hourly, lo, hi).groupBy(*ZONE_GROUP).agg(
        F.sum("trip_count").cast("bigint").alias("late_night_trips"),
        F.sum("gross_revenue").alias("gross_revenue"),
    )
    return agg.orderBy(F.col("late_night_trips").desc_nulls_last(), *_ties(*ZONE_GROUP)).limit(k)


def top_boroughs(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup boroughs with the most trips, revenue rounded to cents."""
    agg = fact.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        round_half_away(F.sum("total_amount")).alias("gross_revenue"),
    )
    return agg.orderBy(F.col("trip_count").desc_nulls_last(), *_ties("pickup_borough")).limit(k)


def _count_row(df: DataFrame, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("string").alias("value")).select(
        F.lit(label).alias("metric"), "value"
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(metric, value)`` text rows: one labelled row count per table, in the given order."""
    parts = [_count_row(df, label) for label, df in tables.items()]
    return reduce(DataFrame.unionAll, parts)


def money_text(x) -> "F.Column":
    """A dollar amount as text with exactly two decimals, no exponent or grouping."""
    return round_half_away(x).cast("decimal(38,2)").cast("string")


def warehouse_summary(raw: DataFrame, fact: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Six ``(metric, value)`` rows: four row counts, the fact's pickup date range and revenue.

    The fact is scanned once for its count, date range and revenue.
    """
    fact_stats = fact.agg(
        F.count(F.lit(1)).cast("string").alias("n"),
        F.concat(
            F.date_format(F.min("pickup_date"), "yyyy-MM-dd"),
            F.lit(" to "),
            F.date_format(F.max("pickup_date"), "yyyy-MM-dd"),
        ).alias("date_range"),
        money_text(F.sum("total_amount")).alias("revenue"),
    )
    fact_rows = fact_stats.select(
        F.inline(
            F.array(
                F.struct(F.lit("fct_taxi_trips").alias("metric"), F.col("n").alias("value")),
                F.struct(F.lit("pickup_date_range").alias("metric"), F.col("date_range").alias("value")),
                F.struct(F.lit("gross_revenue").alias("metric"), F.col("revenue").alias("value")),
            )
        )
    )
    with_order = [
        _count_row(raw, "raw_yellow_taxi_trips").withColumn("_o", F.lit(0)),
        fact_rows.withColumn("_o", F.when(F.col("metric") == "fct_taxi_trips", 1).when(F.col("metric") == "pickup_date_range", 4).otherwise(5)),
        _count_row(daily, "mart_daily_revenue").withColumn("_o", F.lit(2)),
        _count_row(hourly, "agg_hourly_zone_demand").withColumn("_o", F.lit(3)),
    ]
    return reduce(DataFrame.unionByName, with_order).orderBy("_o").drop("_o")


def _measures(report: DataFrame, name: str, *keys: str) -> DataFrame:
    """A report's rows as ``report, key_1, key_2, measure, value``, one per column that is no key."""
    texts = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in report.columns if c not in keys]
    return report.select(F.lit(name).alias("report"), texts[0].alias("key_1"), texts[1].alias("key_2"), F.inline(F.array(*values)))


def dashboard(fact: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """The five dashboard reports over stored tables, in one long table of measures."""
    parts = [
        _measures(kpi_summary(fact), "dashboard_kpis"),
        _measures(daily_revenue_trend(daily), "daily_revenue_trend", "pickup_date"),
        _measures(demand_heatmap(hourly), "demand_heatmap", "pickup_day_name", "pickup_hour_of_day"),
        _measures(top_zones_by_trips(hourly), "top_zones_by_trips", *ZONE_GROUP),
        _measures(airport_pct_by_hour(hourly), "airport_pct_by_hour", "pickup_hour_of_day"),
    ]
    return reduce(DataFrame.unionByName, parts)


def table_columns(tables: Mapping[str, tuple[str, DataFrame]]) -> DataFrame:
    """Per column of each named ``(kind, table)``: its place, type, and how many of the rows fill it."""
    parts = []
    for name, (kind, df) in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(f"`{c}`").alias(f"n{i}") for i, c in enumerate(df.columns)])
        rows = [
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"), F.col("row_count"), F.col(f"n{i}").alias("filled_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        parts.append(counts.select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)
