"""The two aggregate marts built from the trip fact.

Both are plain group-bys: Spark aggregates partially in each map task and
shuffles only one row per group and task, so a busy zone costs no more network
than a quiet one.

A mart can also be kept as sums and counts, to which the trips of a load are
added and from which the versions they replace are taken (``partial_sums``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import DAILY_COLUMNS, DAILY_KEYS, HOURLY_COLUMNS, HOURLY_KEYS


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup date, borough and zone **name**: counts, revenue sums and means of ratios.

    Zone ids that share a borough and zone name share a row.
    """
    return fact.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("is_airport_trip")).alias("airport_trip_count"),
        F.sum("total_amount").alias("gross_revenue"),
        F.sum("fare_amount").alias("fare_revenue"),
        F.sum("tip_amount").alias("tip_revenue"),
        F.avg("tip_pct_of_fare").alias("avg_tip_pct_of_fare"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        F.avg("revenue_per_mile").alias("avg_revenue_per_mile"),
    ).select(*DAILY_COLUMNS)


def hourly_zone_demand(fact: DataFrame) -> DataFrame:
    """Per pickup hour and pickup zone id: trips, revenue, means and airport trips.

    Hours without trips get no row; ids sharing a zone name stay apart.
    """
    return fact.groupBy(*HOURLY_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("gross_revenue"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        F.count_if(F.col("is_airport_trip")).alias("airport_trip_count"),
    ).select(*HOURLY_COLUMNS)


@dataclass(frozen=True)
class Mart:
    """A mart's keys and columns, and the fact column behind each sum and each mean."""

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    sums: dict[str, str]
    means: dict[str, str]

    @property
    def measures(self) -> list[str]:
        return sorted({*self.sums.values(), *self.means.values()})


DAILY_MART = Mart(
    DAILY_KEYS,
    DAILY_COLUMNS,
    {"gross_revenue": "total_amount", "fare_revenue": "fare_amount", "tip_revenue": "tip_amount"},
    {
        "avg_tip_pct_of_fare": "tip_pct_of_fare",
        "avg_trip_distance": "trip_distance",
        "avg_trip_duration_minutes": "trip_duration_minutes",
        "avg_revenue_per_mile": "revenue_per_mile",
    },
)
HOURLY_MART = Mart(
    HOURLY_KEYS,
    HOURLY_COLUMNS,
    {"gross_revenue": "total_amount"},
    {"avg_total_amount": "total_amount", "avg_trip_distance": "trip_distance", "avg_trip_duration_minutes": "trip_duration_minutes"},
)


def partial_sums(mart: Mart, added: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Per key the trips, airport trips, and each measure's sum and number of values: of ``added`` less those of ``taken``."""
    trips = added.withColumn("_sign", F.lit(1))
    if taken is not None:
        trips = trips.unionByName(taken.withColumn("_sign", F.lit(-1)))
    sign = F.col("_sign")
    values = [F.sum(sign).alias("trip_count"), F.sum(F.when(F.col("is_airport_trip"), sign).otherwise(0)).alias("airport_trip_count")]
    for name in mart.measures:
        value = F.col(name).cast("double")
        values += [F.sum(value * sign).alias(f"sum_{name}"), F.sum(F.when(value.isNotNull(), sign).otherwise(0)).alias(f"n_{name}")]
    return trips.groupBy(*mart.keys).agg(*values)


def merged_sums(mart: Mart, partials: DataFrame) -> DataFrame:
    """One row for each key that still has trips."""
    values = [c for c in partials.columns if c not in mart.keys]
    return partials.groupBy(*mart.keys).agg(*[F.sum(c).alias(c) for c in values]).where("trip_count > 0").select(*partials.columns)


def mart_rows(mart: Mart, sums: DataFrame) -> DataFrame:
    """The mart's own columns from sums with one row for each key."""
    found = {new: F.when(F.col(f"n_{old}") > 0, F.col(f"sum_{old}")) for new, old in mart.sums.items()}
    found |= {new: F.when(F.col(f"n_{old}") > 0, F.col(f"sum_{old}") / F.col(f"n_{old}")) for new, old in mart.means.items()}
    return sums.select(*[found[c].alias(c) if c in found else F.col(c) for c in mart.columns])
