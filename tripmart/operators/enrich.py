"""Zone lookups and derived trip measures.

The zone dimension is small (one row per taxi zone), so Spark's own size threshold
broadcasts it to both lookups instead of shuffling the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import day_name, hour_floor, minute_boundaries, safe_ratio

ZONE_SIDES = ("pickup", "dropoff")


def zone_attributes(dim: DataFrame, side: str) -> DataFrame:
    """The dimension's attributes renamed for one role (``pickup`` or ``dropoff``)."""
    return dim.select(
        F.col("location_id").alias(f"_{side}_zone_key"),
        F.col("borough").alias(f"{side}_borough"),
        F.col("zone").alias(f"{side}_zone"),
        F.col("service_zone").alias(f"{side}_service_zone"),
        F.col("is_airport").alias(f"{side}_is_airport"),
    )


def join_zone(trips: DataFrame, dim: DataFrame, side: str) -> DataFrame:
    """Left-join one role of the zone dimension on ``<side>_location_id``.

    Unmatched trips keep one row with NULL attributes; a NULL id never matches;
    an id listed twice in the dimension gives one row per match.
    """
    z = zone_attributes(dim, side)
    joined = trips.join(z, F.col(f"{side}_location_id") == F.col(f"_{side}_zone_key"), "left")
    return joined.drop(f"_{side}_zone_key")


def join_pickup_zone(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Pickup borough, zone, service zone and airport flag of each trip."""
    return join_zone(trips, dim, "pickup")


def join_dropoff_zone(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """The same dimension in its second role: dropoff attributes of each trip."""
    return join_zone(trips, dim, "dropoff")


def join_zones(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Both roles: pickup then dropoff attributes and airport flags."""
    for side in ZONE_SIDES:
        trips = join_zone(trips, dim, side)
    return trips


def airport_trip() -> "F.Column":
    """True when either end's zone is an airport; an unmatched end counts as false."""
    return F.coalesce(F.col("pickup_is_airport"), F.lit(False)) | F.coalesce(
        F.col("dropoff_is_airport"), F.lit(False)
    )


def time_features() -> dict:
    ts = F.col("pickup_at")
    return {
        "pickup_hour": hour_floor(ts),
        "pickup_date": F.to_date(ts),
        "pickup_hour_of_day": F.hour(ts).cast("int"),
        "pickup_day_name": day_name(ts),
    }


def with_time_features(df: DataFrame) -> DataFrame:
    """Wall-clock pickup hour, date, hour of day and weekday name."""
    return df.withColumns(time_features())


def with_duration(df: DataFrame) -> DataFrame:
    """``trip_duration_minutes``: minute boundaries crossed from pickup to dropoff."""
    return df.withColumn("trip_duration_minutes", minute_boundaries("pickup_at", "dropoff_at"))


def ratio_features() -> dict:
    return {
        "tip_pct_of_fare": safe_ratio("tip_amount", "fare_amount"),
        "revenue_per_mile": safe_ratio("total_amount", "trip_distance"),
    }


def with_ratios(df: DataFrame) -> DataFrame:
    """Tip as a fraction of fare and revenue per mile, NULL on a zero divisor."""
    return df.withColumns(ratio_features())


def with_airport_trip(df: DataFrame) -> DataFrame:
    return df.withColumn("is_airport_trip", airport_trip())
