"""Every state of the zone lookup as dated versions, and the trips that fall under each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.schemas import ZONE_SEED_SCHEMA
from tripmart.sources.zones import read_zone_files

PERIOD = ("LocationID", "valid_from", "valid_to")


def zone_history(files: DataFrame) -> DataFrame:
    """One row per unbroken run of delivered lookups that hold the same zone line, with the time for which it was valid.

    The oldest lookup counts as valid since ever and the newest one as valid until further notice (NULL).  Lines that
    vanish and return have a row for each time.  ``files`` is as in :func:`~tripmart.sources.zones.read_zone_files`.
    """
    # One row per delivery, of which there are a few a year.
    deliveries = files.select("seed_file", "delivered_at").dropDuplicates(["seed_file"])
    deliveries = deliveries.withColumn("place", F.row_number().over(Window.orderBy("delivered_at", "seed_file")))
    values = ZONE_SEED_SCHEMA.names
    held = read_zone_files(files).join(deliveries.select("seed_file", "place"), "seed_file").select(*values, "place").distinct()
    # Places in a row less their rank among the line's places are equal within a run.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*values).orderBy("place"))
    runs = held.withColumn("run", run).groupBy(*values, "run").agg(F.min("place").alias("first"), (F.max("place") + 1).alias("beyond"))
    begins = deliveries.where("place > 1").select(F.col("place").alias("first"), F.col("delivered_at").alias("valid_from"))
    ends = deliveries.select(F.col("place").alias("beyond"), F.col("delivered_at").alias("valid_to"))
    return runs.join(begins, "first", "left").join(ends, "beyond", "left").select(*values, "valid_from", "valid_to")


def with_pickups(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Adds to each version the trips picked up in its zone while it was valid, and their revenue."""
    periods = history.select(*PERIOD).distinct()
    valid = F.coalesce(F.col("valid_from") <= F.col("pickup_at"), F.lit(True)) & F.coalesce(F.col("pickup_at") < F.col("valid_to"), F.lit(True))
    found = trips.select("pickup_location_id", "pickup_at", "total_amount").join(periods, (F.col("pickup_location_id") == F.col("LocationID")) & valid)
    counts = found.groupBy(*[F.col(c).alias(f"_{c}") for c in PERIOD]).agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    return history.join(counts, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PERIOD], "left").select(
        *history.columns,
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("pickup_trips"),
        F.coalesce("revenue", F.lit(0.0)).alias("pickup_revenue"),
    )
