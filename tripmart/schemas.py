"""Column layouts of every layer of the warehouse.

The source field names are those of the landed yellow-taxi trip files and are
case-sensitive.  Staged names are the warehouse's own.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Lineage columns that every landed row carries, in this order.
LINEAGE = ("source_file", "source_row_number", "loaded_at")

# The nineteen trip fields: (source name, staged name, staged type), in staged order.
TRIP_FIELDS = (
    ("VendorID", "vendor_id", "bigint"),
    ("tpep_pickup_datetime", "pickup_at", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "dropoff_at", "timestamp_ntz"),
    ("passenger_count", "passenger_count", "bigint"),
    ("trip_distance", "trip_distance", "double"),
    ("RatecodeID", "rate_code_id", "bigint"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    ("PULocationID", "pickup_location_id", "bigint"),
    ("DOLocationID", "dropoff_location_id", "bigint"),
    ("payment_type", "payment_type", "bigint"),
    ("fare_amount", "fare_amount", "double"),
    ("extra", "extra_amount", "double"),
    ("mta_tax", "mta_tax", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("improvement_surcharge", "improvement_surcharge", "double"),
    ("total_amount", "total_amount", "double"),
    ("congestion_surcharge", "congestion_surcharge", "double"),
    ("Airport_fee", "airport_fee", "double"),
)

TYPED_COLUMNS = tuple(f[1] for f in TRIP_FIELDS) + LINEAGE
STAGED_COLUMNS = ("trip_id",) + TYPED_COLUMNS

RAW_SCHEMA = T.StructType(
    [
        T.StructField("src", T.VariantType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row_number", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The zone lookup as landed: one row per zone.
ZONE_SEED_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

STAGED_ZONE_COLUMNS = ("location_id", "borough", "zone", "service_zone")
DIM_ZONE_COLUMNS = STAGED_ZONE_COLUMNS + ("is_airport",)

# Zone names that mark an airport; matched exactly, case- and space-sensitive.
DEFAULT_AIRPORT_ZONES = ("JFK Airport", "LaGuardia Airport", "Newark Airport")

FACT_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "pickup_hour",
    "pickup_date",
    "pickup_hour_of_day",
    "pickup_day_name",
    "trip_duration_minutes",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "payment_type",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "dropoff_location_id",
    "dropoff_borough",
    "dropoff_zone",
    "dropoff_service_zone",
    "fare_amount",
    "extra_amount",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
    "tip_pct_of_fare",
    "revenue_per_mile",
    "is_airport_trip",
    "source_file",
    "source_row_number",
    "loaded_at",
)

DAILY_KEYS = ("pickup_date", "pickup_borough", "pickup_zone")
DAILY_COLUMNS = DAILY_KEYS + (
    "trip_count",
    "airport_trip_count",
    "gross_revenue",
    "fare_revenue",
    "tip_revenue",
    "avg_tip_pct_of_fare",
    "avg_trip_distance",
    "avg_trip_duration_minutes",
    "avg_revenue_per_mile",
)

HOURLY_KEYS = (
    "pickup_hour",
    "pickup_date",
    "pickup_hour_of_day",
    "pickup_day_name",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
)
HOURLY_COLUMNS = HOURLY_KEYS + (
    "trip_count",
    "gross_revenue",
    "avg_total_amount",
    "avg_trip_distance",
    "avg_trip_duration_minutes",
    "airport_trip_count",
)

# Accepted codes of the quality suite.
ACCEPTED_PAYMENT_TYPES = (0, 1, 2, 3, 4, 5, 6)
ACCEPTED_BOROUGHS = (
    "Bronx",
    "Brooklyn",
    "EWR",
    "Manhattan",
    "Queens",
    "Staten Island",
    "Unknown",
    "N/A",
)
