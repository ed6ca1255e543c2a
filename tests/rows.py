"""Small hand-built landed trip rows for tests.

All rows here are made up for the tests: they mimic landed yellow-taxi rows
with lineage, including deliberately invalid and odd ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

LANDED_DDL = (
    "source_file string, source_row_number bigint, loaded_at timestamp_ntz, VendorID int, "
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, "
    "trip_distance double, RatecodeID bigint, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
    "payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double"
)

ZONES_DDL = "LocationID bigint, Borough string, Zone string, service_zone string"

T0 = dt.datetime(2024, 1, 15, 10, 0, 0)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def trip(
    file="yellow/2024-01/yellow_tripdata_2024-01.parquet",
    row=1,
    loaded="2024-02-01 02:15:00",
    pickup="2024-01-15 10:00:00",
    dropoff="2024-01-15 10:20:00",
    distance=2.0,
    total=20.0,
    fare=15.0,
    tip=3.0,
    pu=10,
    do=20,
    payment=1,
    passengers=1,
    vendor=2,
):
    return (
        file, row, ts(loaded) if loaded else None, vendor,
        ts(pickup) if pickup else None, ts(dropoff) if dropoff else None,
        passengers, distance, 1, "N", pu, do, payment, fare, 0.5, 0.5, tip, 0.0, 1.0, total, 2.5, 0.0,
    )


def landed(spark: SparkSession, rows):
    return spark.createDataFrame(rows, LANDED_DDL)


def zones(spark: SparkSession, rows=None):
    rows = rows or [
        (1, "EWR", "Newark Airport", "EWR"),
        (10, "Queens", "JFK Airport", "Airports"),
        (20, "Manhattan", "Midtown", "Yellow Zone"),
        (21, "Manhattan", "Midtown", "Yellow Zone"),
        (30, "Brooklyn", "Park Slope", "Boro Zone"),
    ]
    return spark.createDataFrame(rows, ZONES_DDL)
