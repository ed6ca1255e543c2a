"""The landed inputs of a warehouse run, read from one folder of Parquet tables.

``trip_records`` holds landed rows of the original trip layout and
``trip_records_drift`` those of the newer layout; both carry the lineage of the
file each row came from.  ``taxi_zones`` is the zone lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.zones import load_zone_table

TRIP_TABLES = ("trip_records", "trip_records_drift")
ZONE_TABLE = "taxi_zones"


@dataclass
class LandedInputs:
    trips: list[DataFrame]  # one frame per file layout
    zones: DataFrame

    def all_trips(self) -> list[DataFrame]:
        return list(self.trips)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str) -> LandedInputs:
    trips = [spark.read.parquet(table_path(folder, t)) for t in TRIP_TABLES]
    zones = load_zone_table(spark, table_path(folder, ZONE_TABLE))
    return LandedInputs(trips=trips, zones=zones)
