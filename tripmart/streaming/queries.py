"""The streaming jobs run to completion over a folder of landed tables.

Each landed trip table is read as a file stream, in micro-batches of bounded size, and
the job runs with an ``availableNow`` trigger: it processes everything present
and stops, exactly as a scheduled incremental run would.  Outputs and
checkpoints go to a fresh folder inside the session's checkpoint folder; the
function returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.staging import dim_zones, stage_zones
from tripmart.session import fresh_dir
from tripmart.sources.inputs import TRIP_TABLES, read_landed, table_path
from tripmart.sources.store import TableStore
from tripmart.sources.trip_tables import TripState, TripTables
from tripmart.streaming import jobs
from tripmart.streaming.landing import FileLanding


def landed_streams(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> list[DataFrame]:
    """One file stream per landed trip table, with the table's own schema."""
    inputs = read_landed(spark, folder)
    return [
        jobs.landed_stream(spark, table_path(folder, name), frame.schema, files_per_batch)
        for name, frame in zip(TRIP_TABLES, inputs.trips)
    ]


def _dim(spark: SparkSession, folder: str) -> DataFrame:
    return dim_zones(stage_zones(read_landed(spark, folder).zones))


def stream_ingest_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after all files of the landed tables have streamed in; each file lands whole or is logged as failed."""
    run = fresh_dir(spark, "stream-ingest")
    landing = FileLanding(spark, folder, f"{run}/tables")
    landing.start(f"{run}/checkpoint", pattern=f"{{{','.join(TRIP_TABLES)}}}.parquet").awaitTermination()
    return landing.raw()


def stream_trip_validation(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_dir(spark, "stream-validate")
    q = jobs.validate_stream(landed_streams(spark, folder), f"{run}/staged", f"{run}/quarantine", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/staged").drop("batch")


def stream_merge_trip_fact(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_dir(spark, "stream-fact")
    trips = TripTables(spark, f"{run}/tables")
    jobs.merge_fact_stream(landed_streams(spark, folder), _dim(spark, folder), trips, f"{run}/checkpoint").awaitTermination()
    return trips.state().fact()


def _streamed_marts(spark: SparkSession, folder: str) -> TripState:
    run = fresh_dir(spark, "stream-marts")
    trips = TripTables(spark, f"{run}/tables")
    jobs.mart_stream(landed_streams(spark, folder), _dim(spark, folder), trips, f"{run}/checkpoint").awaitTermination()
    return trips.state()


def stream_hourly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _streamed_marts(spark, folder).hourly()


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _streamed_marts(spark, folder).daily()


def stream_file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_dir(spark, "stream-files")
    store = TableStore(spark, f"{run}/tables")
    jobs.file_stats_stream(landed_streams(spark, folder), store, f"{run}/checkpoint").awaitTermination()
    return store.read(jobs.FILE_STATS)


def stream_hourly_demand_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_dir(spark, "stream-watermark")
    q = jobs.watermarked_hourly_demand(landed_streams(spark, folder), _dim(spark, folder), f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/out")
