"""Ready-to-run warehouse questions and jobs over a folder of landed tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the landed
trip rows (``trip_records``, ``trip_records_drift``) and the zone lookup
(``taxi_zones``) as Parquet, and returns a DataFrame.  Questions build their
inputs as lazy plans (staged trips, the fact, the marts), so Catalyst prunes
columns and pushes filters down to the Parquet scans; jobs that must publish
tables write them under a fresh folder inside the session's checkpoint folder
and return what they published, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import analytics, changes, quality, reports
from tripmart.operators.dedup import latest_by_file
from tripmart.operators.deliveries import vendor_delivery_gaps as delivery_gaps
from tripmart.operators.enrich import join_zones, with_airport_trip, with_duration, with_ratios, with_time_features
from tripmart.operators.fact import fact_rows, stored_fact_rows
from tripmart.operators.fleet import occupied_taxis_by_hour as occupied_taxis
from tripmart.operators.marts import daily_revenue, hourly_zone_demand
from tripmart.operators.staging import (
    dim_zones,
    stage_landed,
    stage_trips as stage_raw_trips,
    stage_zones,
    type_landed_frames,
    type_trips as type_raw_trips,
    valid_trip,
)
from tripmart.functions.columns import trip_key
from tripmart.operators.zone_history import with_pickups
from tripmart.plans.warehouse import QUARANTINE, Warehouse
from tripmart.schemas import ACCEPTED_PAYMENT_TYPES, LINEAGE
from tripmart.session import fresh_dir
from tripmart.sources.inputs import read_landed, table_path
from tripmart.sources.landing import land_frames, month_selector
from tripmart.sources.zones import read_zone_files


# -- shared lazy inputs ---------------------------------------------------------


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows (``src`` variant plus lineage) of every landed trip row."""
    return land_frames(read_landed(spark, folder).trips)


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return stage_landed(read_landed(spark, folder).trips)


def zone_dim(spark: SparkSession, folder: str) -> DataFrame:
    return dim_zones(stage_zones(read_landed(spark, folder).zones))


def fact(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_landed(spark, folder)
    return fact_rows(stage_landed(inputs.trips), dim_zones(stage_zones(inputs.zones)))


def daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue(fact(spark, folder))


def hourly_mart(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_zone_demand(fact(spark, folder))


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, label), view_prefix=f"{label}_")


# -- landing and staging ----------------------------------------------------------


def land_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Land every trip row into a fresh raw table (full refresh) and read it back."""
    return _warehouse(spark, "land").land_raw(raw_rows(spark, folder))


def scan_trip_months(spark: SparkSession, folder: str, months: Sequence[str] | None = None) -> DataFrame:
    """Raw rows of the files of ``months`` only (all files when None)."""
    frames = [t.where(month_selector(months)) for t in read_landed(spark, folder).trips]
    return land_frames(frames)


def _landed_warehouse(spark: SparkSession, folder: str, label: str) -> tuple[Warehouse, DataFrame]:
    """A fresh warehouse whose raw table holds every landed row, and that raw table."""
    wh = _warehouse(spark, label)
    return wh, wh.land_raw(raw_rows(spark, folder))


def type_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The nineteen typed fields of every raw row, extracted from the raw table's ``src``."""
    _, raw = _landed_warehouse(spark, folder, "typed")
    return type_raw_trips(raw)


def trip_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    frames = [t.select(*LINEAGE) for t in read_landed(spark, folder).trips]
    rows = frames[0].unionByName(frames[1])
    return rows.select(*LINEAGE, trip_key("source_file", "source_row_number").alias("trip_id"))


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips as a view over the raw table: typed from ``src``, keyed and validated."""
    wh, _ = _landed_warehouse(spark, folder, "staged")
    return wh.stage(write_quarantine=False)


def rejected_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the trips as a view and return the quarantine table written beside it."""
    wh = _warehouse(spark, "quarantine")
    wh.stage(type_landed_frames(read_landed(spark, folder).trips))
    return wh.store.read(QUARANTINE)


def load_zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the zone lookup and publish the zone dimension."""
    return _warehouse(spark, "zones").load_zones(read_landed(spark, folder).zones)


def enrich_trip_zones(spark: SparkSession, folder: str) -> DataFrame:
    joined = join_zones(staged(spark, folder), zone_dim(spark, folder))
    return joined.select(
        "trip_id", "loaded_at",
        "pickup_location_id", "pickup_borough", "pickup_zone", "pickup_service_zone",
        "dropoff_location_id", "dropoff_borough", "dropoff_zone", "dropoff_service_zone",
    )


def airport_trip_flags(spark: SparkSession, folder: str) -> DataFrame:
    joined = with_airport_trip(join_zones(staged(spark, folder), zone_dim(spark, folder)))
    return joined.select("trip_id", "loaded_at", "pickup_location_id", "dropoff_location_id", "is_airport_trip")


def latest_trip_versions(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by_file(staged(spark, folder))


def trip_time_features(spark: SparkSession, folder: str) -> DataFrame:
    return with_time_features(staged(spark, folder)).select(
        "trip_id", "loaded_at", "pickup_at", "pickup_hour", "pickup_date", "pickup_hour_of_day", "pickup_day_name"
    )


def trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    return with_duration(staged(spark, folder)).select(
        "trip_id", "loaded_at", "pickup_at", "dropoff_at", "trip_duration_minutes"
    )


def trip_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return with_ratios(staged(spark, folder)).select("trip_id", "loaded_at", "tip_pct_of_fare", "revenue_per_mile")


# -- fact, marts and maintenance ------------------------------------------------------


def build_trip_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the fact rows of all landed trips into a fresh fact table."""
    inputs = read_landed(spark, folder)
    return _warehouse(spark, "fact").build_fact(stage_landed(inputs.trips), dim_zones(stage_zones(inputs.zones)))


def build_daily_revenue_mart(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "daily")
    return wh.store.publish(daily_mart(spark, folder), "mart_daily_revenue")


def build_hourly_demand_mart(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "hourly")
    return wh.store.publish(hourly_mart(spark, folder), "agg_hourly_zone_demand")


def merge_trip_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landings one ``loaded_at`` at a time, in order, into a fresh fact."""
    wh, raw = _landed_warehouse(spark, folder, "loads")
    wh.load_zones(read_landed(spark, folder).zones)
    return wh.merge_loads(raw)


def backfill_trip_months(spark: SparkSession, folder: str, months: Sequence[str] | None = None) -> DataFrame:
    wh, raw = _landed_warehouse(spark, folder, "backfill")
    wh.load_zones(read_landed(spark, folder).zones)
    return wh.backfill(raw, months)


def sync_fact_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a fact result with changed columns (one added, one removed) into a stored fact.

    The stored fact comes from the original trip layout; the new result comes
    from the newer layout, carries its ``cbd_congestion_fee`` and no ``mta_tax``.
    """
    inputs = read_landed(spark, folder)
    wh = _warehouse(spark, "schema")
    dim = wh.load_zones(inputs.zones)
    original, drifted = inputs.trips
    wh.merge_fact(stored_fact_rows(stage_landed([original]), dim))
    extra = [("cbd_congestion_fee", "cbd_congestion_fee", "double")]
    new_rows = stored_fact_rows(stage_landed([drifted], extra), dim, extra_columns=["cbd_congestion_fee"])
    return wh.merge_fact(new_rows.drop("mta_tax"))


def _before(cutoff: str) -> Column:
    return F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")


def refresh_marts_for_dates(spark: SparkSession, folder: str, cutoff: str = "2024-04-15 00:00:00") -> DataFrame:
    """Build everything from loads before ``cutoff``, then merge the later loads, which
    change the daily mart only where their trips were or are."""
    wh, raw = _landed_warehouse(spark, folder, "partial")
    dim = wh.load_zones(read_landed(spark, folder).zones)
    wh.merge_fact(stored_fact_rows(stage_raw_trips(raw.where(_before(cutoff))), dim))
    wh.rebuild_marts()
    wh.merge_loads(raw.where(~_before(cutoff)), dim)
    return wh.daily()


def _merged_warehouse(spark: SparkSession, folder: str, label: str) -> tuple[Warehouse, DataFrame]:
    """A fresh warehouse with all loads merged in order and both marts built, and its raw table."""
    wh, raw = _landed_warehouse(spark, folder, label)
    wh.load_zones(read_landed(spark, folder).zones)
    wh.merge_loads(raw)
    wh.rebuild_marts()
    return wh, raw


def serve_reports_during_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue that two readers see for each later load: an ``old`` one who opened the fact and
    marts before the load was merged and reads them afterwards, and a ``new`` one who opens them then."""
    wh, raw = _landed_warehouse(spark, folder, "served")
    dim = wh.load_zones(read_landed(spark, folder).zones)
    seen = spark.createDataFrame([], "loaded_at timestamp_ntz, reader string, fact_trips bigint, gross_revenue double, daily_trips bigint, hourly_trips bigint")
    for place, loaded_at in enumerate(wh.open_loads(raw)):
        old, new = wh.state(), wh.merge_load(raw, loaded_at, dim)
        if not place:
            wh.rebuild_marts()
            continue
        for reader, state in (("old", old), ("new", new)):
            key = [F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"), F.lit(reader).alias("reader")]
            counts = [
                state.fact().agg(F.count("*").alias("fact_trips"), F.sum("total_amount").alias("gross_revenue")),
                state.daily().agg(F.sum("trip_count").alias("daily_trips")),
                state.hourly().agg(F.sum("trip_count").alias("hourly_trips")),
            ]
            for count in counts:
                seen = seen.unionByName(count.select(*key, "*"), allowMissingColumns=True)
    values = [F.max(c).alias(c) for c in seen.columns[2:]]
    return seen.groupBy("loaded_at", "reader").agg(*values)


def undo_trip_load(spark: SparkSession, folder: str, loaded_at: str = "2024-04-15 02:15:00") -> DataFrame:
    """Take one load out of a warehouse that merged all of them; one row for each trip held in that load's version."""
    wh, raw = _merged_warehouse(spark, folder, "undone")
    return wh.undo_load(raw, loaded_at)


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The trips that each load added or changed, from the stored feed."""
    wh, raw = _landed_warehouse(spark, folder, "feed")
    return wh.append_changes(raw)


def maintain_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the fact and marts after all loads and drop files that no state needs: rows, files and bytes of each table before and after."""
    wh, _ = _merged_warehouse(spark, folder, "maintained")
    before = wh.trips.table_sizes()
    wh.trips.compact(mart_parts=1)
    wh.trips.tables.sweep(keep=1)
    before, after = (x.select("table_name", *[F.col(c).alias(f"{c}_{when}") for c in x.columns[1:]]) for x, when in ((before, "before"), (wh.trips.table_sizes(), "after")))
    return before.join(after, "table_name")


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The whole refresh; the summary rows, or no rows when a quality check fails."""
    inputs = read_landed(spark, folder)
    return _warehouse(spark, "refresh").refresh(inputs.trips, inputs.zones).summary


def gate_trip_load(spark: SparkSession, folder: str, max_share: float = 0.1) -> DataFrame:
    """Judge every delivered file, hold back those with too many invalid rows, and build the fact from the others."""
    wh, raw = _landed_warehouse(spark, folder, "gated")
    wh.load_zones(read_landed(spark, folder).zones)
    return wh.merge_checked(raw, max_share)


def run_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Publish raw, zones, fact and marts, then run the 26 checks over them."""
    inputs = read_landed(spark, folder)
    wh = _warehouse(spark, "quality")
    wh.land_frames(inputs.trips)
    wh.load_zones(inputs.zones)
    wh.stage(write_quarantine=False)
    wh.build_fact()
    wh.rebuild_marts()
    return wh.run_checks()


# -- checks ------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(staged(spark, folder), "pickup_location_id")


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(staged(spark, folder), "trip_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(staged(spark, folder), "payment_type", ACCEPTED_PAYMENT_TYPES)


def check_zone_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.zone_relationship_violations(fact(spark, folder), zone_dim(spark, folder))


# -- reports -------------------------------------------------------------------------------


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_summary(fact(spark, folder))


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue_trend(daily_mart(spark, folder))


def demand_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.demand_heatmap(hourly_mart(spark, folder))


def top_zones_by_trips(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_zones_by_trips(hourly_mart(spark, folder))


def airport_pct_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airport_pct_by_hour(hourly_mart(spark, folder))


def top_zones_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_zones_by_revenue(daily_mart(spark, folder))


def airport_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airport_share_by_hour(hourly_mart(spark, folder))


def late_night_zones(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_night_zones(hourly_mart(spark, folder))


def late_night_hourly_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_late_night(hourly_mart(spark, folder))


def top_pickup_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_boroughs(fact(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    f = fact(spark, folder)
    return reports.table_row_counts(
        {
            "raw_yellow_taxi_trips": raw_rows(spark, folder),
            "fct_taxi_trips": f,
            "mart_daily_revenue": daily_revenue(f),
            "agg_hourly_zone_demand": hourly_zone_demand(f),
        }
    )


def warehouse_summary(spark: SparkSession, folder: str) -> DataFrame:
    f = fact(spark, folder)
    return reports.warehouse_summary(raw_rows(spark, folder), f, daily_revenue(f), hourly_zone_demand(f))


# -- analytics -------------------------------------------------------------------------------


def borough_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.borough_comparison(fact(spark, folder))


def payment_type_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payment_type_comparison(fact(spark, folder))


def zone_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zone_revenue_rank(daily_mart(spark, folder))


def unusual_tip_zones(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unusual_tip_zones(fact(spark, folder))


def long_trip_zones(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.long_trip_zones(fact(spark, folder))


def airport_corridor_flows(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.airport_corridor_flows(fact(spark, folder))


def weekday_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekday_demand_profile(fact(spark, folder))


def zone_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zone_pair_flows(fact(spark, folder))


def zone_pair_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zone_pair_top_routes(fact(spark, folder))


def peak_hour_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_hour_by_zone(hourly_mart(spark, folder))


def monthly_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_revenue_summary(fact(spark, folder))


def trip_range_checks(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trip_range_checks(fact(spark, folder))


def fare_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fare_total_mismatches(fact(spark, folder))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    f = fact(spark, folder)
    return analytics.mart_reconciliation(f, daily_revenue(f), hourly_zone_demand(f))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing: raw, staged and rejected rows, distinct trips and surviving fact rows.

    Raw-side counts come from one aggregation of the typed rows; distinct trips
    are counted from a per-(landing, trip) pre-aggregate.
    """
    typed = type_landed_frames(read_landed(spark, folder).trips)
    keyed = typed.select("loaded_at", trip_key("source_file", "source_row_number").alias("trip_id"), valid_trip().alias("_ok"))
    per_trip = keyed.groupBy("loaded_at", "trip_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.col("_ok"), F.lit(False))).alias("ok")
    )
    per_load = per_trip.groupBy("loaded_at").agg(
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.sum("ok").cast("bigint").alias("staged_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_trips"),
    )
    survived = fact(spark, folder).groupBy("loaded_at").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = per_load.join(survived, "loaded_at", "left")
    return out.select(
        "loaded_at",
        "raw_rows",
        "staged_rows",
        (F.col("raw_rows") - F.col("staged_rows")).alias("rejected_rows"),
        "distinct_trips",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def duplicate_trip_content(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.duplicate_trip_content(fact(spark, folder))


def file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.file_summary(type_landed_frames(read_landed(spark, folder).trips))


def late_arriving_trips(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_arriving_trips(fact(spark, folder))


def zone_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zone_name_collisions(zone_dim(spark, folder))


def unknown_zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unknown_zone_ids(fact(spark, folder), read_landed(spark, folder).zones)


def vendor_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vendor_daily_summary(fact(spark, folder))


def rate_code_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rate_code_mix(fact(spark, folder))


def passenger_count_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.passenger_count_mix(fact(spark, folder))


def daily_revenue_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue_by_borough(daily_mart(spark, folder))


def zone_hourly_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zone_hourly_rank(hourly_mart(spark, folder))


def zone_revenue_7day_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zone_revenue_7day_rolling(daily_mart(spark, folder))


def trip_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trip_duration_quantiles(fact(spark, folder))


def tip_pct_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tip_pct_quantiles(fact(spark, folder))


def approx_distinct_zone_pairs_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_zone_pairs_daily(fact(spark, folder))


def hourly_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_speed_profile(fact(spark, folder))


def cash_card_tip_gap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cash_card_tip_gap(fact(spark, folder))


# -- later deliveries ---------------------------------------------------------------------------

# Loads from this time on are corrections of trips already reported.
FIRST_RELOAD = "2024-04-15 00:00:00"


def zone_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "zone_seed_files"))


def load_zone_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every delivered zone lookup; the newest becomes the stored zone seed."""
    return _warehouse(spark, "zone_seed").store_zone_files(zone_files(spark, folder))


def zone_seed_impact(spark: SparkSession, folder: str) -> DataFrame:
    return changes.zone_seed_impact(read_zone_files(zone_files(spark, folder)), latest_trip_versions(spark, folder))


def build_zone_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dated versions of the zone lookup and count the trips picked up under each."""
    history = _warehouse(spark, "zone_history").store_zone_history(zone_files(spark, folder))
    return with_pickups(history, latest_trip_versions(spark, folder))


def audit_trip_file_fields(spark: SparkSession, folder: str) -> DataFrame:
    return changes.trip_file_fields(read_landed(spark, folder).trips)


def revenue_restatement(spark: SparkSession, folder: str, cutoff: str = FIRST_RELOAD) -> DataFrame:
    return changes.revenue_restatement(staged(spark, folder), zone_dim(spark, folder), cutoff)


def withdrawn_trips(spark: SparkSession, folder: str) -> DataFrame:
    return changes.withdrawn_trips(type_landed_frames(read_landed(spark, folder).trips))


def occupied_taxis_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return occupied_taxis(latest_trip_versions(spark, folder))


def vendor_delivery_gaps(
    spark: SparkSession, folder: str, start: str = "2024-01-01", end: str = "2024-04-01", min_gap: dt.timedelta = dt.timedelta(hours=2)
) -> DataFrame:
    return delivery_gaps(latest_trip_versions(spark, folder), start, end, min_gap)


# -- published tables ---------------------------------------------------------------------------


def publish_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish views, dimension, fact and marts under their names, and describe what the names hold."""
    inputs = read_landed(spark, folder)
    wh = Warehouse(spark, fresh_dir(spark, "named"))
    wh.land_frames(inputs.trips)
    wh.load_zones(inputs.zones)
    wh.stage(write_quarantine=False)
    wh.build_fact()
    wh.rebuild_marts()
    return reports.table_columns(wh.publish_names())


def serve_dashboard(spark: SparkSession, folder: str, cutoff: str = FIRST_RELOAD) -> DataFrame:
    """The dashboard over the fact and marts of the loads before ``cutoff``; later landings don't show until merged."""
    inputs = read_landed(spark, folder)
    wh = _warehouse(spark, "dashboard")
    earlier = stage_landed([t.where(changes.landed_before(cutoff)) for t in inputs.trips])
    wh.merge_fact(stored_fact_rows(earlier, wh.load_zones(inputs.zones)))
    wh.rebuild_marts()
    wh.land_frames(inputs.trips)
    return reports.dashboard(wh.fact(), wh.daily(), wh.hourly())
