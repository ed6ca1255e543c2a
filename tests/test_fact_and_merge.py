import os

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.rows import landed, trip, zones
from tripmart.operators.dedup import dedup_latest
from tripmart.operators.fact import fact_rows
from tripmart.operators.marts import daily_revenue, hourly_zone_demand
from tripmart.operators.merge import merge_newest, merge_upsert, sync_schema
from tripmart.operators.staging import dim_zones, stage_landed, stage_zones
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import FACT_COLUMNS
from tripmart.sources.inputs import read_landed
from tripmart.sources.landing import land_frames


def _rows(df, *cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def test_newest_valid_version_wins(spark):
    f = "yellow/2024-01/yellow_tripdata_2024-01.parquet"
    rows = [
        trip(file=f, row=1, loaded="2024-02-01 02:15:00", tip=1.0),
        trip(file=f, row=1, loaded="2024-04-15 02:15:00", tip=2.0),
        trip(file=f, row=2, loaded="2024-02-01 02:15:00", tip=1.0),
        trip(file=f, row=2, loaded="2024-04-15 02:15:00", tip=2.0, total=None),
    ]
    latest = dedup_latest(stage_landed([landed(spark, rows)]))
    assert _rows(latest, "source_row_number", "tip_amount") == [(1, 2.0), (2, 1.0)]


def test_identical_trips_at_two_positions_stay_apart(spark):
    rows = [trip(row=1), trip(row=2)]
    fact = fact_rows(stage_landed([landed(spark, rows)]), dim_zones(stage_zones(zones(spark))))
    assert fact.count() == 2
    assert fact.columns == list(FACT_COLUMNS)


def test_merge_upsert_keeps_target_only_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1)], "trip_id string, v int")
    source = spark.createDataFrame([("b", 2), ("c", 2)], "trip_id string, v int")
    once = merge_upsert(target, source)
    assert _rows(once, "trip_id", "v") == [("a", 1), ("b", 2), ("c", 2)]
    assert _rows(merge_upsert(once, source), "trip_id", "v") == _rows(once, "trip_id", "v")


def test_merge_newest_is_order_insensitive(spark):
    ddl = "trip_id string, loaded_at timestamp_ntz, source_file string, v int"
    old = spark.createDataFrame([("a", None, "f", 1)], ddl).withColumn("loaded_at", F.lit("2024-02-01").cast("timestamp_ntz"))
    new = spark.createDataFrame([("a", None, "f", 2)], ddl).withColumn("loaded_at", F.lit("2024-04-15").cast("timestamp_ntz"))
    assert _rows(merge_newest(old, new), "v") == [(2,)]
    assert _rows(merge_newest(new, old), "v") == [(2,)]


def test_sync_schema_adds_drops_and_widens(spark):
    target = spark.createDataFrame([("a", 1, 0.5)], "trip_id string, n int, mta_tax double")
    source = spark.createDataFrame([("b", 2, 1.0)], "trip_id string, n bigint, cbd_congestion_fee double")
    merged = merge_upsert(sync_schema(target, source.schema), source)
    assert merged.dtypes == [("trip_id", "string"), ("n", "bigint"), ("cbd_congestion_fee", "double")]
    assert _rows(merged, "trip_id", "n", "cbd_congestion_fee") == [("a", 1, None), ("b", 2, 1.0)]


def test_warehouse_merge_paths_agree(spark, scratch_dir):
    inputs = read_landed(spark, sf_dir("sf0.001"))
    raw = land_frames(inputs.trips)
    full = fact_rows(stage_landed(inputs.trips), dim_zones(stage_zones(inputs.zones)))

    by_load = Warehouse(spark, f"{scratch_dir}/loads")
    by_load.load_zones(inputs.zones)
    loads = by_load.merge_loads(raw)
    assert loads.exceptAll(full).count() == 0 and full.exceptAll(loads).count() == 0
    assert by_load.merge_loads(raw).count() == full.count()  # a rerun resumes and changes nothing

    monthly = Warehouse(spark, f"{scratch_dir}/months")
    monthly.load_zones(inputs.zones)
    for month in ["2024-03", "2024-01", "2024-02"]:
        monthly.backfill(raw, [month])
    once = monthly.backfill(raw, ["2024-01"])
    assert once.exceptAll(full).count() == 0 and full.exceptAll(once).count() == 0


def test_partial_mart_refresh_equals_full_rebuild(spark, scratch_dir):
    inputs = read_landed(spark, sf_dir("sf0.001"))
    from tripmart.plans import queries

    daily = queries.refresh_marts_for_dates(spark, sf_dir("sf0.001"))
    full = daily_revenue(fact_rows(stage_landed(inputs.trips), dim_zones(stage_zones(inputs.zones))))
    key = ["pickup_date", "pickup_borough", "pickup_zone", "trip_count", "airport_trip_count"]
    assert _rows(daily, *key) == _rows(full, *key)


def test_marts_sum_to_fact_and_ignore_partitioning(spark):
    inputs = read_landed(spark, sf_dir("sf0.001"))
    fact = fact_rows(stage_landed(inputs.trips), dim_zones(stage_zones(inputs.zones)))
    n = fact.count()
    assert daily_revenue(fact).agg(F.sum("trip_count")).first()[0] == n
    assert hourly_zone_demand(fact).agg(F.sum("trip_count")).first()[0] == n
    before = _rows(daily_revenue(fact), "pickup_date", "pickup_borough", "pickup_zone", "trip_count")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _rows(daily_revenue(fact), "pickup_date", "pickup_borough", "pickup_zone", "trip_count")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_store_retires_only_its_own_old_versions(spark, scratch_dir):
    from tripmart.sources.store import TableStore

    first = TableStore(spark, scratch_dir)
    first.publish(spark.range(1), "t")
    kept_from_earlier_run = first.current_path("t")
    store = TableStore(spark, scratch_dir)
    for n in range(2, 6):
        assert store.publish(spark.range(n), "t").count() == n
    versions = sorted(p for p in os.listdir(f"{scratch_dir}/t") if p.startswith("v-"))
    assert len(versions) == 3  # the earlier run's version and this run's last two
    assert os.path.basename(kept_from_earlier_run) in versions


def test_a_version_with_several_rows_keeps_them_all(spark):
    schema = "trip_id string, loaded_at string, source_file string, zone string"
    old = spark.createDataFrame([("a", "1", "f", "x"), ("a", "1", "f", "y"), ("b", "1", "f", "x")], schema)
    new = spark.createDataFrame([("a", "2", "f", "x"), ("a", "2", "f", "z")], schema)
    for merged in (merge_newest(old, new), merge_newest(new, old)):
        assert sorted((r.trip_id, r.loaded_at, r.zone) for r in merged.collect()) == [("a", "2", "x"), ("a", "2", "z"), ("b", "1", "x")]
