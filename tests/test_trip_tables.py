import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_match
from tests.rows import landed, trip, zones
from tripmart.operators.fact import fact_rows
from tripmart.operators.marts import daily_revenue, hourly_zone_demand
from tripmart.operators.staging import dim_zones, stage_landed, stage_zones
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.landing import land_frames
from tripmart.sources.trip_tables import TripTables

FIRST, SECOND, THIRD = "2024-02-01 02:15:00", "2024-03-01 02:15:00", "2024-04-15 02:15:00"
JAN, FEB = ("yellow/yellow_tripdata_2024-01.parquet", "yellow/yellow_tripdata_2024-02.parquet")


def fact(spark, rows):
    return fact_rows(stage_landed([landed(spark, rows)]), dim_zones(stage_zones(zones(spark))))


def loads():
    """Three loads: January, February, and January rows again with other tips, zones and dates, one invalid, one late."""
    first = [trip(JAN, i, FIRST, pickup=f"2024-01-{1 + i % 9:02} 10:00:00", dropoff=f"2024-01-{1 + i % 9:02} 10:20:00", pu=(10, 20, 30)[i % 3]) for i in range(60)]
    second = [trip(FEB, i, SECOND, pickup="2024-02-03 09:00:00", dropoff="2024-02-03 09:30:00", tip=None) for i in range(20)]
    third = [trip(JAN, i, THIRD, pickup="2024-01-20 10:00:00", dropoff="2024-01-20 10:05:00", tip=9.0, pu=30) for i in range(3)]
    third += [trip(JAN, 5, THIRD, total=None), trip(JAN, 99, THIRD)]
    return first, second, third


def check(spark, state, rows):
    """The state's tables equal those built from raw rows in one go."""
    whole = fact(spark, rows)
    assert sorted(map(str, state.fact().collect())) == sorted(map(str, whole.collect()))
    for mart, built in ((state.daily(), daily_revenue(whole)), (state.hourly(), hourly_zone_demand(whole))):
        assert mart.columns == built.columns
        assert rows_match([tuple(r) for r in mart.collect()], [tuple(r) for r in built.collect()]) == (True, "")


def files(folder):
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_readers_see_whole_states_and_merges_append(spark, scratch_dir):
    first, second, third = loads()
    trips = TripTables(spark, scratch_dir)
    trips.merge(fact(spark, first + second))
    old = trips.rebuild_marts()
    fact_before, before = old.fact(), files(scratch_dir)
    new = trips.merge(fact(spark, third))
    after = files(scratch_dir)
    assert after.items() >= before.items() and len(after) > len(before)  # nothing is rewritten
    check(spark, old, first + second)
    assert fact_before.count() == 80
    check(spark, new, first + second + third)
    read = files(scratch_dir)
    check(spark, trips.state(), first + second + third)
    assert files(scratch_dir) == read  # readers don't write
    check(spark, trips.merge(fact(spark, third)), first + second + third)  # once more changes nothing
    compacted = trips.compact(mart_parts=1)
    assert not any(p.changes for p in compacted.snapshot.tables["fct_taxi_trips"].parts)
    assert all(len(compacted.snapshot.tables[name].parts) == 1 for name in ("mart_daily_revenue", "agg_hourly_zone_demand"))
    check(spark, compacted, first + second + third)
    assert trips.tables.sweep(keep=1) and not trips.tables.sweep(keep=1)
    check(spark, trips.state(), first + second + third)


def test_trips_loaded_again_are_written_once(spark, scratch_dir):
    first, second, third = loads()
    trips = TripTables(spark, scratch_dir)
    trips.merge(fact(spark, first + second))
    trips.rebuild_marts()
    again = trips.merge(fact(spark, first + second))
    assert len(os.listdir(f"{scratch_dir}/fct_taxi_trips")) == 2  # one folder for each merge, none for compacted rows
    assert not any(p.changes for p in again.snapshot.tables["fct_taxi_trips"].parts)
    check(spark, again, first + second)
    check(spark, trips.merge(fact(spark, second + third)), first + second + third)  # January keeps trips that this load leaves alone


def test_loads_in_any_order_give_the_newest_versions(spark, scratch_dir):
    first, second, third = loads()
    for name, order in (("a", (third, first, second)), ("b", (second, third, first))):
        trips = TripTables(spark, f"{scratch_dir}/{name}", compact_share=100.0)
        for rows in order:
            state = trips.merge(fact(spark, rows), newest=True)
            state = state if state.has("mart_daily_revenue") else trips.rebuild_marts()
        check(spark, state, first + second + third)


def test_columns_come_and_go_without_rewriting_files(spark, scratch_dir):
    first, second, third = loads()
    trips = TripTables(spark, scratch_dir, compact_share=100.0)
    trips.merge(fact(spark, first))
    before = files(scratch_dir)
    state = trips.merge(fact(spark, second).drop("mta_tax").withColumn("fee", F.lit(1.5)))
    assert files(scratch_dir).items() >= before.items()
    assert state.fact().columns == [c for c in fact(spark, first).columns if c != "mta_tax"] + ["fee"]
    assert {(r.month, r.fee) for r in state.fact().select(F.month("pickup_date").alias("month"), "fee").collect()} == {(1, None), (2, 1.5)}
    again = trips.merge(fact(spark, third)).fact()  # the dropped column is back, without its old values
    assert {(r.loaded_at.month, r.mta_tax) for r in again.collect()} == {(2, None), (3, None), (4, 0.5)}
    wider = trips.merge(fact(spark, third).withColumn("vendor_id", F.col("vendor_id").cast("double"))).fact()
    assert dict(wider.dtypes)["vendor_id"] == "double" and wider.count() == again.count()


def test_no_rows(spark, scratch_dir):
    none, some = fact(spark, loads()[0]).limit(0), fact(spark, loads()[0])
    trips = TripTables(spark, scratch_dir)
    assert trips.merge(none).fact().schema == none.schema and trips.rebuild_marts().daily().count() == 0
    assert trips.merge(some).fact().count() == 60 == trips.state().daily().agg(F.sum("trip_count")).first()[0]


def test_an_undone_load_stays_out(spark, scratch_dir):
    first, second, third = loads()
    raw = land_frames([landed(spark, first + second + third)])
    wh = Warehouse(spark, scratch_dir)
    wh.load_zones(zones(spark))
    wh.merge_loads(raw)
    wh.rebuild_marts()
    found = {(r.action, r.undone_total_amount, str(r.restored_loaded_at), r.restored_total_amount) for r in wh.undo_load(raw, THIRD).collect()}
    assert found == {("restored", 20.0, FIRST, 20.0), ("removed", 20.0, "None", None)}
    check(spark, wh.state(), first + second)
    wh.merge_loads(raw)
    check(spark, wh.state(), first + second)
    assert wh.undo_load(raw, "2030-01-01 00:00:00").count() == 0
    check(spark, wh.state(), first + second)


def test_the_feed_follows_every_change_once(spark, scratch_dir):
    first, second, third = loads()
    third += [trip(JAN, 40, THIRD, pickup="2024-01-05 10:00:00", dropoff="2024-01-05 10:20:00", pu=20, tip=None)]
    raw = land_frames([landed(spark, first + first[:3] + second + third)])
    wh = Warehouse(spark, scratch_dir)
    early = wh.append_changes(raw.where(F.col("loaded_at") < F.lit(THIRD).cast("timestamp_ntz")))
    assert [(r.change, r["count"]) for r in early.groupBy("change").count().collect()] == [("insert", 80)]
    feed = wh.append_changes(raw)
    late = {(r.source_row_number, r.change, *r.changed_fields) for r in feed.where(F.col("loaded_at") == F.lit(THIRD).cast("timestamp_ntz")).collect()}
    moved = ("dropoff_at", "pickup_at", "pickup_location_id", "tip_amount")
    assert late == {(0, "update", *moved), (1, "update", *moved), (2, "update", "dropoff_at", "pickup_at", "tip_amount"), (99, "insert"), (40, "update", "tip_amount")}
    assert sorted(map(str, feed.collect())) == sorted(map(str, Warehouse(spark, f"{scratch_dir}/once").append_changes(raw).collect()))
    assert wh.append_changes(raw).count() == feed.count() == 85
