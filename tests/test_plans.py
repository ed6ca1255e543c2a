"""Physical plan shape: zone lookups broadcast, no Python in the plan, filters and columns pushed to the scan."""

import re

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tripmart.operators.fact import stored_fact_rows
from tripmart.operators.feed import load_changes
from tripmart.plans import queries
from tripmart.plans.warehouse import rows_of_load
from tripmart.sources.trip_tables import TripTables, newest_by_file, split_by_file


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan(spark):
    plan = _plan(queries.dashboard_kpis(spark, sf_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(trip_distance)" in plan
    assert "WindowGroupLimit" in plan


def test_a_stored_fact_is_shuffled_once(spark):
    dim = queries.zone_dim(spark, sf_dir("sf0.001"))
    staged = queries.staged(spark, sf_dir("sf0.001")).unionByName(queries.staged(spark, sf_dir("sf0.001")))
    stored = stored_fact_rows(staged, dim)
    assert re.findall(r"(?<!Broadcast)Exchange (\w+)", _plan(stored)) == ["rangepartitioning"]
    assert sorted(map(str, stored.collect())) == sorted(map(str, queries.fact(spark, sf_dir("sf0.001")).collect()))


def test_rejected_rows_are_found_without_packing_fields(spark):
    rejected = queries.rejected_trip_rows(spark, sf_dir("sf0.001"))
    staged = spark.table("quarantine_stg_yellow_taxi_trips")
    assert "variant" not in _plan(staged)
    assert rejected.count() + staged.count() == queries.raw_rows(spark, sf_dir("sf0.001")).count()


def test_a_load_skips_the_files_of_others(spark):
    raw, second = queries.raw_rows(spark, sf_dir("sf0.001")), "2024-03-01 02:15:00"
    found = rows_of_load(raw, second)
    assert "GreaterThanOrEqual(source_file" in _plan(found)
    assert found.count() == raw.where(F.col("loaded_at") == F.lit(second).cast("timestamp_ntz")).count() > 0
    assert rows_of_load(raw, "2030-01-01 00:00:00").count() == 0


def test_only_trip_files_with_changes_are_shuffled(spark):
    fact = queries.fact(spark, sf_dir("sf0.001"))
    january = fact.where(F.col("source_file").contains("yellow_tripdata_2024-01")).withColumn("fare_amount", F.lit(1.0))
    old, new = (x.withColumns({"_order": F.lit(n), "_removed": F.lit(False)}) for n, x in enumerate((fact, january)))
    found = newest_by_file(old.unionByName(new), new).localCheckpoint()
    moved = newest_by_file(old, new)
    assert re.findall(r"Exchange (rangepartitioning|hashpartitioning\(trip_id)", _plan(moved)).count("rangepartitioning") == 1
    assert found.count() == fact.count() and found.where("fare_amount = 1.0 and _order = 1").count() == january.count()


def test_a_load_of_new_files_leaves_stored_trips_where_they_are(spark, scratch_dir):
    fact, trips = queries.fact(spark, sf_dir("sf0.001")), TripTables(spark, scratch_dir, compact_share=10)
    newer = F.col("source_file").contains("/v2/")
    trips.merge(fact.where(~newer))
    found = trips.merge(fact.where(newer)).fact()
    assert "BroadcastExchange HashedRelationBroadcastMode(List(input[0, string, true])" not in _plan(found)  # no keys of trips
    touched, others = split_by_file(fact.where(~newer), fact.where(newer))
    assert touched.isEmpty() and others.count() == fact.where(~newer).count()
    assert found.exceptAll(fact).isEmpty() and found.count() == fact.count()


def test_changes_are_found_with_one_shuffle(spark):
    staged = queries.staged(spark, sf_dir("sf0.001"))
    changes = load_changes(staged.unionByName(staged))
    assert re.findall(r"Exchange (\w+\(\w+)", _plan(changes)) == ["hashpartitioning(trip_id"]
    assert changes.where("change = 'insert'").count() == staged.select("trip_id").distinct().count()


def test_marts_aggregate_partially(spark):
    plan = _plan(queries.hourly_mart(spark, sf_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 2


def test_a_month_reads_only_its_files(spark, scratch_dir):
    fact = queries.fact(spark, sf_dir("sf0.001"))
    state = TripTables(spark, scratch_dir).merge(fact)
    february = state.fact(["2024-02"])
    assert february.inputFiles() and all("=2024-02/" in f for f in february.inputFiles())
    assert february.count() == fact.where(F.col("source_file").contains("yellow_tripdata_2024-02")).count()


def test_chosen_months_are_filtered_in_the_scan(spark):
    months = ["2024-01", "2024-03"]
    found = queries.scan_trip_months(spark, sf_dir("sf0.001"), months)
    assert "StringContains(source_file,yellow_tripdata_2024-01)" in _plan(found)
    expected = queries.raw_rows(spark, sf_dir("sf0.001")).where(F.regexp_extract("source_file", r"yellow_tripdata_(\d{4}-\d{2})[^/]*$", 1).isin(months))
    assert found.count() == expected.count() > 0
