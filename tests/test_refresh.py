import pytest

from tests.rows import landed, trip, zones
from tripmart.plans.warehouse import QualityFailure, Warehouse

CLEAN_ZONES = [
    (1, "EWR", "Newark Airport", "EWR"),
    (10, "Queens", "JFK Airport", "Airports"),
    (20, "Manhattan", "Midtown", "Yellow Zone"),
]


def test_clean_refresh_passes_and_summarizes(spark, scratch_dir):
    rows = [trip(row=1, pu=10, do=20, total=30.0), trip(row=2, pu=20, do=1, total=12.5), trip(row=3, pu=20, do=20, total=7.5)]
    result = Warehouse(spark, scratch_dir).refresh([landed(spark, rows)], zones(spark, CLEAN_ZONES))
    assert result.passed and result.failing_checks == []
    summary = {r.metric: r.value for r in result.summary.collect()}
    assert summary == {
        "raw_yellow_taxi_trips": "3",
        "fct_taxi_trips": "3",
        "mart_daily_revenue": "2",
        "agg_hourly_zone_demand": "2",
        "pickup_date_range": "2024-01-15 to 2024-01-15",
        "gross_revenue": "50.00",
    }
    assert [r.pickup_borough for r in result.top_boroughs.collect()] == ["Manhattan", "Queens"]


def test_failed_check_stops_the_summary(spark, scratch_dir):
    rows = [trip(row=1, pu=10, do=20), trip(row=2, pu=999, do=20, payment=9)]
    wh = Warehouse(spark, scratch_dir)
    result = wh.refresh([landed(spark, rows)], zones(spark, CLEAN_ZONES))
    assert not result.passed and result.summary.count() == 0
    assert result.failing_checks == [
        "staged_trips.payment_type.accepted_values",
        "trip_fact.pickup_location_id.relationships",
    ]
    assert wh.daily().count() == 2  # tables written so far stay
    with pytest.raises(QualityFailure):
        result.raise_for_failures()


def test_two_runs_give_the_same_tables(spark, scratch_dir):
    rows = [trip(row=1, pu=10, do=20), trip(row=2, pu=20, do=20, tip=0.0)]
    wh = Warehouse(spark, scratch_dir)
    first = wh.refresh([landed(spark, rows)], zones(spark, CLEAN_ZONES))
    first_rows = sorted(tuple(r) for r in first.summary.collect())
    second = wh.refresh([landed(spark, rows)], zones(spark, CLEAN_ZONES))
    assert sorted(tuple(r) for r in second.summary.collect()) == first_rows
    assert wh.fact().count() == 2
