import datetime as dt

from tests.rows import landed, trip, zones
from tripmart.operators.enrich import join_zones, with_airport_trip, with_duration, with_ratios, with_time_features
from tripmart.operators.staging import dim_zones, stage_landed, stage_zones


def _staged(spark, rows):
    return stage_landed([landed(spark, rows)])


def test_minute_boundaries(spark):
    rows = [
        trip(row=1, pickup="2024-01-15 10:00:59", dropoff="2024-01-15 10:01:01"),
        trip(row=2, pickup="2024-01-15 10:00:01", dropoff="2024-01-15 10:00:59"),
        trip(row=3, pickup="2024-03-10 01:50:59", dropoff="2024-03-10 03:10:01"),
        trip(row=4, pickup="2024-01-31 23:59:00", dropoff="2024-02-01 00:01:00"),
    ]
    got = {r.source_row_number: r.trip_duration_minutes for r in with_duration(_staged(spark, rows)).collect()}
    assert got == {1: 1, 2: 0, 3: 80, 4: 2}


def test_wall_clock_time_features_ignore_daylight_saving(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    rows = [trip(row=1, pickup="2024-03-10 02:30:00", dropoff="2024-03-10 02:50:00")]
    r = with_time_features(_staged(spark, rows)).first()
    assert r.pickup_hour == dt.datetime(2024, 3, 10, 2, 0)
    assert r.pickup_date == dt.date(2024, 3, 10)
    assert r.pickup_hour_of_day == 2
    assert r.pickup_day_name == "Sun"


def test_ratios_null_on_zero_divisor(spark):
    rows = [
        trip(row=1, fare=0.0, tip=1.0, distance=0.0),
        trip(row=2, fare=-10.0, tip=2.0, distance=4.0, total=20.0),
    ]
    got = {r.source_row_number: (r.tip_pct_of_fare, r.revenue_per_mile) for r in with_ratios(_staged(spark, rows)).collect()}
    assert got == {1: (None, None), 2: (-0.2, 5.0)}


def test_airport_flag_by_name_with_unknown_zones(spark):
    dim = dim_zones(stage_zones(zones(spark)))
    rows = [
        trip(row=1, pu=999, do=1),
        trip(row=2, pu=999, do=998),
        trip(row=3, pu=None, do=20),
        trip(row=4, pu=10, do=20),
    ]
    got = {r.source_row_number: r.is_airport_trip for r in with_airport_trip(join_zones(_staged(spark, rows), dim)).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True}


def test_dim_flag_is_exact_and_never_null(spark):
    rows = [
        (1, "EWR", "Newark Airport", "EWR"),
        (2, "Queens", "JFK Airport ", "Airports"),
        (3, "Queens", "jfk airport", "Airports"),
        (4, "Unknown", None, None),
        (5, "N/A", "N/A", "N/A"),
    ]
    got = {r.location_id: r.is_airport for r in dim_zones(stage_zones(zones(spark, rows))).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}
