import datetime as dt

from tests.rows import landed, trip, zones
from tripmart.operators import analytics, quality, reports
from tripmart.operators.fact import fact_rows
from tripmart.operators.marts import daily_revenue
from tripmart.operators.staging import dim_zones, stage_landed, stage_zones

DAILY_DDL = (
    "pickup_date date, pickup_borough string, pickup_zone string, trip_count bigint, airport_trip_count bigint, "
    "gross_revenue double, fare_revenue double, tip_revenue double, avg_tip_pct_of_fare double, "
    "avg_trip_distance double, avg_trip_duration_minutes double, avg_revenue_per_mile double"
)


def test_trend_averages_zone_means_unweighted(spark):
    rows = [
        trip(row=1, pu=20, distance=1.0, total=1.0),
        trip(row=2, pu=20, distance=1.0, total=1.0),
        trip(row=3, pu=20, distance=1.0, total=1.0),
        trip(row=4, pu=30, distance=1.0, total=5.0),
    ]
    fact = fact_rows(stage_landed([landed(spark, rows)]), dim_zones(stage_zones(zones(spark))))
    r = reports.daily_revenue_trend(daily_revenue(fact)).first()
    assert r.avg_revenue_per_mile == 3.0 and r.trip_count == 4


def test_ids_sharing_a_name_share_a_daily_row(spark):
    rows = [trip(row=1, pu=20), trip(row=2, pu=21)]
    fact = fact_rows(stage_landed([landed(spark, rows)]), dim_zones(stage_zones(zones(spark))))
    assert daily_revenue(fact).count() == 1


def test_top_k_ties_go_to_smaller_names(spark):
    d = dt.date(2024, 1, 1)
    daily = spark.createDataFrame(
        [(d, "Queens", "B", 1, 0, 10.0, 0.0, 0.0, None, None, None, None),
         (d, "Queens", "A", 1, 0, 10.0, 0.0, 0.0, None, None, None, None),
         (d, None, "A", 1, 0, 10.0, 0.0, 0.0, None, None, None, None)],
        DAILY_DDL,
    )
    top = reports.top_zones_by_revenue(daily, k=2).collect()
    assert [(r.pickup_borough, r.pickup_zone) for r in top] == [("Queens", "A"), ("Queens", "B")]


def test_empty_fact_reports(spark):
    fact = fact_rows(stage_landed([landed(spark, [])]), dim_zones(stage_zones(zones(spark))))
    k = reports.kpi_summary(fact).first()
    assert tuple(k) == (0, None, None, None, None)
    summary = {r.metric: r.value for r in reports.warehouse_summary(landed(spark, []), fact, daily_revenue(fact), daily_revenue(fact)).collect()}
    assert summary["fct_taxi_trips"] == "0" and summary["pickup_date_range"] is None and summary["gross_revenue"] is None


def test_summary_money_text_has_two_decimals(spark):
    rows = [trip(row=1, total=999.99), trip(row=2, total=999.99), trip(row=3, total=0.02)]
    fact = fact_rows(stage_landed([landed(spark, rows)]), dim_zones(stage_zones(zones(spark))))
    summary = {r.metric: r.value for r in reports.warehouse_summary(landed(spark, rows), fact, daily_revenue(fact), daily_revenue(fact)).collect()}
    assert summary["gross_revenue"] == "2000.00"


def test_checks_fail_on_planted_rows(spark):
    rows = [trip(row=1, payment=None, pu=None), trip(row=2, payment=9, pu=999), trip(row=3)]
    staged = stage_landed([landed(spark, rows)])
    dim = dim_zones(stage_zones(zones(spark)))
    assert [r.payment_type for r in quality.check_accepted_values(staged, "payment_type", range(7)).collect()] == [9]
    assert quality.check_not_null(staged, "pickup_location_id").count() == 1
    fact = fact_rows(staged, dim)
    bad = quality.zone_relationship_violations(fact, dim).collect()
    assert [(r.side, r.location_id) for r in bad] == [("pickup", 999)]
    dup = staged.unionAll(staged.where("source_row_number = 3"))
    assert quality.check_unique(dup, "trip_id").first().n == 2


def test_suite_reports_26_checks(spark):
    rows = [trip(row=1), trip(row=2, payment=9)]
    staged = stage_landed([landed(spark, rows)])
    zs = stage_zones(zones(spark))
    dim = dim_zones(zs)
    fact = fact_rows(staged, dim)
    from tripmart.operators.marts import hourly_zone_demand

    tables = {
        "staged_trips": staged, "staged_zones": zs, "zone_dimension": dim,
        "trip_fact": fact, "daily_revenue": daily_revenue(fact), "hourly_demand": hourly_zone_demand(fact),
    }
    report = quality.quality_report(tables, dim).collect()
    assert len(report) == 26
    failing = [(r.model, r.column_name, r.check_name) for r in report if not r.passed]
    assert failing == [("staged_trips", "payment_type", "accepted_values")]


def test_quantiles_are_values_of_the_group(spark):
    rows = [trip(row=i, dropoff=f"2024-01-15 10:{i:02d}:30") for i in range(1, 41)]
    fact = fact_rows(stage_landed([landed(spark, rows)]), dim_zones(stage_zones(zones(spark))))
    r = analytics.trip_duration_quantiles(fact).first()
    assert r.n == 40 and r.duration_p50 in range(1, 41) and 18 <= r.duration_p50 <= 22


def test_hourly_speed_profile(spark):
    rows = [
        trip(row=1, dropoff="2024-01-15 10:30:00", distance=10.0),
        trip(row=2, dropoff="2024-01-15 11:00:00", distance=10.0),
        trip(row=3, dropoff="2024-01-15 10:00:30", distance=1.0),
    ]
    fact = fact_rows(stage_landed([landed(spark, rows)]), dim_zones(stage_zones(zones(spark))))
    r = analytics.hourly_speed_profile(fact).first()
    assert (r.pickup_hour_of_day, r.timed_trips, r.avg_mph, r.avg_trip_duration_minutes) == (10, 2, 15.0, 45.0)
    assert r.median_mph in (10.0, 20.0)
