import datetime as dt
import os

from tests.rows import landed, trip, ts, zones
from tripmart.operators import changes
from tripmart.operators.fact import fact_rows
from tripmart.operators.marts import daily_revenue
from tripmart.operators.staging import dim_zones, stage_landed, stage_zones, type_landed_frames
from tripmart.plans.warehouse import DAILY, ZONE_SEED, Warehouse
from tripmart.sources.zones import read_zone_files

EARLY, LATE = "2024-02-01 02:15:00", "2024-04-15 02:15:00"


def _dim(spark):
    return dim_zones(stage_zones(zones(spark)))


def _fact(spark, rows):
    return fact_rows(stage_landed([landed(spark, rows)]), _dim(spark))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_restated_new_and_moved_trips(spark):
    rows = [
        trip(row=1, loaded=EARLY, total=10.0, pu=20), trip(row=1, loaded=LATE, total=12.5, pu=20),  # restated
        trip(row=2, loaded=EARLY, total=None, pu=20), trip(row=2, loaded=LATE, total=5.0, pu=20),  # valid only later
        trip(row=3, loaded=EARLY, total=7.0, pu=30), trip(row=3, loaded=LATE, total=7.0, pu=999),  # moves to no zone
    ]
    staged, day = stage_landed([landed(spark, rows)]), dt.date(2024, 1, 15)
    assert _sorted(changes.revenue_restatement(staged, _dim(spark), "2024-04-15")) == [
        (day, "Brooklyn", 1, 0, 0, 0, 7.0, 0.0, -7.0),
        (day, "Manhattan", 1, 2, 1, 1, 10.0, 17.5, 7.5),
        (day, None, 0, 1, 0, 0, 0.0, 7.0, 7.0),
    ]


def test_withdrawn_trips_were_valid_once(spark):
    rows = [
        trip(row=1, loaded=EARLY, total=10.0), trip(row=1, loaded=LATE, total=None), trip(row=1, loaded=LATE, total=None),
        trip(row=2, loaded=EARLY, total=-1.0), trip(row=2, loaded=LATE, total=-1.0),  # never valid
        trip(row=3, loaded=EARLY, total=-1.0), trip(row=3, loaded=LATE, total=1.0),  # valid now
    ]
    found = changes.withdrawn_trips(type_landed_frames([landed(spark, rows)])).drop("trip_id")
    assert _sorted(found) == [("total_out_of_range", ts(EARLY), ts(LATE), 10.0, None)]


HEADER = '"LocationID","Borough","Zone","service_zone"\r\n'


def _zone_files(spark):
    """Made-up lookups: quoted commas and quotes, spaces, a repeated line, one file without a last line end."""
    old = HEADER + '1,"N/A","A, ""b"" ",\r\n2,"Queens","C","Boro Zone"\r\n2,"Queens","C","Boro Zone"'
    new = HEADER + '2,"Queens","C","Boro Zone"\r\n1,"N/A","A",\r\n3,"Unknown"," É","N/A"\r\n'
    rows = [("old.csv", ts(EARLY), old), ("new.csv", ts(LATE), new), ("new.csv", ts(LATE), new)]
    return spark.createDataFrame(rows, "seed_file string, delivered_at timestamp_ntz, content string")


def test_zone_files_keep_their_text_and_the_newest_is_stored(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    assert _sorted(wh.store_zone_files(_zone_files(spark)).drop("delivered_at")) == sorted([
        ("old.csv", 1, "N/A", 'A, "b" ', None), ("old.csv", 2, "Queens", "C", "Boro Zone"), ("old.csv", 2, "Queens", "C", "Boro Zone"),
        ("new.csv", 1, "N/A", "A", None), ("new.csv", 2, "Queens", "C", "Boro Zone"), ("new.csv", 3, "Unknown", " É", "N/A"),
    ], key=str)
    assert [r[0] for r in _sorted(wh.store.read(ZONE_SEED))] == [1, 2, 3]


def test_zone_changes_count_the_trips_they_label(spark):
    trips = stage_landed([landed(spark, [trip(row=1, pu=1, do=3, total=4.0), trip(row=2, pu=1, do=1, total=6.0)])])
    found = changes.zone_seed_impact(read_zone_files(_zone_files(spark)), trips)
    assert _sorted(found) == [("new.csv", 1, "changed", 2, 1, 10.0), ("new.csv", 3, "added", 0, 1, 0.0)]


def test_renamed_fields_name_each_other(spark):
    drifted = landed(spark, [trip(row=1), trip(row=2, passengers=None)]).withColumnRenamed("Airport_fee", "airport_fee")
    found = {r.field_name: tuple(r)[2:] for r in changes.trip_file_fields([drifted]).collect()}
    assert len(found) == 20
    assert found["Airport_fee"] == ("missing", "airport_fee", None, 0)
    assert found["airport_fee"] == ("unexpected", "Airport_fee", "double", 2)
    assert found["passenger_count"] == ("present", None, "bigint", 1)


def test_names_answer_sql_and_follow_the_next_publish(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    for rows in ([trip(row=1)], [trip(row=1), trip(row=2)]):
        wh.refresh([landed(spark, rows)], zones(spark))
        wh.publish_names()
        count = "SELECT count(*) FROM FCT_taxi_trips JOIN dim_zones ON pickup_location_id = location_id"
        assert spark.sql(count).first()[0] == len(rows)
        assert spark.sql("SELECT sum(trip_count) FROM mart_daily_revenue").first()[0] == len(rows)
    for name in ("dim_zones", "fct_taxi_trips", "mart_daily_revenue", "agg_hourly_zone_demand"):
        spark.sql(f"DROP TABLE {name}")
