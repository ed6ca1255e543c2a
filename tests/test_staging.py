from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.rows import landed, trip
from tripmart.functions.columns import trip_key
from tripmart.operators.staging import (
    rejected_typed,
    stage_landed,
    stage_trips,
    type_landed,
    type_landed_frames,
    type_trips,
)
from tripmart.sources.inputs import read_landed
from tripmart.sources.landing import land_frames, to_raw_variant


def test_trip_key_examples(spark):
    df = spark.createDataFrame([("yellow/a.parquet", 1), (None, None)], "f string, r bigint")
    keys = [r[0] for r in df.select(trip_key("f", "r")).collect()]
    assert keys == ["7cfff54149d8ef63bd669de147084b88", "b99834bc19bbad24580b3adfa04fb947"]


def test_validation_bounds_and_reasons(spark):
    rows = [
        trip(row=1, pickup=None),
        trip(row=2, dropoff=None),
        trip(row=3, dropoff="2024-01-15 10:00:00"),
        trip(row=4, dropoff="2024-01-15 09:59:00"),
        trip(row=5, distance=0.0),
        trip(row=6, distance=100.0),
        trip(row=7, distance=-0.01),
        trip(row=8, distance=100.01),
        trip(row=9, distance=None),
        trip(row=10, total=0.0),
        trip(row=11, total=1000.0),
        trip(row=12, total=-0.01),
        trip(row=13, total=1000.01),
        trip(row=14, total=None),
        trip(row=15, pickup="2009-01-01 00:00:00", dropoff="2009-01-01 00:10:00", fare=-5.0, passengers=None),
    ]
    df = landed(spark, rows)
    kept = sorted(r.source_row_number for r in stage_landed([df]).collect())
    assert kept == [5, 6, 10, 11, 15]
    reasons = {r.source_row_number: r.reason for r in rejected_typed(type_landed(df)).collect()}
    assert reasons == {
        1: "missing_pickup",
        2: "missing_dropoff",
        3: "pickup_not_before_dropoff",
        4: "pickup_not_before_dropoff",
        7: "distance_out_of_range",
        8: "distance_out_of_range",
        9: "distance_out_of_range",
        12: "total_out_of_range",
        13: "total_out_of_range",
        14: "total_out_of_range",
    }


def test_fractional_integers_round_half_away_and_missing_fields_are_null(spark):
    drift = spark.createDataFrame(
        [("yellow/v2/yellow_tripdata_2024-01_v2.parquet", 1, 2.5, 1.5, 3.0, 1.75), ("yellow/v2/x.parquet", 2, -2.5, None, 1.0, None)],
        "source_file string, source_row_number bigint, passenger_count double, RatecodeID double, trip_distance double, airport_fee double",
    ).withColumn("loaded_at", F.lit("2024-04-01 02:40:00").cast("timestamp_ntz"))
    direct = type_landed(drift).orderBy("source_row_number").collect()
    via_variant = type_trips(to_raw_variant(drift)).orderBy("source_row_number").collect()
    for rows in (direct, via_variant):
        assert [r.passenger_count for r in rows] == [3, -3]
        assert [r.rate_code_id for r in rows] == [2, None]
        assert [r.airport_fee for r in rows] == [None, None]
    assert [tuple(r) for r in direct] == [tuple(r) for r in via_variant]


def test_variant_and_direct_staging_agree_on_landed_tables(spark):
    inputs = read_landed(spark, sf_dir("sf0.001"))
    direct = stage_landed(inputs.trips)
    via_raw = stage_trips(land_frames(inputs.trips))
    assert direct.columns == via_raw.columns
    assert direct.exceptAll(via_raw).count() == 0
    assert via_raw.exceptAll(direct).count() == 0


def test_staged_plus_rejected_equals_raw(spark):
    inputs = read_landed(spark, sf_dir("sf0.001"))
    typed = type_landed_frames(inputs.trips)
    raw = sum(t.count() for t in inputs.trips)
    assert stage_landed(inputs.trips).count() + rejected_typed(typed).count() == raw
