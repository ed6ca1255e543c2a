"""Checked deliveries, vendors' gaps, busy taxis and the zone history.  All rows are made up for the tests."""

import datetime as dt
import random

from tests.rows import landed, trip, ts, zones
from tripmart.operators.deliveries import vendor_delivery_gaps
from tripmart.operators.fleet import occupied_taxis_by_hour
from tripmart.operators.staging import stage_landed
from tripmart.operators.zone_history import with_pickups
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.landing import land_frames

EARLY, LATE = "2024-02-01 02:15:00", "2024-04-15 02:15:00"
GOOD, BAD = "yellow/yellow_tripdata_2024-01_a.parquet", "yellow/yellow_tripdata_2024-01_b.parquet"


def _sorted(rows):
    return sorted(map(tuple, rows), key=lambda r: [(v is None, str(v)) for v in r])


def _rows(df):
    return _sorted(df.collect())


def _trips(spark, spans, vendor=1):
    return stage_landed([landed(spark, [trip(row=i, pickup=a, dropoff=b, vendor=vendor) for i, (a, b) in enumerate(spans)])])


def test_a_bad_delivery_is_held_back_whole_until_released(spark, scratch_dir):
    rows = [
        trip(GOOD, 1, EARLY, total=10.0), trip(GOOD, 2, EARLY, total=10.0),
        trip(GOOD, 1, LATE, total=11.0), trip(GOOD, 2, LATE, total=-1.0),  # a redelivery that is half broken
        trip(BAD, 1, EARLY, total=None), trip(BAD, 2, EARLY, total=20.0), trip(BAD, 2, EARLY, total=20.0),
        trip(None, 1, None, total=5.0),  # lineage lost
    ]
    wh = Warehouse(spark, scratch_dir)
    wh.load_zones(zones(spark))
    raw = wh.land_raw(land_frames([landed(spark, rows)]))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in wh.merge_checked(raw, 0.1).collect()}
    assert found == {
        (GOOD, ts(EARLY)): (2, 0, 0.0, True, 2),
        (GOOD, ts(LATE)): (2, 1, 0.5, False, 0),
        (BAD, ts(EARLY)): (3, 1, 1 / 3, False, 0),
        (None, None): (1, 0, 0.0, True, 1),
    }
    assert sorted(r[0] for r in wh.fact().select("total_amount").collect()) == [5.0, 10.0, 10.0]
    assert wh.held().count() == 5

    # A later check of other deliveries leaves the held ones where they are.
    wh.merge_checked(raw.where(raw.source_file.isNull()), 0.1)
    assert wh.held().count() == 5

    wh.release(BAD)
    assert sorted(r[0] for r in wh.fact().select("total_amount").collect()) == [5.0, 10.0, 10.0, 20.0]
    assert wh.held().count() == 2


def test_all_deliveries_pass_with_the_full_share(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.load_zones(zones(spark))
    rows = [trip(BAD, 1, EARLY, total=None), trip(BAD, 2, EARLY)]
    found = wh.merge_checked(land_frames([landed(spark, rows)]), 1.0).collect()
    assert [(r.accepted, r.fact_trips) for r in found] == [(True, 1)] and wh.held().count() == 0


def test_gaps_cross_midnight_and_the_ends_of_the_period(spark):
    period = "2024-03-09", "2024-03-12", dt.timedelta(hours=10)  # clocks change on the 10th
    near = [("2024-03-09 09:00:00", 1), ("2024-03-09 19:00:00", 1), ("2024-03-10 05:00:00.000001", 1), ("2024-03-11 14:00:00", 1)]
    trips = _trips(spark, [(at, "2024-03-20") for at, _ in near])
    trips = trips.unionByName(_trips(spark, [("2023-01-01", "2023-01-02")], vendor=None))
    assert _rows(vendor_delivery_gaps(trips, *period)) == _sorted([
        (1, ts("2024-03-09 19:00:00"), ts("2024-03-10 05:00:00.000001"), 36_000_000_001 / 3_600_000_000),
        (1, ts("2024-03-10 05:00:00.000001"), ts("2024-03-11 14:00:00"), 118_799_999_999 / 3_600_000_000),
        (None, ts("2024-03-09"), ts("2024-03-12"), 72.0),
    ])


def test_short_gaps_within_a_day(spark):
    trips = _trips(spark, [(f"2024-01-15 10:{m:02}:00", "2024-01-16") for m in (0, 1, 2, 9, 10, 20)])
    found = vendor_delivery_gaps(trips, "2024-01-15 10:00:00", "2024-01-15 10:21:00", dt.timedelta(minutes=5))
    assert [(r[1].minute, r[2].minute) for r in _rows(found)] == [(2, 9), (10, 20)]


def test_trips_that_meet_share_a_taxi(spark):
    spans = [("2024-01-15 09:50:00", "2024-01-15 10:10:00"), ("2024-01-15 10:05:00", "2024-01-15 10:20:00"), ("2024-01-15 10:20:00", "2024-01-15 11:00:00")]
    assert _rows(occupied_taxis_by_hour(_trips(spark, spans))) == [
        (ts("2024-01-15 09:00:00"), 1, 1, 10 / 60), (ts("2024-01-15 10:00:00"), 2, 2, 65 / 60),
    ]
    assert occupied_taxis_by_hour(_trips(spark, spans).limit(0)).count() == 0


def test_busy_taxis_equal_a_count_at_every_instant(spark):
    draw, start = random.Random(7), ts("2024-03-10 00:00:00")
    hour, spans = dt.timedelta(hours=1), []
    for _ in range(60):
        begin = start + dt.timedelta(minutes=draw.randrange(0, 6000, 15), microseconds=draw.choice([0, 0, 1]))
        spans.append((begin, begin + dt.timedelta(minutes=draw.choice([15, 30, 45, 60, 600]))))
    expected, at = [], start
    while at < max(b for _, b in spans):
        inside = [(max(a, at), min(b, at + hour)) for a, b in spans if a < at + hour and b > at]
        if inside:
            peak = max(sum(a <= instant < b for a, b in inside) for instant, _ in inside)
            mean = sum((b - a for a, b in inside), dt.timedelta()) / hour
            expected.append((at, sum(at <= a < at + hour for a, _ in spans), peak, mean))
        at += hour
    found = _rows(occupied_taxis_by_hour(_trips(spark, [(str(a), str(b)) for a, b in spans])))
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(found, expected))


def test_zone_names_that_return_have_two_versions(spark, scratch_dir):
    header = '"LocationID","Borough","Zone","service_zone"\r\n'
    days = ["2024-01-01", "2024-01-10", "2024-01-20", "2024-01-30"]
    lines = ['1,"Q","Old",\r\n2,"Q","B","x"\r\n', '2,"Q","B","x"\r\n1,"Q","New",\r\n1,"Q","New",\r\n', '1,"Q","Old",\r\n', '1,"Q","Old",\r\n2,"Q","B","x"']
    files = spark.createDataFrame([(f"{d}.csv", ts(d), header + x) for d, x in zip(days, lines)], "seed_file string, delivered_at timestamp_ntz, content string")
    history = Warehouse(spark, scratch_dir).store_zone_history(files.union(files.limit(1)))
    pickups = ["2023-12-31", "2024-01-09 23:59:59", "2024-01-10", "2024-01-25", "2024-02-01"]
    trips = stage_landed([landed(spark, [trip(row=i, pu=1, pickup=p, dropoff="2024-03-01", total=float(i + 1)) for i, p in enumerate(pickups)])])
    assert _rows(with_pickups(history, trips)) == _sorted([
        (1, "Q", "Old", None, None, ts("2024-01-10"), 2, 3.0),
        (1, "Q", "New", None, ts("2024-01-10"), ts("2024-01-20"), 1, 3.0),
        (1, "Q", "Old", None, ts("2024-01-20"), None, 2, 9.0),
        (2, "Q", "B", "x", None, ts("2024-01-20"), 0, 0.0),
        (2, "Q", "B", "x", ts("2024-01-30"), None, 0, 0.0),
    ])
