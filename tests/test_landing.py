import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmart.operators.staging import type_trips
from tripmart.sources import landing
from tripmart.sources.landing import load_report, month_selector, read_trip_files, relative_file, scan_trip_files
from tripmart.sources.zones import load_zone_seed


def _write(root, rel, table):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path, row_group_size=2)


def _landing(root):
    # Made-up trip files: an original layout, a newer layout and a corrupt upload.
    old = pa.table({
        "VendorID": pa.array([1, 2, 2], pa.int32()),
        "passenger_count": pa.array([1, None, 3], pa.int64()),
        "Airport_fee": pa.array([1.75, 0.0, None]),
    })
    new = pa.table({
        "VendorID": pa.array([6, 2], pa.int64()),
        "passenger_count": pa.array([2.5, 1.0]),
        "airport_fee": pa.array([1.75, 0.0]),
    })
    _write(root, "yellow/2024-01/yellow_tripdata_2024-01.parquet", old)
    _write(root, "yellow/2024-02/ingest=2024-03-01T02:15:00/yellow_tripdata_2024-02 a+b.parquet", old)
    _write(root, "yellow/2024-01/v2/yellow_tripdata_2024-01_v2.parquet", new)
    with open(os.path.join(root, "yellow/2024-02/yellow_tripdata_2024-02_bad.parquet"), "wb") as f:
        f.write(b"not parquet")


def test_scan_lands_every_layout_and_reports_bad_files(spark, scratch_dir):
    _landing(scratch_dir)
    scan = scan_trip_files(spark, scratch_dir, loaded_at="2024-04-01 02:40:00")
    assert scan.schema_groups == 2
    assert [f.relative for f in scan.unreadable] == ["yellow/2024-02/yellow_tripdata_2024-02_bad.parquet"]
    typed = type_trips(scan.raw)
    got = sorted((r.source_file, r.source_row_number, r.passenger_count, r.airport_fee) for r in typed.collect())
    assert got == [
        ("yellow/2024-01/v2/yellow_tripdata_2024-01_v2.parquet", 1, 3, None),
        ("yellow/2024-01/v2/yellow_tripdata_2024-01_v2.parquet", 2, 1, None),
        ("yellow/2024-01/yellow_tripdata_2024-01.parquet", 1, 1, 1.75),
        ("yellow/2024-01/yellow_tripdata_2024-01.parquet", 2, None, 0.0),
        ("yellow/2024-01/yellow_tripdata_2024-01.parquet", 3, 3, None),
        ("yellow/2024-02/ingest=2024-03-01T02:15:00/yellow_tripdata_2024-02 a+b.parquet", 1, 1, 1.75),
        ("yellow/2024-02/ingest=2024-03-01T02:15:00/yellow_tripdata_2024-02 a+b.parquet", 2, None, 0.0),
        ("yellow/2024-02/ingest=2024-03-01T02:15:00/yellow_tripdata_2024-02 a+b.parquet", 3, 3, None),
    ]
    report = {r.source_file: (r.loaded, r.rows_loaded) for r in load_report(scan).collect()}
    assert report["yellow/2024-02/yellow_tripdata_2024-02_bad.parquet"] == (False, 0)
    assert report["yellow/2024-01/yellow_tripdata_2024-01.parquet"] == (True, 3)


def test_months_select_files_by_name(spark, scratch_dir):
    _landing(scratch_dir)
    frames, files, _ = read_trip_files(spark, scratch_dir, months=["2024-01"])
    assert sorted(f.relative for f in files) == [
        "yellow/2024-01/v2/yellow_tripdata_2024-01_v2.parquet",
        "yellow/2024-01/yellow_tripdata_2024-01.parquet",
    ]
    assert sum(f.count() for f in frames) == 5


def test_zone_seed_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "zones.csv")
    with open(path, "wb") as f:
        f.write(b'"LocationID","Borough","Zone","service_zone"\r\n1,"EWR","Newark Airport","EWR"\r\n'
                b'264,"Unknown","N/A","N/A"\r\n265,"N/A","Outside of NYC","N/A"\r\n')
    rows = [tuple(r) for r in load_zone_seed(spark, path).orderBy("LocationID").collect()]
    assert rows == [(1, "EWR", "Newark Airport", "EWR"), (264, "Unknown", "N/A", "N/A"), (265, "N/A", "Outside of NYC", "N/A")]


def test_damaged_files_land_no_row_and_empty_ones_count_as_loaded(spark, scratch_dir):
    rows = pa.table({"VendorID": pa.array(range(4000), pa.int64()), "passenger_count": pa.array(range(4000), pa.int64())})
    for name, table in (("good", rows), ("hurt", rows), ("none", rows.slice(0, 0))):
        path = os.path.join(scratch_dir, f"yellow/2024-01/yellow_tripdata_2024-01_{name}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table, path, row_group_size=2000, use_dictionary=False)
    hurt = path.replace("none", "hurt")
    second = pq.ParquetFile(hurt).metadata.row_group(1).column(0).data_page_offset
    with open(hurt, "r+b") as f:  # one row group damaged on purpose
        f.seek(second)
        f.write(b"\xff" * 200)
    scan = scan_trip_files(spark, scratch_dir)
    report = {r.source_file[-12:-8]: (r.loaded, r.rows_loaded) for r in load_report(scan).collect()}
    assert report == {"good": (True, 4000), "hurt": (False, 0), "none": (True, 0)}
    assert scan.raw.count() == 4000


def test_good_files_land_though_a_first_read_ended_early(spark, scratch_dir, monkeypatch):
    _landing(scratch_dir)
    footer_rows = landing.footer_rows
    # one row more than can be read, as after a read error that has passed
    monkeypatch.setattr(landing, "footer_rows", lambda *given: footer_rows(*given).withColumn("rows", F.col("rows") + 1))
    scan = scan_trip_files(spark, scratch_dir)
    assert [f.relative for f in scan.unreadable] == ["yellow/2024-02/yellow_tripdata_2024-02_bad.parquet"]
    assert scan.raw.count() == 8


def test_errors_that_are_not_damage_are_raised(spark, scratch_dir):
    _landing(scratch_dir)
    files = landing.list_trip_files(spark, os.path.join(scratch_dir, "yellow/2024-01/v2"))
    other = spark.createDataFrame([], "VendorID string").schema  # the file holds numbers
    with pytest.raises(Exception, match="MISMATCH"):
        landing._damaged(spark, os.path.join(scratch_dir, "yellow/2024-01/v2"), other, files)


def test_file_names_are_found_without_searching_by_pattern(spark):
    paths = ["file:/in/a/b%20c+d.parquet", "file:///in/a/b%20c+d.parquet", "hdfs://host:8020/in/x=02:15/e.parquet", "viewfs://store/in/%C3%A9.parquet"]
    rows = spark.createDataFrame([((p,),) for p in paths], "_metadata struct<file_path string>").select(relative_file(spark, "/in").alias("file"))
    assert [r.file for r in rows.collect()] == ["a/b c+d.parquet", "a/b c+d.parquet", "x=02:15/e.parquet", "é.parquet"]
    for column in (relative_file(spark, "/in"), month_selector(["2024-01"])):  # every row pays for these
        assert "regexp" not in str(column)
