"""The whole refresh from real files: trip Parquet files in two layouts, a corrupt file and a CSV seed."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tripmart.__main__ import main
from tripmart.plans.warehouse import run_pipeline


def _trip_table(layout: str, n: int, start_row_total: float):
    # Made-up trips; the newer layout stores counts as doubles and spells the airport fee in lower case.
    pickup = [dt.datetime(2024, 1, 10, 8, 0) + dt.timedelta(minutes=7 * i) for i in range(n)]
    cols = {
        "VendorID": pa.array([2] * n, pa.int32() if layout == "old" else pa.int64()),
        "tpep_pickup_datetime": pa.array(pickup, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([p + dt.timedelta(minutes=12) for p in pickup], pa.timestamp("us")),
        "passenger_count": pa.array([1] * n, pa.int64()) if layout == "old" else pa.array([1.0] * n),
        "trip_distance": pa.array([2.5] * n),
        "RatecodeID": pa.array([1] * n, pa.int64()) if layout == "old" else pa.array([1.0] * n),
        "store_and_fwd_flag": pa.array(["N"] * n),
        "PULocationID": pa.array([10, 20] * (n // 2), pa.int32() if layout == "old" else pa.int64()),
        "DOLocationID": pa.array([20] * n, pa.int32() if layout == "old" else pa.int64()),
        "payment_type": pa.array([1] * n, pa.int64()),
        "fare_amount": pa.array([10.0] * n),
        "extra": pa.array([0.0] * n),
        "mta_tax": pa.array([0.5] * n),
        "tip_amount": pa.array([2.0] * n),
        "tolls_amount": pa.array([0.0] * n),
        "improvement_surcharge": pa.array([1.0] * n),
        "total_amount": pa.array([start_row_total] * n),
        "congestion_surcharge": pa.array([2.5] * n),
        ("Airport_fee" if layout == "old" else "airport_fee"): pa.array([0.0] * n),
    }
    return pa.table(cols)


def _landing(root):
    os.makedirs(f"{root}/landing/yellow/2024-01/v2", exist_ok=True)
    pq.write_table(_trip_table("old", 4, 16.0), f"{root}/landing/yellow/2024-01/yellow_tripdata_2024-01.parquet")
    pq.write_table(_trip_table("new", 2, 20.0), f"{root}/landing/yellow/2024-01/v2/yellow_tripdata_2024-01_v2.parquet")
    with open(f"{root}/landing/yellow/2024-01/yellow_tripdata_2024-01_bad.parquet", "wb") as f:
        f.write(b"made-up corrupt upload")
    with open(f"{root}/zones.csv", "wb") as f:
        f.write(b'"LocationID","Borough","Zone","service_zone"\r\n'
                b'10,"Queens","JFK Airport","Airports"\r\n20,"Manhattan","Midtown","Yellow Zone"\r\n')


def test_run_pipeline_from_files(spark, scratch_dir):
    _landing(scratch_dir)
    result = run_pipeline(spark, f"{scratch_dir}/landing", f"{scratch_dir}/zones.csv", f"{scratch_dir}/wh", loaded_at="2024-02-01 02:15:00")
    assert result.passed, result.failing_checks
    summary = {r.metric: r.value for r in result.summary.collect()}
    assert summary["raw_yellow_taxi_trips"] == "6"
    assert summary["fct_taxi_trips"] == "6"
    assert summary["gross_revenue"] == "104.00"


def test_command_line(spark, scratch_dir):
    _landing(scratch_dir)
    code = main(["--landing", f"{scratch_dir}/landing", "--zones", f"{scratch_dir}/zones.csv", "--out", f"{scratch_dir}/wh"])
    assert code == 0
