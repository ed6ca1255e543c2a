import os

from pyspark.sql import functions as F

from tests.compare import rows_match
from tests.conftest import sf_dir
from tripmart.operators.fact import fact_rows
from tripmart.operators.marts import daily_revenue, hourly_zone_demand
from tripmart.operators.staging import dim_zones, stage_landed, stage_zones
from tripmart.sources.inputs import TRIP_TABLES, read_landed
from tripmart.sources.store import TableStore
from tripmart.sources.trip_tables import TripTables
from tripmart.streaming import jobs
from tripmart.streaming.queries import landed_streams


def _split_into_files(df, folder, parts):
    """Write landed rows as several files, one per landing file and part, to arrive one by one."""
    keyed = df.withColumn("_part", F.abs(F.hash("source_file", "source_row_number")) % parts)
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(parts)]


def _move_in(spark, src_dirs, landing):
    os.makedirs(landing, exist_ok=True)
    for i, d in enumerate(src_dirs):
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.rename(os.path.join(d, name), os.path.join(landing, f"{os.path.basename(d)}-{i}-{name}"))


def test_ingest_survives_restarts_without_loss_or_doubling(spark, scratch_dir):
    original = read_landed(spark, sf_dir("sf0.001")).trips[0]
    parts = _split_into_files(original, f"{scratch_dir}/parts", 4)
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/raw", f"{scratch_dir}/ck"
    for chunk in (parts[:1], parts[1:3], parts[3:]):
        _move_in(spark, chunk, landing)  # files arrive, then the job runs and stops
        stream = jobs.landed_stream(spark, landing, original.schema, files_per_batch=1)
        jobs.ingest_raw([stream], out, ck).awaitTermination()
    landed = spark.read.parquet(out)
    assert landed.count() == original.count()
    key = ["source_file", "source_row_number", "loaded_at"]
    assert landed.select(*key).exceptAll(original.select(*key)).count() == 0
    assert original.select(*key).exceptAll(landed.select(*key)).count() == 0


def test_streamed_fact_and_marts_equal_batch(spark, scratch_dir):
    inputs = read_landed(spark, sf_dir("sf0.001"))
    original = inputs.trips[0]
    dim = dim_zones(stage_zones(inputs.zones))
    parts = _split_into_files(original, f"{scratch_dir}/parts", 3)
    landing = f"{scratch_dir}/landing"
    _move_in(spark, parts, landing)
    trips = TripTables(spark, f"{scratch_dir}/tables")
    stream = jobs.landed_stream(spark, landing, original.schema, files_per_batch=1)
    jobs.mart_stream([stream], dim, trips, f"{scratch_dir}/ck").awaitTermination()
    batch_fact, streamed = fact_rows(stage_landed([original]), dim), trips.state()
    assert streamed.fact().exceptAll(batch_fact).count() == 0 and batch_fact.exceptAll(streamed.fact()).count() == 0
    for mart, built in ((streamed.daily(), daily_revenue(batch_fact)), (streamed.hourly(), hourly_zone_demand(batch_fact))):
        assert mart.columns == built.columns
        assert rows_match([tuple(r) for r in mart.collect()], [tuple(r) for r in built.collect()]) == (True, "")


def test_real_trip_files_stream_in_with_lineage(spark, scratch_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql import types as T

    from tripmart.operators.staging import type_trips

    # Made-up trip files arriving in two rounds, with a restart in between.
    root = f"{scratch_dir}/landing"
    os.makedirs(f"{root}/yellow/2024-01")
    os.makedirs(f"{root}/yellow/2024-02")
    pq.write_table(pa.table({"VendorID": pa.array([1, 2, 2], pa.int32())}), f"{root}/yellow/2024-01/yellow_tripdata_2024-01.parquet")
    schema = T.StructType([T.StructField("VendorID", T.IntegerType())])
    out, ck = f"{scratch_dir}/raw", f"{scratch_dir}/ck"
    jobs.ingest_raw([jobs.trip_file_stream(spark, root, schema, loaded_at="2024-02-01 02:15:00")], out, ck).awaitTermination()
    pq.write_table(pa.table({"VendorID": pa.array([6, 1], pa.int32())}), f"{root}/yellow/2024-02/yellow_tripdata_2024-02.parquet")
    jobs.ingest_raw([jobs.trip_file_stream(spark, root, schema, loaded_at="2024-03-01 02:15:00")], out, ck).awaitTermination()
    typed = type_trips(spark.read.parquet(out))
    got = sorted((r.source_file, r.source_row_number, r.vendor_id, str(r.loaded_at)) for r in typed.collect())
    assert got == [
        ("yellow/2024-01/yellow_tripdata_2024-01.parquet", 1, 1, "2024-02-01 02:15:00"),
        ("yellow/2024-01/yellow_tripdata_2024-01.parquet", 2, 2, "2024-02-01 02:15:00"),
        ("yellow/2024-01/yellow_tripdata_2024-01.parquet", 3, 2, "2024-02-01 02:15:00"),
        ("yellow/2024-02/yellow_tripdata_2024-02.parquet", 1, 6, "2024-03-01 02:15:00"),
        ("yellow/2024-02/yellow_tripdata_2024-02.parquet", 2, 1, "2024-03-01 02:15:00"),
    ]


def test_landing_report_names_unreadable_files(spark, scratch_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql import types as T

    root = f"{scratch_dir}/landing"
    os.makedirs(f"{root}/yellow")
    pq.write_table(pa.table({"VendorID": pa.array([1, 2], pa.int32())}), f"{root}/yellow/yellow_tripdata_2024-01.parquet")
    with open(f"{root}/yellow/yellow_tripdata_2024-02.parquet", "wb") as f:
        f.write(b"made-up corrupt upload")
    schema = T.StructType([T.StructField("VendorID", T.IntegerType())])
    out = f"{scratch_dir}/raw"
    jobs.ingest_raw([jobs.trip_file_stream(spark, root, schema)], out, f"{scratch_dir}/ck").awaitTermination()
    report = {r.source_file: (r.loaded, r.readable, r.rows_loaded) for r in jobs.landing_report(spark, root, spark.read.parquet(out)).collect()}
    assert report == {
        "yellow/yellow_tripdata_2024-01.parquet": (True, True, 2),
        "yellow/yellow_tripdata_2024-02.parquet": (False, False, 0),
    }


def test_small_files_share_a_batch(spark, scratch_dir):
    for name, frame in zip(TRIP_TABLES, read_landed(spark, sf_dir("sf0.001")).trips):
        frame.repartition(5).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    spark.read.parquet(f"{sf_dir('sf0.001')}/taxi_zones.parquet").write.parquet(f"{scratch_dir}/in/taxi_zones.parquet")
    store = TableStore(spark, f"{scratch_dir}/tables")
    stream = jobs.file_stats_stream(landed_streams(spark, f"{scratch_dir}/in"), store, f"{scratch_dir}/ck")
    stream.awaitTermination()
    assert [name for name in os.listdir(f"{scratch_dir}/ck/commits") if name.isdigit()] == ["0"]
    rows = sum(frame.count() for frame in read_landed(spark, f"{scratch_dir}/in").trips)
    assert store.read(jobs.FILE_STATS).agg(F.sum("rows")).first()[0] == rows
