import os

import pyarrow as pa
import pyarrow.parquet as pq

from tripmart.operators.staging import type_trips
from tripmart.sources import landing
from tripmart.streaming.landing import FileLanding


def write(root, name, ids):
    """A made-up trip file with two row groups."""
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table({"VendorID": pa.array(ids, pa.int64())}), path, row_group_size=2000, use_dictionary=False, compression="snappy")
    return path


def hurt(path):
    """Damages the second row group, on purpose."""
    second = pq.ParquetFile(path).metadata.row_group(1).column(0).data_page_offset
    with open(path, "r+b") as f:
        f.seek(second)
        f.write(b"\xff" * 200)


def log(files):
    return {r.file[-9:-8]: (r.status, r.rows_landed) for r in files.files().collect()}


def test_every_file_lands_whole_or_stays_open(spark, scratch_dir):
    root, out, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "out", "checkpoint"))
    name = "yellow/yellow_tripdata_2024-0{}_{}.parquet".format
    write(root, name(1, "a"), range(4000))
    hurt(write(root, name(2, "b"), range(4000)))
    hurt(write(root, name(2, "c"), range(4000)))
    with open(os.path.join(root, name(2, "d")), "wb") as f:
        f.write(b"made-up upload that is no trip file")
    FileLanding(spark, root, out).start(checkpoint, files_per_batch=1).awaitTermination()
    first = FileLanding(spark, root, out)
    assert log(first) == {"a": ("landed", 4000), "b": ("failed", 0), "c": ("failed", 0), "d": ("failed", 0)}
    assert first.raw().count() == 4000

    write(root, name(2, "b"), range(4000, 8000))
    write(root, name(1, "e"), [])
    files = FileLanding(spark, root, out)
    files.start(checkpoint).awaitTermination()
    assert log(files) == {"a": ("landed", 4000), "b": ("recovered", 4000), "c": ("failed", 0), "d": ("failed", 0), "e": ("landed", 0)}
    assert sorted(r.vendor_id for r in type_trips(files.raw()).select("vendor_id").collect()) == list(range(8000))
    assert all("2024-02" in f for f in files.raw(["2024-02"]).inputFiles()) and files.raw(["2024-02"]).count() == 4000

    files.land([f"file:{root}/{name(1, 'a')}"])  # a batch that is repeated after a stop
    assert files.raw().count() == 8000


def test_a_read_that_ends_early_is_made_up_for(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/landing"
    write(root, "yellow_tripdata_2024-01_a.parquet", range(4000))
    files = FileLanding(spark, root, f"{scratch_dir}/out")
    with monkeypatch.context() as patch:  # the file can't be read in full just now
        patch.setattr(landing, "_damaged", lambda spark, root, schema, files: {f.relative for f in files})
        files.start(f"{scratch_dir}/checkpoint").awaitTermination()
        assert log(files) == {"a": ("failed", 0)} and files.raw().count() == 0
    files.start(f"{scratch_dir}/checkpoint").awaitTermination()
    assert log(files) == {"a": ("recovered", 4000)} and files.raw().count() == 4000
