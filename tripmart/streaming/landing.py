"""Landing trip files from a stream, with an account of every file.

The stream carries file names only.  Each batch reads its files whole: a file lands with
all its rows or with none.  Its rows and its entry in the file log become visible in one
change, so a batch that is repeated after a stop lands nothing twice.  Files that
couldn't be read stay open in the log and are tried again in every later batch and
at every start, until they land.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.schemas import LINEAGE, RAW_SCHEMA
from tripmart.sources.landing import TRIP_FILE_GLOB, TripFile, read_files, relative_file, to_raw_variant, with_lineage
from tripmart.sources.snapshots import SnapshotTables, TableState
from tripmart.sources.trip_tables import month_key

RAW, FILE_LOG = "raw_yellow_taxi_trips", "trip_file_log"
_LOG = "file string, path string, status string, rows_landed bigint, entry bigint"


class FileLanding:
    """Lands files below ``root`` in the raw table under ``out``.

    Real trip files get their lineage from their place; files of rows that carry
    lineage already keep it.
    """

    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), SnapshotTables(spark, out)

    def raw(self, months: Sequence[str] | None = None) -> DataFrame:
        """The landed rows, or those of some months' files; only these months are read."""
        table = self.tables.latest().tables.get(RAW, TableState.of(RAW_SCHEMA))
        return self.tables.read(table, [p for p in table.parts if months is None or p.group in months])

    def files(self) -> DataFrame:
        """Each file seen so far: ``file``, ``path``, ``status`` (``landed``, ``recovered`` after failed tries, or ``failed``) and ``rows_landed``."""
        table = self.tables.latest().tables.get(FILE_LOG)
        log = self.spark.createDataFrame([], _LOG) if table is None else self.tables.read(table)
        newest = F.row_number().over(Window.partitionBy("file").orderBy(F.col("entry").desc()))
        return log.withColumn("_rank", newest).where("_rank = 1").drop("_rank", "entry")

    def land(self, paths: Iterable[str]) -> None:
        """Lands the given files and those still open, leaving out what has landed before."""
        prefix = self.tables._fs.makeQualified(self.tables._path(self.root)).toString().rstrip("/") + "/"
        given = {path: path.removeprefix(prefix) for path in paths}
        names = self.spark.createDataFrame([(name,) for name in given.values()], "file string")
        done = {r.file for r in self.files().where("status <> 'failed'").join(names, "file", "left_semi").collect()}
        open_files = {r.path: r.file for r in self.files().where("status = 'failed'").collect()}  # few: only damaged ones
        chosen = [TripFile(path, name, 0) for path, name in sorted((given | open_files).items()) if name not in done]
        if not chosen:
            return
        frames, damaged = read_files(self.spark, self.root, chosen)
        before = self.tables.latest()
        order = before.version + 1
        raw = before.tables.get(RAW, TableState.of(RAW_SCHEMA))
        parts = []
        for frame in frames:
            file = relative_file(self.spark, self.root)
            if set(LINEAGE) <= set(frame.columns):
                packed = frame.select("*", file.alias("_file"))
            else:
                packed = with_lineage(frame, self.root).withColumn("_file", F.col("source_file"))
            keyed = to_raw_variant(packed, also=["_file"]).withColumn("_month", month_key())
            parts += self.tables.write(keyed, RAW, raw, order, "_month")
        landed = {}
        if parts:
            stored = self.spark.read.schema("_file string").parquet(*[p.path for p in parts])
            landed = {r[0]: r[1] for r in stored.groupBy("_file").count().collect()}  # the files of one batch
        hurt, retried = {f.relative for f in damaged}, set(open_files.values())
        rows = []
        for f in chosen:
            status = "failed" if f.relative in hurt else "recovered" if f.relative in retried else "landed"
            rows.append((f.relative, f.path, status, landed.get(f.relative, 0), order))
        entries = self.spark.createDataFrame(rows, _LOG)
        log = before.tables.get(FILE_LOG, TableState.of(entries.schema))
        log = replace(log, parts=(*log.parts, *self.tables.write(entries.coalesce(1), FILE_LOG, log, order)))
        self.tables.commit(before, {RAW: replace(raw, parts=(*raw.parts, *parts)), FILE_LOG: log})

    def start(self, checkpoint: str, pattern: str = "", files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
        """Tries open files again, then lands what arrives below ``root``, or what ``pattern`` matches there."""
        self.land([])
        names = (
            self.spark.readStream.format("binaryFile")
            .schema("path string, modificationTime timestamp, length bigint, content binary")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", TRIP_FILE_GLOB)
            .option("maxFilesPerTrigger", files_per_batch)
            .load(f"{self.root}/{pattern}" if pattern else self.root)
            .select("path")  # the content isn't read here
        )
        writer = names.writeStream.foreachBatch(lambda batch, _: self.land(r.path for r in batch.collect()))
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
