"""Streaming jobs: ingest, validate, merge the fact, maintain marts and file statistics.

Every job takes streaming DataFrames of landed trip rows (each row with its
lineage columns), so it runs the same over a folder of landed-row files or a
stream of real trip files tagged by :func:`tripmart.sources.landing.with_lineage`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.columns import hour_floor
from tripmart.operators.analytics import file_summary
from tripmart.operators.enrich import join_zones
from tripmart.operators.fact import stored_fact_rows
from tripmart.operators.staging import rejected_typed, stage_typed, type_landed
from tripmart.sources.landing import to_raw_variant
from tripmart.sources.store import TableStore
from tripmart.sources.trip_tables import DAILY, TripTables

FILE_STATS = "file_load_stats"
#: Bytes of files in a batch.  Each batch has costs of its own, such as one task for every part of the state.
BATCH_BYTES = 1 << 30


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of landed trip rows of one layout.

    ``path`` may be a folder or a glob; a single file is addressed through a
    one-name glob so that only it is read.  Files that cannot be read are
    skipped rather than failing the stream.  A batch takes files up to ``BATCH_BYTES``, so that many
    small files don't make many batches, or ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema).option("ignoreCorruptFiles", "true")
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if path.endswith(".parquet") and not any(ch in path for ch in "*?{["):
        head, _, name = path.rpartition("/")
        path = f"{head}/{{{name}}}"
    return reader.parquet(path)


def trip_file_stream(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    loaded_at=None,
    files_per_batch: int | None = None,
    name_glob: str = "*.parquet",
) -> DataFrame:
    """Newly arriving trip files of one layout under ``root``, as landed rows with lineage.

    Each row carries its root-relative file path and 1-based position (from the
    file source's ``_metadata``) and ``loaded_at``, by default the time of the
    micro-batch that picked the file up.  Give each layout its own stream (by
    folder or ``name_glob``) so every file is read with its own schema.
    """
    from tripmart.sources.landing import with_lineage

    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .option("ignoreCorruptFiles", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_lineage(reader.parquet(root), root, loaded_at)


def _typed_union(streams: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [type_landed(s) for s in streams])


def _trigger(writer, available_now: bool):
    """``availableNow``: process what has arrived, then stop; otherwise run continuously."""
    return writer.trigger(availableNow=True) if available_now else writer


# -- ingest ------------------------------------------------------------------------


def ingest_raw(streams: Sequence[DataFrame], out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving landed row, packed into ``src``, to the raw table at ``out_path``.

    The file sink's log records the files of each committed batch, so a
    restart after a failure neither loses nor repeats rows; layouts that
    differ meet only after packing, so every schema version lands.
    """
    raw = reduce(DataFrame.unionByName, [to_raw_variant(s) for s in streams])
    writer = raw.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(out_path)


# -- validation -----------------------------------------------------------------------


def validate_stream(
    streams: Sequence[DataFrame], staged_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Split arriving rows into staged trips and rejected rows with their reason.

    Each batch writes its two parts under ``batch=<id>``, replacing what a
    failed attempt of the same batch may have left; every row ends in exactly
    one output once.
    """
    typed = _typed_union(streams)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stage_typed(batch).write.mode("overwrite").parquet(f"{staged_path}/batch={batch_id}")
        rejected_typed(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        batch.unpersist()

    writer = typed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# -- fact and marts ----------------------------------------------------------------------


def merge_fact_stream(
    streams: Sequence[DataFrame], dim: DataFrame, trips: TripTables, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert each batch's valid trips into the fact; a stored row yields only to a newer landing.

    A batch is appended as changes, and marts that exist follow in the same change.  A replayed
    batch replaces its rows by equal ones.
    """
    typed = _typed_union(streams)

    def merge(batch: DataFrame, batch_id: int) -> None:
        trips.merge(stored_fact_rows(stage_typed(batch), dim), newest=True)

    writer = typed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def mart_stream(
    streams: Sequence[DataFrame], dim: DataFrame, trips: TripTables, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the fact and both marts current: marts are built once and then follow each batch."""
    typed = _typed_union(streams)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not trips.merge(stored_fact_rows(stage_typed(batch), dim), newest=True).has(DAILY):
            trips.rebuild_marts()

    writer = typed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# -- file statistics -----------------------------------------------------------------------


def file_stats_stream(
    streams: Sequence[DataFrame], store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per (file, landing) statistics kept current as rows arrive.

    The running counts and extremes live in the streaming state store (one
    entry per landed file); each batch emits the groups it changed and they
    replace their previous rows in the published table.
    """
    stats = file_summary(_typed_union(streams))
    keys = ["source_file", "loaded_at"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = changed = batch.persist()  # read twice, and its state must be updated once
        if store.exists(FILE_STATS):
            kept = store.read(FILE_STATS).join(batch.select(*keys), keys, "left_anti")
            batch = kept.unionByName(batch)
        store.publish(batch, FILE_STATS)
        changed.unpersist()

    writer = stats.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# -- watermarked hourly demand -----------------------------------------------------------------


def event_time(ts: str = "pickup_at") -> "F.Column":
    """The wall-clock pickup read as a UTC instant, for watermarks (which need a zoned timestamp)."""
    c = F.col(ts)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit("UTC"))


def watermarked_hourly_demand(
    streams: Sequence[DataFrame],
    dim: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "6 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly zone demand that emits each hour once, when the watermark passes it.

    Rows whose pickup is older than the watermark (latest pickup seen minus
    ``lateness``) are dropped.  Trip versions are not reconciled: each valid
    row counts where it arrives.  A pickup over a day after its row was landed is a wrong
    clock: it is left out here, as it would move the watermark past all later trips.  The zone dimension joins as a broadcast
    stream-static lookup.
    """
    staged = stage_typed(_typed_union(streams)).where(F.col("pickup_at") <= F.col("loaded_at") + F.expr("interval 1 day"))
    staged = staged.withColumn("_event_time", event_time())
    enriched = join_zones(staged, dim).withColumn("pickup_hour", hour_floor("pickup_at"))
    agg = (
        enriched.withWatermark("_event_time", lateness)
        .groupBy(
            F.window("_event_time", "1 hour").alias("_w"),
            "pickup_hour",
            "pickup_location_id",
            "pickup_borough",
            "pickup_zone",
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("total_amount").alias("gross_revenue"),
            F.avg("total_amount").alias("avg_total_amount"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.count_if(
                F.coalesce(F.col("pickup_is_airport"), F.lit(False)) | F.coalesce(F.col("dropoff_is_airport"), F.lit(False))
            ).alias("airport_trip_count"),
        )
        .drop("_w")
    )
    writer = agg.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(out_path)


def landing_report(spark: SparkSession, root: str, raw: DataFrame) -> DataFrame:
    """Per file under a landing root: whether its rows reached ``raw`` and how many.

    Streams skip what they can't read of a file; this report names such files: a
    file is loaded when all rows that its footer names are in ``raw``.  Row counts
    come from one aggregation of each side by ``source_file``; only files without
    rows have their schema probed, to tell an unreadable file from an empty one.
    """
    from tripmart.sources.landing import _file_schema, footer_rows, list_trip_files

    files = list_trip_files(spark, root)
    if not files:
        return spark.createDataFrame([], "source_file string, loaded boolean, readable boolean, rows_loaded bigint")
    landed = raw.groupBy("source_file").agg(F.countDistinct("source_row_number").alias("landed"))
    counts = {r[0]: (r[1], r[2] or 0) for r in footer_rows(spark, root, files).join(landed, "source_file", "left").collect()}
    rows = []
    for f in files:
        expected, n = counts.get(f.relative, (0, 0))
        readable = expected > 0 or _file_schema(spark, f.path) is not None
        rows.append((f.relative, readable and n == expected, readable, n))
    return spark.createDataFrame(rows, "source_file string, loaded boolean, readable boolean, rows_loaded bigint")
