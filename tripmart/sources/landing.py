"""Landing: read trip files with lineage and pack each row into the raw table.

The raw table is schema-on-read: every source row is kept whole, under its
exact field names and types, in one ``variant`` column ``src`` beside its
lineage (``source_file``, ``source_row_number``, ``loaded_at``).  Files whose
layouts differ all land, because they are read one schema group at a time and
only meet after packing, when every group has the same four columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import FILE_MONTH_MARKER
from tripmart.schemas import LINEAGE, RAW_SCHEMA

# File names a landing folder may hold trip rows in.
TRIP_FILE_GLOB = "*.parquet"
# Footer probes run as concurrent small jobs from this many driver threads.
SCHEMA_PROBE_THREADS = 16


def _ts_literal(loaded_at: dt.datetime | str | Column | None) -> Column:
    if loaded_at is None:
        return F.localtimestamp()
    if isinstance(loaded_at, Column):
        return loaded_at.cast("timestamp_ntz")
    if isinstance(loaded_at, dt.datetime):
        loaded_at = loaded_at.isoformat(sep=" ")
    return F.lit(loaded_at).cast("timestamp_ntz")


def month_selector(months: Sequence[str] | None, source_file: Column | str = "source_file") -> Column:
    """True for rows whose file base name holds ``yellow_tripdata_<month>`` for a listed month.

    ``None`` selects every file.  The pickup time plays no part, so a file's late
    rows travel with it.  The test of the whole path reaches the Parquet scan, which skips
    row groups of other months.
    """
    if months is None:
        return F.lit(True)
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    base = F.substring_index(col, "/", -1)
    anywhere, in_name = (reduce(lambda a, b: a | b, [c.contains(f"{FILE_MONTH_MARKER}{m}") for m in months], F.lit(False)) for c in (col, base))
    return anywhere & in_name


def to_raw_variant(landed: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Pack every non-lineage column of landed rows into one ``src`` variant object.

    Names, values and types are kept as they are; lineage and the columns ``also`` pass through.
    """
    payload = [c for c in landed.columns if c not in (*LINEAGE, *also)]
    return landed.select(
        F.to_variant_object(F.struct(*[F.col(f"`{c}`") for c in payload])).alias("src"),
        F.col("source_file").cast("string").alias("source_file"),
        F.col("source_row_number").cast("long").alias("source_row_number"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        *also,
    )


def land_frames(frames: Iterable[DataFrame]) -> DataFrame:
    """Raw rows from several landed frames of possibly different layouts (one per schema)."""
    packed = [to_raw_variant(f) for f in frames]
    if not packed:
        raise ValueError("no landed frames to pack")
    return reduce(DataFrame.unionByName, packed)


# --------------------------------------------------------------------------
# Reading real trip files
# --------------------------------------------------------------------------


@dataclass
class TripFile:
    path: str  # fully qualified path, as the file system lists it
    relative: str  # path relative to the landing root, '/'-separated
    size: int


@dataclass
class LandingScan:
    """Result of scanning a landing root: the raw rows and what could not be read."""

    raw: DataFrame
    files: list[TripFile]
    unreadable: list[TripFile] = field(default_factory=list)
    schema_groups: int = 0


def _fs_and_root(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    return fs, fs.makeQualified(path)


def list_trip_files(spark: SparkSession, root: str, months: Sequence[str] | None = None) -> list[TripFile]:
    """Every Parquet file under ``root`` (recursively), optionally only chosen months.

    A file belongs to month M when its base name contains ``yellow_tripdata_M``.
    Hidden files and folders (starting with '.' or '_') are skipped.
    """
    fs, qroot = _fs_and_root(spark, root)
    prefix = qroot.toString().rstrip("/") + "/"
    out: list[TripFile] = []
    it = fs.listFiles(qroot, True)
    while it.hasNext():
        status = it.next()
        full = status.getPath().toString()
        rel = full[len(prefix):] if full.startswith(prefix) else status.getPath().getName()
        parts = rel.split("/")
        if any(p.startswith((".", "_")) for p in parts) or not parts[-1].endswith(".parquet"):
            continue
        if months is not None and not any(f"{FILE_MONTH_MARKER}{m}" in parts[-1] for m in months):
            continue
        out.append(TripFile(full, rel, status.getLen()))
    out.sort(key=lambda f: f.relative)
    return out


def relative_file(spark: SparkSession, root: str) -> Column:
    """The path below ``root`` of the file that a scanned row comes from."""
    _, qroot = _fs_and_root(spark, root)
    # _metadata.file_path is a URI whose scheme and authority may be spelled
    # 'file:/' or 'file:///'; compare %-escaped paths only ('+' stays literal).
    # Every row pays for this, so it searches by plain text, and decodes only escaped names.
    prefix = qroot.toUri().getRawPath().rstrip("/") + "/"
    uri = F.col("_metadata.file_path")
    scheme = F.instr(uri, ":")
    has_authority = F.substring(uri, scheme + 1, F.lit(2)) == "//"
    path = F.when(has_authority, F.position(F.lit("/"), uri, scheme + 3)).otherwise(scheme + 1)
    encoded = F.substring(uri, path + len(prefix), F.lit(1 << 20))
    return F.when(encoded.contains("%"), F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))).otherwise(encoded)


def with_lineage(df: DataFrame, root: str, loaded_at=None) -> DataFrame:
    """Add ``source_file`` (root-relative), ``source_row_number`` (1-based) and ``loaded_at``.

    Both positions come from the scan's hidden ``_metadata`` column, so they are
    the row's place in its file however the file is split into tasks.
    """
    payload = [F.col(f"`{c}`") for c in df.columns if c not in LINEAGE]
    return df.select(
        relative_file(df.sparkSession, root).alias("source_file"),
        (F.col("_metadata.row_index") + 1).cast("long").alias("source_row_number"),
        _ts_literal(loaded_at).alias("loaded_at"),
        *payload,
    )


# What Spark or Parquet say of a file that is not, or no longer, a Parquet file.
_NOT_PARQUET = ("not a Parquet file", "magic number", "UNABLE_TO_INFER_SCHEMA", "TProtocolException", "corrupt")


def _file_schema(spark: SparkSession, path: str, tries: int = 3) -> T.StructType | None:
    """The file's schema, or None if its footer is damaged.

    Any other error, such as a timeout or a missing permission, is tried again and
    then raised: a good file is never skipped for it.
    """
    for left in reversed(range(tries)):
        try:
            return spark.read.parquet(path).schema
        except Exception as error:
            if any(sign in str(error) for sign in _NOT_PARQUET):
                return None
            if not left:
                raise
    return None


def footer_rows(spark: SparkSession, root: str, files: Sequence[TripFile]) -> DataFrame:
    """``source_file`` and the ``rows`` its footer names, in one job for files of any layout.

    No column is read.  Files without rows or with a damaged footer are left out.
    """
    reader = spark.read.schema("_no_column int").option("ignoreCorruptFiles", "true")
    rows = with_lineage(reader.parquet(*[f.path for f in files]), root)
    return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


# What Spark, Parquet or a codec say of pages whose bytes can't be decoded.
_NOT_DECODED = (
    *_NOT_PARQUET, "could not read page", "ecompress", "ParquetDecodingException", "IllegalArgumentException",
    "IndexOutOfBoundsException", "NegativeArraySizeException", "java.nio.Buffer", "EOFException",
)


def _decoded_rows(schema: T.StructType) -> Column:
    """The number of rows, in a form that needs every column's values."""
    return F.sum(F.xxhash64(*(F.col(f"`{c}`") for c in schema.names)).bitwiseAND(0) + 1)


def _decodes(spark: SparkSession, schema: T.StructType, path: str, tries: int = 3) -> bool:
    """Whether the whole file can be read in one of a few tries; errors that don't come from its content are raised."""
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", "false")
    for left in reversed(range(tries)):
        try:
            reader.parquet(path).agg(_decoded_rows(schema)).collect()
            return True
        except Exception as error:
            said = [line for line in str(error).splitlines() if not line.lstrip().startswith("at ")]
            if not left and not any(sign in line for sign in _NOT_DECODED for line in said):
                raise
    return False


def _damaged(spark: SparkSession, root: str, schema: T.StructType, files: Sequence[TripFile]) -> set[str]:
    """Files whose content can't be decoded.

    One pass over all files finds those with fewer readable rows than their footer
    names.  A passing read error looks the same there, so each of them is read again alone.
    """
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", "true")
    # every column of the file is decoded, also where a file of landed rows has lineage of its own
    whole = reader.parquet(*[f.path for f in files]).withColumn("_file", relative_file(spark, root))
    decoded = whole.groupBy("_file").agg(_decoded_rows(schema).alias("decoded")).withColumnRenamed("_file", "source_file")
    found = footer_rows(spark, root, files).join(decoded, "source_file", "left")
    short = {r[0] for r in found.where(F.coalesce("decoded", F.lit(0)) < F.col("rows")).select("source_file").collect()}
    suspects = [f for f in files if f.relative in short]
    with ThreadPoolExecutor(max_workers=SCHEMA_PROBE_THREADS) as pool:
        whole = list(pool.map(lambda f: _decodes(spark, schema, f.path), suspects))
    return {f.relative for f, good in zip(suspects, whole) if not good}


def read_trip_files(
    spark: SparkSession,
    root: str,
    months: Sequence[str] | None = None,
    loaded_at=None,
) -> tuple[list[DataFrame], list[TripFile], list[TripFile]]:
    """Trip files under ``root`` as landed rows with lineage, one frame per file layout.

    Files are grouped by their Parquet schema, probed concurrently (one small
    footer-reading job per file); each group is read once with its
    explicit schema (so inference never trips over a bad file) and tagged with
    lineage.  The plan grows with the number of layouts, not the number of
    files.  Returns the frames, every listed file, and the files that are damaged:
    those whose footer can't be read, and those whose rows can't all be
    decoded.  None of a damaged file's rows are in the frames, which
    costs one more pass over the files; a read error after that fails the job.
    """
    files = list_trip_files(spark, root, months)
    frames, unreadable = read_files(spark, root, files)
    return [with_lineage(df, root, loaded_at) for df in frames], files, unreadable


def read_files(spark: SparkSession, root: str, files: Sequence[TripFile]) -> tuple[list[DataFrame], list[TripFile]]:
    """The rows of the given files, one frame for each layout, and the files that are damaged, of which no row is read."""
    groups: dict[str, tuple[T.StructType, list[TripFile]]] = {}
    unreadable: list[TripFile] = []
    with ThreadPoolExecutor(max_workers=SCHEMA_PROBE_THREADS) as pool:
        schemas = list(pool.map(lambda f: _file_schema(spark, f.path), files))
    for f, schema in zip(files, schemas):
        if schema is None:
            unreadable.append(f)
            continue
        groups.setdefault(schema.json(), (schema, []))[1].append(f)
    frames = []
    for schema, members in groups.values():
        damaged = _damaged(spark, root, schema, members)
        unreadable += [m for m in members if m.relative in damaged]
        members = [m for m in members if m.relative not in damaged]
        if not members:
            continue
        frames.append(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*[m.path for m in members]))
    return frames, unreadable


def scan_trip_files(
    spark: SparkSession,
    root: str,
    months: Sequence[str] | None = None,
    loaded_at=None,
) -> LandingScan:
    """Read trip files under ``root`` into raw rows, skipping and reporting unreadable files."""
    frames, files, unreadable = read_trip_files(spark, root, months, loaded_at)
    raw = land_frames(frames) if frames else spark.createDataFrame([], RAW_SCHEMA)
    return LandingScan(raw=raw, files=files, unreadable=unreadable, schema_groups=len(frames))


def load_report(scan: LandingScan) -> DataFrame:
    """One row per listed file: ``source_file``, ``loaded`` and ``rows_loaded``.

    Row counts come from one aggregation of the raw rows by file; the file list
    itself is the driver's listing, one small row per file.
    """
    spark = scan.raw.sparkSession
    bad = {f.relative for f in scan.unreadable}
    listing = spark.createDataFrame(
        [(f.relative, f.relative not in bad) for f in scan.files],
        "source_file string, readable boolean",
    )
    counts = scan.raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    joined = listing.join(counts, "source_file", "left")
    return joined.select(
        "source_file",
        F.col("readable").alias("loaded"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows_loaded"),
    )


def load_tolerant(spark: SparkSession, root: str, months: Sequence[str] | None = None, loaded_at=None) -> tuple[DataFrame, DataFrame]:
    """Raw rows of every readable trip file under ``root`` and a per-file load report.

    The report has one row per file: ``source_file``, ``loaded`` and
    ``rows_loaded``; an unreadable file is listed with ``loaded`` false and
    never stops the others.
    """
    scan = scan_trip_files(spark, root, months, loaded_at)
    return scan.raw, load_report(scan)
