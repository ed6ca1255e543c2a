"""Published tables on plain Parquet with an atomic switch.

Each table is a folder of immutable versions plus a small ``_CURRENT`` file
naming the live one.  A new state is written to a fresh version folder and
becomes visible only when the pointer is replaced after the write succeeded,
so a failed job never leaves a half-written table, and a job may read a
table's current version while writing its next one (plain Parquet cannot
overwrite a path that is being read).  Paths go through the Hadoop
``FileSystem`` of the session, so the same code runs on HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTER = "_CURRENT"
#: Half of a stored trip is its key, hex digits that this codec halves.
CODEC = "zstd"


class TableStore:
    """A folder of published tables, addressed by name."""

    def __init__(self, spark: SparkSession, root: str, keep_versions: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this store published in this run, per table, oldest first.
        # Only these are ever removed, and only once ``keep_versions`` newer
        # ones exist, so a reader of the previous version is not cut off.
        self.keep_versions = keep_versions
        self._published: dict[str, list[str]] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- paths ---------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _pointer(self, name: str):
        return self._Path(f"{self.table_dir(name)}/{POINTER}")

    def current_path(self, name: str) -> str | None:
        """The folder holding the live version of ``name``, or None if unpublished."""
        pointer = self._pointer(name)
        if not self._fs.exists(pointer):
            return None
        stream = self._fs.open(pointer)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            version = reader.readLine().strip()
        finally:
            stream.close()
        return f"{self.table_dir(name)}/{version}"

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    # -- read ----------------------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise LookupError(f"table {name!r} has not been published under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def schema(self, name: str) -> T.StructType | None:
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path).schema

    # -- write ---------------------------------------------------------------
    def new_version_path(self, name: str) -> tuple[str, str]:
        version = f"v-{uuid.uuid4().hex}"
        return version, f"{self.table_dir(name)}/{version}"

    def publish(
        self,
        df: DataFrame,
        name: str,
        partition_by: tuple[str, ...] = (),
        sort_within: tuple[str, ...] = (),
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and switch readers to it.

        Returns the published table read back.
        """
        version, path = self.new_version_path(name)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression=CODEC)
        self.switch(name, version)
        self._retire(name, version)
        return self.read(name)

    def _retire(self, name: str, version: str) -> None:
        mine = self._published.setdefault(name, [])
        mine.append(version)
        while len(mine) > self.keep_versions:
            old = mine.pop(0)
            self._fs.delete(self._Path(f"{self.table_dir(name)}/{old}"), True)

    def switch(self, name: str, version: str) -> None:
        """Atomically point ``name`` at ``version``: write a temporary pointer, then rename it."""
        table_dir = self._Path(self.table_dir(name))
        self._fs.mkdirs(table_dir)
        tmp = self._Path(f"{self.table_dir(name)}/.{POINTER}-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(version.encode("utf-8")))
        finally:
            out.close()
        # The two-argument rename of FileContext replaces the old pointer in one step.
        jvm = self.spark.sparkContext._jvm
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration()
        )
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        files.rename(self._fs.makeQualified(tmp), self._fs.makeQualified(self._pointer(name)), options)
