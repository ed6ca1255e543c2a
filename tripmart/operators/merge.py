"""Merging a new result into a stored table on a key, and following its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def merge_upsert(target: DataFrame, source: DataFrame, key: str = "trip_id") -> DataFrame:
    """Replace target rows whose key the source has, insert new keys, keep the rest.

    The anti-join and the union shuffle once on ``key``; target-only rows are
    carried over unchanged.
    """
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source)


def merge_newest(target: DataFrame, source: DataFrame, key: str = "trip_id") -> DataFrame:
    """Upsert where a stored row yields only to a version at least as new.

    A source row replaces a stored one when its ``loaded_at`` is later, or equal
    with a greater or equal ``source_file``; so merging batches in any order
    gives the same table.  A version keeps all its rows: a trip has several when its
    zone id is listed more than once.
    """
    flagged = target.withColumn("_incoming", F.lit(0)).unionByName(
        source.withColumn("_incoming", F.lit(1))
    )
    order = (
        F.col("loaded_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("_incoming").desc(),
    )
    newest = F.rank().over(Window.partitionBy(key).orderBy(*order))
    return flagged.withColumn("_rank", newest).where(F.col("_rank") == 1).drop("_incoming", "_rank")


def sync_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reshape ``df`` to ``schema``: drop absent columns, add missing ones as NULL, retype the rest."""
    have = set(df.columns)
    cols = [
        (F.col(f"`{f.name}`").cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def add_missing_columns(stored: T.StructType, incoming: T.StructType) -> T.StructType:
    """The stored schema with incoming columns it lacks appended; nothing is dropped."""
    names = {f.name for f in stored.fields}
    return T.StructType(list(stored.fields) + [f for f in incoming.fields if f.name not in names])
