"""Keep the newest landing of every trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_first() -> tuple[Column, Column]:
    """Newest ``loaded_at`` first, then the greatest ``source_file``."""
    return F.col("loaded_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()


def dedup_latest(df: DataFrame, key: str = "trip_id", order: Sequence[Column] | None = None) -> DataFrame:
    """One row per ``key``: the first under ``order`` (newest ``loaded_at``, then greatest file).

    ``row_number() = 1`` over a window lets Spark plan a partial top-1 per key
    before the shuffle, so at most one row per key and map task crosses the
    network; the key is a hash of the file position, so no partition is hot.
    """
    w = Window.partitionBy(key).orderBy(*(latest_first() if order is None else order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def file_place() -> list[Column]:
    """A row's place among trip files; a ``trip_id`` stands for one place."""
    return [F.coalesce("source_file", F.lit("")), F.col("source_row_number")]


def latest_by_file(staged: DataFrame) -> DataFrame:
    """The same for staged trips, with the rows of a file side by side, as a stored table wants them.

    A ``trip_id`` stands for a file and a row number, so the one shuffle that brings a trip's versions
    together can deal rows out in the order of both.  Neighbouring rows compress well, and each task
    has rows of few files.
    """
    place = file_place()
    w = Window.partitionBy(*place).orderBy(*latest_first())
    ranked = staged.repartitionByRange(*place).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")
