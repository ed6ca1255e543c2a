"""Cutting a job's lineage: tables written once to the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.session import fresh_dir


def saved(frame: DataFrame, label: str) -> DataFrame:
    """The same rows from a table under ``spark.checkpoint.dir``.

    Later steps neither repeat the work behind ``frame`` nor lose it with an
    executor, and Spark knows the table's size when it plans a join.
    """
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
