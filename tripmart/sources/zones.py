"""The zone lookup: one row per taxi zone, read with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import ZONE_SEED_SCHEMA


def load_zone_seed(spark: SparkSession, path: str) -> DataFrame:
    """The zone CSV seed: header row, quoted fields, CRLF line ends.

    The literals 'Unknown' and 'N/A' are values, never NULL; nothing is trimmed.
    """
    return (
        spark.read.schema(ZONE_SEED_SCHEMA)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_zone_files(files: DataFrame) -> DataFrame:
    """One row per zone line of every delivered lookup file, fields exactly as written.

    ``files`` holds each file's name, delivery time and whole CSV text.  A file listed twice
    counts once; lines repeated within a file stay repeated.
    """
    lines = F.split("content", "\r?\n")
    lines = files.dropDuplicates(["seed_file"]).select("seed_file", "delivered_at", F.explode(F.slice(lines, F.lit(2), F.size(lines))).alias("line"))
    fields = F.from_csv("line", ZONE_SEED_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " "), {"escape": '"', "mode": "FAILFAST"})
    return lines.where("line <> ''").select("seed_file", "delivered_at", fields.alias("zone")).select("seed_file", "delivered_at", "zone.*")


def newest_zone_file(lines: DataFrame) -> DataFrame:
    """The lookup rows of the latest delivery, the greatest file name on ties."""
    newest = lines.agg(F.max(F.struct("delivered_at", "seed_file")).alias("newest")).select("newest.seed_file")
    return lines.join(newest, "seed_file", "left_semi").select(*ZONE_SEED_SCHEMA.names)


def load_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup stored as Parquet, with the same fixed schema."""
    return spark.read.schema(ZONE_SEED_SCHEMA).parquet(path)
