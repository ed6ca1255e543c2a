"""The trips that each load adds or changes, for users who follow the fact without reading it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.schemas import LINEAGE, STAGED_COLUMNS

#: Fields whose changes count: those of staged trips that the fact keeps.
FEED_FIELDS = tuple(c for c in STAGED_COLUMNS if c not in ("trip_id", "store_and_fwd_flag", *LINEAGE))


def load_changes(staged: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row for each load and trip that the load adds (``insert``) or changes (``update``).

    A trip is compared with its newest earlier version, in ``staged`` or in ``known``: feed rows of
    earlier loads.  ``changed_fields`` names what differs, in ascending order, and is empty for an
    insert.  NULL equals NULL; a version with equal fields gives no row.
    """
    columns = ["trip_id", *FEED_FIELDS, *LINEAGE]
    trips = staged.select(*columns, F.lit(True).alias("_new"))
    if known is not None:
        trips = trips.unionByName(known.select(*columns, F.lit(False).alias("_new")))
    # one shuffle brings a trip's versions together, both to drop repeats and to compare them
    trips = trips.repartition("trip_id").dropDuplicates(["trip_id", "loaded_at"])
    before = F.lag(F.struct(*FEED_FIELDS)).over(Window.partitionBy("trip_id").orderBy("loaded_at"))
    trips = trips.withColumn("_before", before)
    differing = [F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in sorted(FEED_FIELDS)]
    first = F.col("_before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    found = trips.withColumns({"change": F.when(first, "insert").otherwise("update"), "changed_fields": changed})
    kept = found.where(F.col("_new") & (first | (F.size("changed_fields") > 0)))
    return kept.select("loaded_at", "trip_id", "change", "changed_fields", *FEED_FIELDS, "source_file", "source_row_number")
