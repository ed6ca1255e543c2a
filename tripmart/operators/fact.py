"""The trip fact: newest version of every staged trip, enriched with zones and measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.dedup import dedup_latest, latest_by_file
from tripmart.operators.enrich import airport_trip, join_zones, ratio_features, time_features
from tripmart.functions.columns import minute_boundaries
from tripmart.schemas import FACT_COLUMNS


def fact_rows(staged: DataFrame, dim: DataFrame, extra_columns: Sequence[str] = (), dedup: bool = True) -> DataFrame:
    """Staged trips to fact rows (36 columns, then ``extra_columns``).

    Keeps one staged row per ``trip_id`` (newest landing), looks both zones up
    in the dimension, and derives the time features, duration, ratios and the
    airport flag in one projection.  ``store_and_fwd_flag`` is dropped.
    """
    trips = dedup_latest(staged) if dedup else staged
    enriched = join_zones(trips, dim)
    derived = {**time_features(), **ratio_features()}
    derived["trip_duration_minutes"] = minute_boundaries("pickup_at", "dropoff_at")
    derived["is_airport_trip"] = airport_trip()
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in FACT_COLUMNS]
    return enriched.select(*cols, *[F.col(c) for c in extra_columns])


def stored_fact_rows(staged: DataFrame, dim: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """:func:`fact_rows` in the order of trip files, to be written without another shuffle."""
    return fact_rows(latest_by_file(staged), dim, extra_columns, dedup=False)
