"""What arrived and whether to trust it: the quality of each delivered file, and times for which a vendor sent nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import hours_between
from tripmart.operators.staging import rejection_reason

#: A landing of one file; either part may be NULL.
DELIVERY = ("source_file", "loaded_at")


def delivery_quality(typed: DataFrame, max_share: float) -> DataFrame:
    """Per delivery: its rows, those that staging rejects, and whether their share is low enough to load it."""
    counts = typed.groupBy(*DELIVERY).agg(F.count("*").alias("raw_rows"), F.count(rejection_reason()).alias("rejected_rows"))
    share = F.col("rejected_rows") / F.col("raw_rows")
    return counts.select("*", share.alias("rejected_share"), (share <= max_share).alias("accepted"))


def of_deliveries(rows: DataFrame, deliveries: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows that belong to one of the deliveries, or with ``left_anti`` to none."""
    chosen = deliveries.select(*[F.col(c).alias(f"_{c}") for c in DELIVERY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DELIVERY]
    return rows.join(chosen, same, how)


def vendor_delivery_gaps(trips: DataFrame, start: str, end: str, min_gap: dt.timedelta) -> DataFrame:
    """Stretches of over ``min_gap`` between ``start`` and ``end`` in which a vendor has no pickup.

    A vendor whose trips all lie outside the period has one gap, the whole period; trips without a vendor
    count as one vendor.  Neighbours are first looked for within each day, and only a day's first and last pickup and
    the edges of its gaps go on to the vendor's own window, so a vendor with most of the trips fills no single task.
    """
    start, end, gap = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"), F.lit(min_gap)
    at = F.col("pickup_at")
    times = trips.select("vendor_id", F.when((at >= start) & (at < end), at).otherwise(start).alias("at")).distinct()
    day = Window.partitionBy("vendor_id", F.to_date("at")).orderBy("at")
    times = times.select("*", F.lag("at").over(day).alias("before"), F.lead("at").over(day).alias("after"))
    opens = F.coalesce(F.col("after") - F.col("at") > gap, F.lit(True))
    closes = F.coalesce(F.col("at") - F.col("before") > gap, F.lit(True))
    edges = times.select("vendor_id", "at", opens.alias("opens"), closes.alias("closes")).where("opens or closes")
    vendor = Window.partitionBy("vendor_id").orderBy("at")
    edges = edges.select("*", F.lag("at").over(vendor).alias("before"), F.lead("at", 1).over(vendor).alias("after"))
    gaps = edges.select("vendor_id", F.inline(F.array(
        F.struct(F.when(F.col("before").isNull(), start).alias("gap_start"), F.col("at").alias("gap_end")),
        F.struct(F.when(F.col("opens"), F.col("at")).alias("gap_start"), F.coalesce("after", end).alias("gap_end")),
    )))
    return gaps.where(F.col("gap_end") - F.col("gap_start") > gap).select("*", hours_between("gap_start", "gap_end").alias("gap_hours"))
