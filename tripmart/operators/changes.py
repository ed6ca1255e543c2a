"""What later deliveries change: restated revenue, withdrawn trips, new zone lookups and renamed trip fields."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import round_half_away, trip_key
from tripmart.operators.dedup import dedup_latest
from tripmart.operators.fact import fact_rows
from tripmart.operators.staging import rejection_reason
from tripmart.schemas import LINEAGE, TRIP_FIELDS


def landed_before(cutoff: str) -> "F.Column":
    return F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")


def revenue_restatement(staged: DataFrame, dim: DataFrame, cutoff: str) -> DataFrame:
    """Per pickup date and borough: trips and revenue as reported before ``cutoff`` and as known now.

    A trip is new when no valid version of it was landed before the cutoff, and restated
    when the version reported then had another total.
    """
    earlier = staged.where(landed_before(cutoff))
    reported = dedup_latest(earlier).select("trip_id", F.col("total_amount").alias("_reported"))
    group, zero = ("pickup_date", "pickup_borough"), F.lit(0)
    old = fact_rows(earlier, dim).select(
        *group, F.lit(1).alias("before"), zero.alias("after"), zero.alias("new"), zero.alias("restated"),
        F.col("total_amount").alias("was"), F.lit(0.0).alias("now"),
    )
    new = fact_rows(staged, dim).join(reported, "trip_id", "left").select(
        *group, zero.alias("before"), F.lit(1).alias("after"),
        F.col("_reported").isNull().cast("int").alias("new"),
        F.coalesce(F.col("_reported") != F.col("total_amount"), F.lit(False)).cast("int").alias("restated"),
        F.lit(0.0).alias("was"), F.col("total_amount").alias("now"),
    )
    return old.unionByName(new).groupBy(*group).agg(
        F.sum("before").alias("trips_before"),
        F.sum("after").alias("trips_after"),
        F.sum("new").alias("new_trips"),
        F.sum("restated").alias("restated_trips"),
        round_half_away(F.sum("was")).alias("revenue_before"),
        round_half_away(F.sum("now")).alias("revenue_after"),
        round_half_away(F.sum("now") - F.sum("was")).alias("revenue_change"),
    )


def withdrawn_trips(typed: DataFrame) -> DataFrame:
    """Trips whose newest landing is invalid, so that the fact keeps an older version.

    One aggregation finds both versions of each trip; trips that were never valid are left out.
    """
    rows = typed.select(
        trip_key("source_file", "source_row_number").alias("trip_id"),
        F.struct("loaded_at", rejection_reason().alias("reason"), "total_amount").alias("version"),
    )
    trips = rows.groupBy("trip_id").agg(
        F.max("version").alias("newest"),
        F.max(F.when(F.col("version.reason").isNull(), F.col("version"))).alias("kept"),
    )
    return trips.where("newest.reason is not null and kept is not null").select(
        "trip_id",
        "newest.reason",
        F.col("kept.loaded_at").alias("kept_loaded_at"),
        F.col("newest.loaded_at").alias("newest_loaded_at"),
        F.col("kept.total_amount").alias("kept_total_amount"),
        F.col("newest.total_amount").alias("newest_total_amount"),
    )


def zone_seed_impact(seeds: DataFrame, trips: DataFrame) -> DataFrame:
    """Per delivered zone lookup: the zones it changed against the one before, and the trips they label.

    ``seeds`` has one row per zone line of each file.  Lines of a zone form a set, so
    their order and repeats don't matter.
    """
    files = seeds.select("seed_file", "delivered_at").distinct()  # a handful: one row per delivery
    files = files.withColumn("n", F.row_number().over(Window.orderBy("delivered_at", "seed_file")))
    lines = seeds.join(files.select("seed_file", "n"), "seed_file").groupBy("n", "LocationID").agg(
        F.sort_array(F.collect_set(F.struct("Borough", "Zone", "service_zone"))).alias("lines")
    )
    nothing = F.lit(None).cast(lines.schema["lines"].dataType)
    sides = lines.select("n", "LocationID", F.col("lines").alias("new"), nothing.alias("old")).unionByName(
        lines.select((F.col("n") + 1).alias("n"), "LocationID", nothing.alias("new"), F.col("lines").alias("old"))
    )
    both = sides.groupBy("n", "LocationID").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changed = both.where("n > 1 and not (new <=> old)").join(files.select("seed_file", "n"), "n")
    one, none = F.lit(1), F.lit(0)
    ends = trips.select(F.inline(F.array(
        F.struct(F.col("pickup_location_id").alias("LocationID"), one.alias("p"), none.alias("d"), F.col("total_amount").alias("r")),
        F.struct(F.col("dropoff_location_id").alias("LocationID"), none.alias("p"), one.alias("d"), F.lit(0.0).alias("r")),
    )))
    use = ends.groupBy("LocationID").agg(F.sum("p").alias("p"), F.sum("d").alias("d"), F.sum("r").alias("r"))
    return changed.join(use, "LocationID", "left").select(
        "seed_file", "LocationID", change.alias("change"),
        F.coalesce("p", none).cast("bigint").alias("pickup_trips"),
        F.coalesce("d", none).cast("bigint").alias("dropoff_trips"),
        F.coalesce("r", F.lit(0.0)).alias("pickup_revenue"),
    )


def _file_fields(landed: DataFrame) -> DataFrame:
    types = {f.name: f.dataType.simpleString() for f in landed.schema.fields if f.name not in LINEAGE}
    expected = [name for name, *_ in TRIP_FIELDS]
    missing, unexpected = [n for n in expected if n not in types], [n for n in types if n not in expected]
    respelled = {a: b for a in missing for b in unexpected if a.lower() == b.lower()}
    respelled |= {b: a for a, b in respelled.items()}
    filled = landed.groupBy("source_file").agg(*[F.count(f"`{n}`").alias(f"n{i}") for i, n in enumerate(types)])
    counts = {n: F.col(f"n{i}") for i, n in enumerate(types)}
    rows = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.lit("missing" if name in missing else "unexpected" if name in unexpected else "present").alias("status"),
            F.lit(respelled.get(name)).cast("string").alias("other_spelling"),
            F.lit(types.get(name)).cast("string").alias("data_type"),
            counts.get(name, F.lit(0)).cast("bigint").alias("filled_rows"),
        )
        for name in dict.fromkeys([*expected, *types])
    ]
    return filled.select("source_file", F.inline(F.array(*rows)))


def trip_file_fields(frames: Iterable[DataFrame]) -> DataFrame:
    """Per landed file and field: whether staging expects it, the file has it, and how many rows fill it.

    A renamed field would silently become NULL; ``other_spelling`` names one that differs only in case.
    """
    return reduce(DataFrame.unionByName, map(_file_fields, frames))
