"""Staging: type raw rows, key them by file position and split valid from rejected.

Fields are read by exact, case-sensitive source name; a field a file lacks is
NULL.  Integer fields read from fractional values round half away from zero
(2.5 gives 3): the value goes through ``decimal(38,0)`` before ``bigint``.
Casts are strict, so a value that does not fit its type fails the read rather
than turning into NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import trip_key
from tripmart.schemas import (
    DEFAULT_AIRPORT_ZONES,
    LINEAGE,
    STAGED_COLUMNS,
    TRIP_FIELDS,
    TYPED_COLUMNS,
)

# Validation rules in the order a rejected row is labelled with the first it breaks.
REJECTION_REASONS = (
    "missing_pickup",
    "missing_dropoff",
    "pickup_not_before_dropoff",
    "distance_out_of_range",
    "total_out_of_range",
)

# Bounds of a valid trip, inclusive.
DISTANCE_RANGE = (0, 100)
TOTAL_RANGE = (0, 1000)


def _variant_field(name: str, staged_type: str) -> Column:
    path = "$['" + name.replace("'", "\\'") + "']"
    if staged_type == "bigint":
        # Read integers as decimal(38,0) so fractional values round half away from zero.
        return F.variant_get("src", path, "decimal(38,0)").cast("bigint")
    return F.variant_get("src", path, staged_type)


def type_trips(raw: DataFrame, extra_fields: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Extract and type the nineteen trip fields from the raw ``src`` variant.

    Each field is read by its exact, case-sensitive source name; a key the row
    lacks gives NULL.  Over a stored raw table Spark pushes these extractions
    into the Parquet scan, reading the variant's shredded typed columns (and
    pushing validation filters down to them) instead of decoding every value.
    ``extra_fields`` adds more (source name, staged name, type) fields after
    the nineteen.  Lineage passes through; nothing is filtered.
    """
    fields = tuple(TRIP_FIELDS) + tuple(extra_fields)
    return raw.select(
        *[_variant_field(src, typ).alias(name) for src, name, typ in fields],
        *[F.col(c) for c in LINEAGE],
    )


def _typed_column(schema: T.StructType, name: str, staged_type: str) -> Column:
    by_name = {f.name: f for f in schema.fields}
    found = by_name.get(name)
    if found is None:
        return F.lit(None).cast(staged_type)
    col = F.col(f"`{name}`")
    if staged_type == "bigint" and isinstance(found.dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
        return col.cast("decimal(38,0)").cast("bigint")
    return col.cast(staged_type)


def type_landed(landed: DataFrame, extra_fields: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """The same typing as :func:`type_trips`, straight from a landed frame of one layout.

    Packing a row into a variant and extracting it again is an identity on
    values, so staging from landed files can skip the round trip: the column
    lookup is resolved once against the file layout and Parquet pruning and
    filter pushdown reach the scan.
    """
    schema = landed.schema
    fields = tuple(TRIP_FIELDS) + tuple(extra_fields)
    return landed.select(
        *[_typed_column(schema, src, typ).alias(name) for src, name, typ in fields],
        F.col("source_file").cast("string").alias("source_file"),
        F.col("source_row_number").cast("bigint").alias("source_row_number"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def type_landed_frames(frames: Iterable[DataFrame], extra_fields=()) -> DataFrame:
    typed = [type_landed(f, extra_fields) for f in frames]
    return reduce(DataFrame.unionByName, typed)


def with_trip_id(typed: DataFrame) -> DataFrame:
    """Prepend ``trip_id``: MD5 of the file path, '|' and the row number."""
    return typed.select(
        trip_key("source_file", "source_row_number").alias("trip_id"), *typed.columns
    )


def valid_trip(pickup="pickup_at", dropoff="dropoff_at", distance="trip_distance", total="total_amount") -> Column:
    """The staging rule: both times present, pickup strictly first, distance and total in range.

    A NULL distance or total fails the rule.
    """
    p, d = F.col(pickup), F.col(dropoff)
    return (
        p.isNotNull()
        & d.isNotNull()
        & (p < d)
        & F.col(distance).between(*DISTANCE_RANGE)
        & F.col(total).between(*TOTAL_RANGE)
    )


def rejection_reason() -> Column:
    """The first rule a typed row breaks, or NULL for a valid row."""
    p, d = F.col("pickup_at"), F.col("dropoff_at")
    dist, tot = F.col("trip_distance"), F.col("total_amount")
    return (
        F.when(p.isNull(), "missing_pickup")
        .when(d.isNull(), "missing_dropoff")
        .when(p >= d, "pickup_not_before_dropoff")
        .when(dist.isNull() | (dist < DISTANCE_RANGE[0]) | (dist > DISTANCE_RANGE[1]), "distance_out_of_range")
        .when(tot.isNull() | (tot < TOTAL_RANGE[0]) | (tot > TOTAL_RANGE[1]), "total_out_of_range")
    )


def filter_valid_trips(df: DataFrame) -> DataFrame:
    return df.where(valid_trip())


def stage_typed(typed: DataFrame) -> DataFrame:
    """Key and validate typed rows into staged trips (23 columns, repeats kept)."""
    extra = [c for c in typed.columns if c not in TYPED_COLUMNS]
    staged = with_trip_id(filter_valid_trips(typed))
    return staged.select(*STAGED_COLUMNS[:-3], *extra, *LINEAGE)


def stage_trips(raw: DataFrame, extra_fields=()) -> DataFrame:
    """Staged trips from the raw table: type, key and validate."""
    return stage_typed(type_trips(raw, extra_fields))


def stage_landed(frames: Iterable[DataFrame], extra_fields=()) -> DataFrame:
    """Staged trips straight from landed frames (see :func:`type_landed`)."""
    return stage_typed(type_landed_frames(frames, extra_fields))


def rejected_typed(typed: DataFrame) -> DataFrame:
    """Typed rows that fail validation, with the first rule each breaks."""
    reason = rejection_reason()
    return typed.where(reason.isNotNull()).select(
        trip_key("source_file", "source_row_number").alias("trip_id"),
        *LINEAGE,
        reason.alias("reason"),
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    return rejected_typed(type_trips(raw))


def stage_zones(seed: DataFrame) -> DataFrame:
    """Rename and cast the four lookup columns; nothing is trimmed or filtered."""
    return seed.select(
        F.col("LocationID").cast("bigint").alias("location_id"),
        F.col("Borough").cast("string").alias("borough"),
        F.col("Zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def dim_zones(staged_zones: DataFrame, airport_zones: Sequence[str] = DEFAULT_AIRPORT_ZONES) -> DataFrame:
    """Add ``is_airport``: the zone name is one of ``airport_zones`` (exact match), never NULL."""
    flag = F.coalesce(F.col("zone").isin(list(airport_zones)), F.lit(False))
    return staged_zones.select("location_id", "borough", "zone", "service_zone", flag.alias("is_airport"))
