"""Data-quality checks: each returns its violations and passes when there are none.

The suite runs the warehouse's 26 checks over staged trips, staged zones, the
zone dimension, the fact and both marts.  Checks on one table share scans: all
NULL counts of a table come from one aggregation, and the fact's relationship
checks ride on the same pass through two broadcast lookups of the zone keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import ACCEPTED_BOROUGHS, ACCEPTED_PAYMENT_TYPES


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (empty text and 0 are not NULL)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` on more than one row, with their row count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values``, with their row count ``n``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``key`` of ``parent``."""
    keys = parent.select(F.col(key).alias("_parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def zone_relationship_violations(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per fact row and side whose non-NULL zone id is not in the dimension."""
    parts = []
    for side in ("pickup", "dropoff"):
        bad = check_relationships(fact, f"{side}_location_id", dim, "location_id")
        parts.append(
            bad.select("trip_id", F.lit(side).alias("side"), F.col(f"{side}_location_id").alias("location_id"))
        )
    return parts[0].unionAll(parts[1])


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null, unique, accepted_values or relationships
    values: tuple = ()


def default_suite() -> list[Check]:
    """The warehouse's 26 checks, in report order."""
    def nn(model: str, *cols: str) -> list[Check]:
        return [Check(model, c, "not_null") for c in cols]

    return [
        *nn("staged_trips", "trip_id", "pickup_at", "dropoff_at", "pickup_location_id", "dropoff_location_id"),
        Check("staged_trips", "payment_type", "accepted_values", ACCEPTED_PAYMENT_TYPES),
        *nn("staged_zones", "location_id", "borough", "zone"),
        Check("staged_zones", "location_id", "unique"),
        *nn("zone_dimension", "location_id"),
        Check("zone_dimension", "location_id", "unique"),
        Check("zone_dimension", "borough", "accepted_values", ACCEPTED_BOROUGHS),
        *nn("trip_fact", "trip_id", "pickup_date", "total_amount", "pickup_location_id", "dropoff_location_id"),
        Check("trip_fact", "trip_id", "unique"),
        Check("trip_fact", "pickup_location_id", "relationships"),
        Check("trip_fact", "dropoff_location_id", "relationships"),
        *nn("daily_revenue", "pickup_date", "trip_count"),
        *nn("hourly_demand", "pickup_hour", "pickup_location_id", "trip_count"),
    ]


REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, _order int"


def _row_counts(df: DataFrame, model: str, checks: list[tuple[int, Check]], dim: DataFrame | None) -> DataFrame:
    """NULL counts and relationship violations of one table in a single pass."""
    source = df
    exprs = []
    for order, chk in checks:
        if chk.kind == "not_null":
            exprs.append(F.count_if(F.col(chk.column).isNull()).alias(f"c{order}"))
        else:  # relationships: look the key up in the dimension
            key = f"_key{order}"
            keys = dim.select(F.col("location_id").alias(key)).distinct()
            source = source.join(keys, F.col(chk.column) == F.col(key), "left")
            exprs.append(F.count_if(F.col(chk.column).isNotNull() & F.col(key).isNull()).alias(f"c{order}"))
    agg = source.agg(*exprs)
    rows = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(chk.column).alias("column_name"),
            F.lit(chk.kind).alias("check_name"),
            F.col(f"c{order}").cast("bigint").alias("failures"),
            F.lit(order).alias("_order"),
        )
        for order, chk in checks
    ]
    return agg.select(F.inline(F.array(*rows)))


def _distinct_count(df: DataFrame, model: str, order: int, chk: Check) -> DataFrame:
    if chk.kind == "unique":
        violations = check_unique(df, chk.column)
    else:
        violations = check_accepted_values(df, chk.column, chk.values)
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"),
        F.lit(chk.column).alias("column_name"),
        F.lit(chk.kind).alias("check_name"),
        "failures",
        F.lit(order).alias("_order"),
    )


def quality_report(tables: Mapping[str, DataFrame], dim: DataFrame, checks: Sequence[Check] | None = None) -> DataFrame:
    """Run ``checks`` (default: the 26-check suite) and report failures per check.

    Columns: model, column_name, check_name, failures, passed (failures = 0).
    """
    checks = list(default_suite() if checks is None else checks)
    parts = []
    by_model: dict[str, list[tuple[int, Check]]] = {}
    for order, chk in enumerate(checks):
        if chk.kind in ("not_null", "relationships"):
            by_model.setdefault(chk.model, []).append((order, chk))
        else:
            parts.append(_distinct_count(tables[chk.model], chk.model, order, chk))
    for model, model_checks in by_model.items():
        parts.append(_row_counts(tables[model], model, model_checks, dim))
    report = reduce(DataFrame.unionByName, parts)
    return report.orderBy("_order").select(
        "model", "column_name", "check_name", "failures", (F.col("failures") == 0).alias("passed")
    )
