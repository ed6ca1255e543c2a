"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from tripmart.functions.columns import (
    day_name,
    file_month,
    hour_floor,
    hours_between,
    micros_of_hour,
    minute_boundaries,
    round_half_away,
    safe_ratio,
    trip_key,
    year_month,
)

__all__ = [
    "day_name",
    "file_month",
    "hour_floor",
    "hours_between",
    "micros_of_hour",
    "minute_boundaries",
    "round_half_away",
    "safe_ratio",
    "trip_key",
    "year_month",
]
