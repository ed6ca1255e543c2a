"""Wall-clock time, surrogate keys, safe ratios and rounding as Column expressions.

Timestamps in the warehouse are ``timestamp_ntz``: wall-clock values that must
never move with the session time zone or with daylight saving.  Spark's
``date_trunc`` returns a zoned timestamp, so hours are rebuilt from their parts
with ``make_timestamp_ntz`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that precedes a file's month in landed trip file names.
FILE_MONTH_MARKER = "yellow_tripdata_"
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts: Column | str) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` falls in (minutes and below set to zero)."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_name(ts: Column | str) -> Column:
    """Three-letter English weekday name, 'Mon' to 'Sun'."""
    return F.dayname(_col(ts))


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Number of minute boundaries crossed between two wall-clock timestamps.

    Seconds are ignored: 10:00:59 to 10:01:01 is 1, 10:00:01 to 10:00:59 is 0.
    """
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    minute_of_day_end = F.hour(end) * 60 + F.minute(end)
    minute_of_day_start = F.hour(start) * 60 + F.minute(start)
    return days * 1440 + (minute_of_day_end - minute_of_day_start).cast("long")


def trip_key(source_file: Column | str, source_row_number: Column | str) -> Column:
    """Lower-case hex MD5 of ``source_file | source_row_number``; a NULL part is empty text."""
    return F.md5(
        F.concat(
            F.coalesce(_col(source_file), F.lit("")),
            F.lit("|"),
            F.coalesce(_col(source_row_number).cast("string"), F.lit("")),
        )
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is 0 or either side NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_away(x: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(_col(x), places)


def year_month(d: Column | str) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")


def file_month(source_file: Column | str) -> Column:
    """The 'YYYY-MM' that follows ``yellow_tripdata_`` in a path's base name, else NULL."""
    base = F.substring_index(_col(source_file), "/", -1)
    month = F.regexp_extract(base, FILE_MONTH_MARKER + r"(\d{4}-\d{2})", 1)
    return F.when(month != "", month)


def micros_of_hour(ts: Column | str) -> Column:
    """Microseconds since the wall-clock hour of a ``timestamp_ntz`` began."""
    ts = _col(ts)
    return F.minute(ts) * F.lit(60_000_000).cast("long") + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock time between two ``timestamp_ntz`` values in hours, exact to the microsecond before the division."""
    start, end = _col(start), _col(end)
    hours = F.datediff(F.to_date(end), F.to_date(start)).cast("long") * 24 + F.hour(end) - F.hour(start)
    return (hours * MICROS_PER_HOUR + micros_of_hour(end) - micros_of_hour(start)) / MICROS_PER_HOUR
