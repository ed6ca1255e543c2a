"""How much of the fleet is busy: taxis occupied at once in every hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import MICROS_PER_HOUR, hour_floor, micros_of_hour


def occupied_taxis_by_hour(trips: DataFrame) -> DataFrame:
    """Per clock hour with an occupied taxi: trips started, most taxis occupied at one instant, and their mean.

    A trip occupies a taxi from ``pickup_at`` up to, but not including, ``dropoff_at``.  Each trip adds one taxi at its
    start and takes it away at its end.  These changes are summed for each instant, followed within each minute, and
    carried from minute to minute and hour to hour, so a task sorts one minute's instants, however many trips start
    in it.  Only the last step runs in one task: it has a row for each hour of the calendar, not for each trip.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    changes = trips.select(F.inline(F.array(
        F.struct(F.col("pickup_at").alias("at"), one.alias("change"), one.alias("started")),
        F.struct(F.col("dropoff_at").alias("at"), (-one).alias("change"), none.alias("started")),
    )))
    instants = changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    instants = instants.select("*", hour_floor("at").alias("hour"), F.minute("at").alias("minute"), micros_of_hour("at").alias("micros"))
    in_minute = Window.partitionBy("hour", "minute").orderBy("micros")
    minutes = instants.withColumn("occupied", F.sum("change").over(in_minute)).groupBy("hour", "minute").agg(
        F.sum("started").alias("started"),
        F.sum("change").alias("change"),
        F.max("occupied").alias("peak"),
        F.min("micros").alias("first"),
        F.sum(F.col("change") * (F.lit(MICROS_PER_HOUR) - F.col("micros"))).alias("time"),
    )
    earlier_minutes = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    hours = minutes.withColumn("before", F.coalesce(F.sum("change").over(earlier_minutes), none)).groupBy("hour").agg(
        F.sum("started").alias("started"),
        F.sum("change").alias("change"),
        F.max(F.col("before") + F.col("peak")).alias("peak"),
        F.min("first").alias("first"),
        F.sum("time").alias("time"),
    )
    by_hour = Window.orderBy("hour")
    carried = F.coalesce(F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), none)
    hours = hours.select("*", carried.alias("carried"), F.lead("hour").over(by_hour).alias("next"))
    # Taxis carried into an hour count for its peak unless the count changes at its very first instant.
    peak = F.col("carried") + F.when(F.col("first") > 0, F.greatest("peak", none)).otherwise(F.col("peak"))
    changing = F.struct(
        F.col("hour").alias("hour"),
        F.col("started").alias("trips_started"),
        peak.alias("peak_occupied"),
        (F.col("carried") + F.col("time") / MICROS_PER_HOUR).alias("mean_occupied"),
    )
    # Hours in which no trip starts or ends, up to the next one with a change.
    left, step = F.col("carried") + F.col("change"), F.expr("interval 1 hour")
    quiet = F.when((left > 0) & (F.col("hour") + step < F.col("next")), F.sequence(F.col("hour") + step, F.col("next") - step, step))
    unchanged = F.transform(F.coalesce(quiet, F.array().cast("array<timestamp_ntz>")), lambda hour: F.struct(
        hour.alias("hour"), none.alias("trips_started"), left.alias("peak_occupied"), left.cast("double").alias("mean_occupied"),
    ))
    return hours.select(F.inline(F.concat(F.array(changing), unchanged))).where("peak_occupied > 0")
