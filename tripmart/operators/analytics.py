"""Analytical questions over the fact and the marts.

Each function is one or two aggregations that Spark combines map-side before
shuffling.  Where a share of a total is needed, the total is a window over the
already-aggregated groups (a handful of rows per code, zone or borough), never
over trip rows.  Ranking windows partition by a key and, for top-k, keep only
the first rows of each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import file_month, safe_ratio, year_month
from tripmart.operators.staging import valid_trip
from tripmart.schemas import DEFAULT_AIRPORT_ZONES

ZONE_GROUP = ("pickup_borough", "pickup_zone")

# Relative rank error of approximate quantiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of approximate distinct counts.
DISTINCT_RSD = 0.01

# Components that make up a trip's total, in summing order.
CHARGE_COMPONENTS = (
    "fare_amount",
    "extra_amount",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Trip fields that identify a trip's content, apart from its file position.
CONTENT_FIELDS = (
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "payment_type",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "extra_amount",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)


def money_order_key(c: str) -> Column:
    """A dollar sum as a sort key, rounded to 1e-6.

    Money sums are whole cents, but a double sum carries rounding noise that
    depends on the order rows were added; two groups with the same revenue must
    compare equal, so ranks and ties are decided on the rounded value.
    """
    return F.round(F.col(c), 6)


def _ties(*keys: str) -> list[Column]:
    return [F.col(k).asc_nulls_last() for k in keys]


def _share_of_all(count_col: str) -> Column:
    """``count_col`` over its sum across all (already aggregated) rows."""
    return safe_ratio(count_col, F.sum(count_col).over(Window.partitionBy()))


def borough_comparison(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("tip_pct_of_fare").alias("avg_tip_pct_of_fare"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


def payment_type_comparison(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.avg(F.when(F.col("tip_amount") > 0, 1.0).otherwise(0.0)).alias("tipped_share"),
        F.avg("tip_pct_of_fare").alias("avg_tip_pct_of_fare"),
    )
    return agg.select(
        "payment_type",
        "trip_count",
        _share_of_all("trip_count").alias("trip_share"),
        "avg_total_amount",
        "avg_tip_amount",
        "tipped_share",
        "avg_tip_pct_of_fare",
    )


def zone_revenue_rank(daily: DataFrame) -> DataFrame:
    """Every (borough, zone name) group ranked by revenue overall and within its borough.

    The groups are bounded by the zone lookup, so the overall ranking window
    sorts a few hundred rows.
    """
    agg = daily.groupBy(*ZONE_GROUP).agg(
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("trip_count").cast("bigint").alias("trip_count"),
    )
    by_revenue = money_order_key("gross_revenue").desc_nulls_last()
    return agg.select(
        *ZONE_GROUP,
        "gross_revenue",
        "trip_count",
        F.rank().over(Window.orderBy(by_revenue)).cast("int").alias("revenue_rank"),
        F.rank().over(Window.partitionBy("pickup_borough").orderBy(by_revenue)).cast("int").alias("borough_rank"),
    )


def unusual_tip_zones(fact: DataFrame, min_trips: int = 100, k: int = 20) -> DataFrame:
    card = fact.where((F.col("payment_type") == 1) & F.col("tip_pct_of_fare").isNotNull())
    agg = card.groupBy(*ZONE_GROUP).agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.sum("tip_pct_of_fare").alias("_tip_sum"),
        F.avg("tip_pct_of_fare").alias("avg_tip_pct_of_fare"),
    )
    everyone = Window.partitionBy()
    overall = F.sum("_tip_sum").over(everyone) / F.sum("card_trips").over(everyone)
    scored = agg.withColumn("overall_tip_pct", overall).withColumn(
        "tip_lift", safe_ratio("avg_tip_pct_of_fare", "overall_tip_pct")
    )
    return (
        scored.where(F.col("card_trips") >= min_trips)
        .orderBy(F.col("avg_tip_pct_of_fare").desc_nulls_last(), *_ties(*ZONE_GROUP))
        .limit(k)
        .select(*ZONE_GROUP, "card_trips", "avg_tip_pct_of_fare", "overall_tip_pct", "tip_lift")
    )


def long_trip_zones(fact: DataFrame, long_minutes: int = 60, min_trips: int = 100, k: int = 20) -> DataFrame:
    agg = fact.groupBy(*ZONE_GROUP).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("trip_duration_minutes") > long_minutes).alias("long_trips"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )
    agg = agg.withColumn("long_share", safe_ratio("long_trips", "trip_count"))
    return (
        agg.where(F.col("trip_count") >= min_trips)
        .orderBy(F.col("long_share").desc_nulls_last(), *_ties(*ZONE_GROUP))
        .limit(k)
        .select(*ZONE_GROUP, "trip_count", "long_trips", "long_share", "avg_trip_duration_minutes")
    )


def airport_corridor_flows(fact: DataFrame, airport_zones: Sequence[str] = DEFAULT_AIRPORT_ZONES) -> DataFrame:
    """Trips from each airport to each borough and from each borough to each airport.

    A trip contributes one row per airport end (two for airport to airport),
    produced by one ``inline`` over at most two structs per trip.
    """
    names = list(airport_zones)

    def leg(direction: str, airport: str, other: str) -> Column:
        return F.struct(
            F.lit(direction).alias("direction"),
            F.col(airport).alias("airport_zone"),
            F.col(other).alias("other_borough"),
        )

    legs = F.filter(
        F.array(
            F.when(F.col("pickup_zone").isin(names), leg("from", "pickup_zone", "dropoff_borough")),
            F.when(F.col("dropoff_zone").isin(names), leg("to", "dropoff_zone", "pickup_borough")),
        ),
        lambda x: x.isNotNull(),
    )
    exploded = fact.where(F.col("pickup_zone").isin(names) | F.col("dropoff_zone").isin(names)).select(
        F.inline(legs), "total_amount", "trip_duration_minutes", "trip_distance"
    )
    return exploded.groupBy("direction", "airport_zone", "other_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("gross_revenue"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


def weekday_demand_profile(fact: DataFrame) -> DataFrame:
    """Per weekday: trips, active dates, mean trips per active date and revenue.

    Dates are counted from a per-(weekday, date) pre-aggregate, so the distinct
    count never holds trip rows.
    """
    per_day = fact.groupBy("pickup_day_name", "pickup_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")
    )
    agg = per_day.groupBy("pickup_day_name").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.count(F.lit(1)).cast("bigint").alias("active_days"),
        F.sum("rev").alias("gross_revenue"),
    )
    return agg.select(
        "pickup_day_name", "trips", "active_days", safe_ratio("trips", "active_days").alias("avg_trips_per_day"), "gross_revenue"
    )


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("gross_revenue"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )


def zone_pair_top_routes(fact: DataFrame, routes: int = 3) -> DataFrame:
    """Each pickup zone id's dropoff zones with most trips, and their share of its revenue.

    Trips are counted per pair before anything is ranked.  Ties go to the smaller dropoff id, NULL last.
    """
    pairs = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("gross_revenue")
    )
    zone = Window.partitionBy("pickup_location_id")
    order = zone.orderBy(F.col("trips").desc(), F.col("dropoff_location_id").asc_nulls_last())
    ranked = pairs.withColumn("route_rank", F.row_number().over(order)).withColumn("_all", F.sum("gross_revenue").over(zone))
    return ranked.where(F.col("route_rank") <= routes).select(
        "pickup_location_id",
        "route_rank",
        "dropoff_location_id",
        "trips",
        "gross_revenue",
        safe_ratio("gross_revenue", "_all").alias("revenue_share"),
    )


def peak_hour_by_zone(hourly: DataFrame) -> DataFrame:
    """Each pickup zone id's busiest hour of day (smallest hour on ties) and its share."""
    per_hour = hourly.groupBy("pickup_location_id", "pickup_hour_of_day").agg(
        F.sum("trip_count").cast("bigint").alias("trips")
    )
    zone = Window.partitionBy("pickup_location_id")
    ranked = per_hour.select(
        "*",
        F.row_number().over(zone.orderBy(F.col("trips").desc(), F.col("pickup_hour_of_day").asc())).alias("_rank"),
        F.sum("trips").over(zone).cast("bigint").alias("total_trips"),
    )
    return ranked.where(F.col("_rank") == 1).select(
        "pickup_location_id",
        F.col("pickup_hour_of_day").alias("peak_hour_of_day"),
        F.col("trips").alias("peak_trips"),
        "total_trips",
        safe_ratio("trips", "total_trips").alias("peak_share"),
    )


def monthly_revenue_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy(year_month("pickup_date").alias("pickup_month"), "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("gross_revenue"),
        F.sum("fare_amount").alias("fare_revenue"),
        F.sum("tip_amount").alias("tip_revenue"),
        F.avg("total_amount").alias("avg_total_amount"),
    )


def trip_range_checks(fact: DataFrame, max_minutes: int = 300, max_mph: float = 80.0) -> DataFrame:
    """Counts of fact rows breaking each metric sanity rule, in one pass over the fact."""
    negative = F.lit(False)
    for c in CHARGE_COMPONENTS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    minutes, dist = F.col("trip_duration_minutes"), F.col("trip_distance")
    rules = {
        "negative_charge": negative,
        "zero_distance": dist == 0,
        "zero_duration": minutes == 0,
        "long_duration": minutes > max_minutes,
        "high_speed": (minutes > 0) & (dist / (minutes / 60.0) > max_mph),
    }
    agg = fact.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()],
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("failures"))
            for name in rules
        ]
    )
    return agg.select(F.inline(rows), "_n").select(
        "rule", "failures", safe_ratio("failures", "_n").alias("share")
    )


def component_sum() -> Column:
    total = F.lit(0.0)
    for c in CHARGE_COMPONENTS:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total


def fare_total_mismatches(fact: DataFrame, tolerance: float = 0.005) -> DataFrame:
    comp = fact.select("trip_id", "total_amount", component_sum().alias("component_sum"))
    comp = comp.withColumn("difference", F.col("total_amount") - F.col("component_sum"))
    return comp.where(F.abs("difference") > tolerance)


def mart_reconciliation(fact: DataFrame, daily: DataFrame, hourly: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Trips and revenue of each mart against the fact; four rows."""
    # Three one-row aggregates stacked and folded into one row: no join needed.
    parts = [
        fact.agg(F.lit("fact").alias("_src"), F.count(F.lit(1)).cast("double").alias("_t"), F.sum("total_amount").alias("_r")),
        daily.agg(F.lit("daily").alias("_src"), F.sum("trip_count").cast("double").alias("_t"), F.sum("gross_revenue").alias("_r")),
        hourly.agg(F.lit("hourly").alias("_src"), F.sum("trip_count").cast("double").alias("_t"), F.sum("gross_revenue").alias("_r")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def pick(src: str, c: str) -> Column:
        return F.max(F.when(F.col("_src") == src, F.col(c)))

    one = stacked.agg(
        pick("fact", "_t").alias("trips"), pick("fact", "_r").alias("rev"),
        pick("daily", "_t").alias("d_trips"), pick("daily", "_r").alias("d_rev"),
        pick("hourly", "_t").alias("h_trips"), pick("hourly", "_r").alias("h_rev"),
    )

    def close(a: str, b: str) -> Column:
        diff = F.abs(F.col(a) - F.col(b))
        scale = F.greatest(F.abs(F.col(a)), F.abs(F.col(b)))
        return F.coalesce(diff <= F.lit(rel_tol) * scale, F.col(a).isNull() & F.col(b).isNull())
    def exact(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) == F.col(b), F.col(a).isNull() & F.col(b).isNull())
    rows = F.array(
        F.struct(F.lit("daily_trips").alias("check_name"), F.col("trips").alias("fact_value"), F.col("d_trips").alias("mart_value"), exact("trips", "d_trips").alias("matches")),
        F.struct(F.lit("hourly_trips").alias("check_name"), F.col("trips").alias("fact_value"), F.col("h_trips").alias("mart_value"), exact("trips", "h_trips").alias("matches")),
        F.struct(F.lit("daily_revenue").alias("check_name"), F.col("rev").alias("fact_value"), F.col("d_rev").alias("mart_value"), close("rev", "d_rev").alias("matches")),
        F.struct(F.lit("hourly_revenue").alias("check_name"), F.col("rev").alias("fact_value"), F.col("h_rev").alias("mart_value"), close("rev", "h_rev").alias("matches")),
    )
    return one.select(F.inline(rows))


def duplicate_trip_content(fact: DataFrame) -> DataFrame:
    """Contents recorded at two or more file positions; NULL fields compare equal."""
    groups = fact.groupBy(*CONTENT_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("trip_id").alias("first_trip_id")
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_trip_id", "copies", "pickup_at", "dropoff_at", "pickup_location_id", "total_amount"
    )


def late_arriving_trips(fact: DataFrame) -> DataFrame:
    fm = file_month("source_file")
    pm = year_month("pickup_date")
    out = fact.select("trip_id", "source_file", "pickup_at", fm.alias("file_month"), pm.alias("pickup_month"))
    out = out.where(F.col("file_month").isNotNull() & F.col("pickup_month").isNotNull() & (F.col("file_month") != F.col("pickup_month")))

    def month_index(c: str) -> Column:
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    return out.withColumn("months_late", (month_index("file_month") - month_index("pickup_month")).cast("int"))


def zone_name_collisions(dim: DataFrame) -> DataFrame:
    """(borough, zone) names held by two or more zone ids; the lookup is small and fixed."""
    agg = dim.groupBy("borough", "zone").agg(F.array_sort(F.collect_set("location_id")).alias("location_ids"))
    agg = agg.withColumn("n", F.size("location_ids").cast("int"))
    return agg.where(F.col("n") >= 2)


def unknown_zone_ids(fact: DataFrame, zones: DataFrame, key: str = "LocationID") -> DataFrame:
    known = zones.select(F.col(key).cast("bigint").alias("_known")).distinct()
    parts = []
    for side in ("pickup", "dropoff"):
        col = f"{side}_location_id"
        unmatched = fact.where(F.col(col).isNotNull()).join(known, F.col(col) == F.col("_known"), "left_anti")
        parts.append(
            unmatched.groupBy(F.col(col).alias("location_id")).agg(
                F.count(F.lit(1)).alias("trips"),
                F.min("pickup_date").alias("first_pickup_date"),
                F.max("pickup_date").alias("last_pickup_date"),
            ).select(F.lit(side).alias("side"), "*")
        )
    return parts[0].unionByName(parts[1])


def vendor_daily_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_date", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("gross_revenue"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


def rate_code_mix(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("rate_code_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )
    return agg.select("rate_code_id", "trips", _share_of_all("trips").alias("trip_share"), "avg_total_amount", "avg_trip_distance")


def passenger_count_mix(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount")
    )
    return agg.select("passenger_count", "trips", _share_of_all("trips").alias("trip_share"), "avg_total_amount")


def daily_revenue_by_borough(daily: DataFrame) -> DataFrame:
    return daily.groupBy("pickup_date", "pickup_borough").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        F.sum("airport_trip_count").cast("bigint").alias("airport_trip_count"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("fare_revenue").alias("fare_revenue"),
        F.sum("tip_revenue").alias("tip_revenue"),
    )


def zone_hourly_rank(hourly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest pickup zone ids of every pickup hour."""
    per_zone = hourly.groupBy("pickup_hour", "pickup_location_id").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count")
    )
    w = Window.partitionBy("pickup_hour").orderBy(F.col("trip_count").desc(), F.col("pickup_location_id").asc_nulls_last())
    ranked = per_zone.withColumn("zone_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("zone_rank") <= k).select("pickup_hour", "zone_rank", "pickup_location_id", "trip_count")


def zone_revenue_7day_rolling(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day trips and revenue per zone name, for every date the zone has trips.

    The window orders a zone's mart rows (one per date) by day number, so a
    partition holds at most one row per calendar date.
    """
    day = F.unix_date("pickup_date")
    w = Window.partitionBy(*ZONE_GROUP).orderBy(day).rangeBetween(-(days - 1), 0)
    return daily.select(
        "pickup_date",
        *ZONE_GROUP,
        F.sum("trip_count").over(w).cast("bigint").alias("trips_7d"),
        F.sum("gross_revenue").over(w).alias("revenue_7d"),
    )


def trip_duration_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    dq = F.percentile_approx("trip_duration_minutes", [0.25, 0.5, 0.75, 0.95], accuracy)
    sq = F.percentile_approx("trip_distance", [0.5, 0.95], accuracy)
    agg = fact.groupBy("pickup_borough").agg(
        F.count("trip_duration_minutes").alias("n"), dq.alias("_d"), sq.alias("_s")
    )
    return agg.select(
        "pickup_borough",
        "n",
        *[F.col("_d")[i].cast("bigint").alias(name) for i, name in enumerate(["duration_p25", "duration_p50", "duration_p75", "duration_p95"])],
        F.col("_s")[0].alias("distance_p50"),
        F.col("_s")[1].alias("distance_p95"),
    )


def tip_pct_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    card = fact.where((F.col("payment_type") == 1) & F.col("tip_pct_of_fare").isNotNull())
    q = F.percentile_approx("tip_pct_of_fare", [0.5, 0.9, 0.99], accuracy)
    agg = card.groupBy("pickup_borough").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "pickup_borough", "n", F.col("_q")[0].alias("tip_p50"), F.col("_q")[1].alias("tip_p90"), F.col("_q")[2].alias("tip_p99")
    )


def approx_distinct_zone_pairs_daily(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and an approximate count of distinct (pickup, dropoff) zone pairs per date.

    NULL ids count as a value; the pair carries explicit NULL flags so that a
    NULL on one side never hashes like a NULL on the other.
    """
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    pair = F.struct(pu.isNull(), F.coalesce(pu, F.lit(0)), do.isNull(), F.coalesce(do, F.lit(0)))
    return fact.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("exact_trips"),
        F.approx_count_distinct(pair, rsd).alias("distinct_pairs"),
    )


def file_summary(typed: DataFrame) -> DataFrame:
    """Per (file, landing): rows, valid rows, pickup range and rows off the file's month."""
    month = file_month("source_file")
    pickup = F.col("pickup_at")
    agg = typed.groupBy("source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(valid_trip(), F.lit(False))).alias("valid_rows"),
        F.min(pickup).alias("min_pickup"),
        F.max(pickup).alias("max_pickup"),
        F.count_if(pickup.isNotNull() & month.isNotNull() & (year_month(pickup) != month)).alias("off_month_rows"),
    )
    return agg.select(
        "source_file", "loaded_at", "rows", "valid_rows", "min_pickup", "max_pickup",
        file_month("source_file").alias("file_month"), "off_month_rows",
    )


def hourly_speed_profile(fact: DataFrame) -> DataFrame:
    """Traffic speed by pickup hour of day: trips with a duration, mean and median mph.

    Speed is distance over duration in hours for trips lasting at least one
    minute; it shows how fast traffic moves through the day and is the
    baseline for judging implausible speeds.
    """
    timed = fact.where(F.col("trip_duration_minutes") > 0)
    mph = F.col("trip_distance") / (F.col("trip_duration_minutes") / 60.0)
    return timed.groupBy("pickup_hour_of_day").agg(
        F.count(F.lit(1)).alias("timed_trips"),
        F.avg(mph).alias("avg_mph"),
        F.percentile_approx(mph, 0.5, QUANTILE_ACCURACY).alias("median_mph"),
        F.avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    )


def cash_card_tip_gap(fact: DataFrame) -> DataFrame:
    """Card against cash trips per pickup month and borough.

    Cash tips are not recorded, so the gap between card and cash tip rates
    sizes the unreported tips; fares show whether the two groups ride alike.
    """
    card, cash = F.col("payment_type") == 1, F.col("payment_type") == 2
    paid = fact.where(card | cash)
    return paid.groupBy(year_month("pickup_date").alias("pickup_month"), "pickup_borough").agg(
        F.count_if(card).alias("card_trips"),
        F.count_if(cash).alias("cash_trips"),
        F.avg(F.when(card, F.col("fare_amount"))).alias("card_avg_fare"),
        F.avg(F.when(cash, F.col("fare_amount"))).alias("cash_avg_fare"),
        F.avg(F.when(card, F.col("tip_pct_of_fare"))).alias("card_avg_tip_pct_of_fare"),
        F.avg(F.when(cash, F.col("tip_pct_of_fare"))).alias("cash_avg_tip_pct_of_fare"),
    )
