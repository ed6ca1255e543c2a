"""The warehouse job: land, stage, merge the fact, rebuild marts, check and summarize.

Every step either publishes a complete new state of its tables or leaves the previous
one: raw, the quarantine and the zone dimension through :class:`~tripmart.sources.store.TableStore`,
the fact and both marts together through :class:`~tripmart.sources.trip_tables.TripTables`.
Staged trips and staged zones are views (lazy DataFrames registered by name).
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators import quality, reports
from tripmart.operators.deliveries import DELIVERY, delivery_quality, of_deliveries
from tripmart.operators.fact import stored_fact_rows
from tripmart.operators.feed import load_changes
from tripmart.operators.merge import add_missing_columns, sync_schema
from tripmart.operators.staging import (
    dim_zones,
    rejected_typed,
    stage_typed,
    stage_zones,
    type_trips,
)
from tripmart.operators.zone_history import zone_history
from tripmart.schemas import LINEAGE
from tripmart.sources.landing import land_frames, month_selector
from tripmart.sources.snapshots import TableState
from tripmart.sources.store import TableStore
from tripmart.sources.trip_tables import DAILY, FACT, HOURLY, TripState, TripTables
from tripmart.sources.zones import newest_zone_file, read_zone_files

log = logging.getLogger(__name__)

RAW = "raw_yellow_taxi_trips"
QUARANTINE = "rejected_trip_rows"
DIM = "dim_zones"
ZONE_SEED = "taxi_zone_seed"
ZONE_HISTORY = "taxi_zone_history"
HELD = "held_trip_deliveries"
FEED = "trip_change_feed"
SUMMARY = "warehouse_summary"
STAGED_TRIPS_VIEW = "stg_yellow_taxi_trips"
STAGED_ZONES_VIEW = "stg_taxi_zones"


class QualityFailure(RuntimeError):
    """Raised when a warehouse run's quality suite has failing checks."""

    def __init__(self, failing: list[str]):
        super().__init__("failing checks: " + ", ".join(failing))
        self.failing = failing


@dataclass
class RefreshResult:
    passed: bool
    failing_checks: list[str]
    checks: DataFrame
    summary: DataFrame  # empty when a check failed
    top_boroughs: DataFrame | None

    def raise_for_failures(self) -> "RefreshResult":
        """Fail the run when any quality check failed."""
        if not self.passed:
            raise QualityFailure(self.failing_checks)
        return self


def rows_of_load(raw: DataFrame, loaded_at: str) -> DataFrame:
    """One load's rows.

    A scan can't skip data by a time without a zone, but it skips that of trip files beyond the load's first and last.
    """
    rows, file = raw.where(F.col("loaded_at") == F.lit(loaded_at).cast("timestamp_ntz")), F.col("source_file")
    first, last = rows.agg(F.min(file), F.max(file)).first()
    return rows.where(file.between(F.lit(first), F.lit(last)) | file.isNull())


class Warehouse:
    """Tables of one warehouse under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str, view_prefix: str = ""):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.trips = TripTables(spark, root)
        self.view_prefix = view_prefix

    # -- raw -------------------------------------------------------------------
    def land_raw(self, raw: DataFrame) -> DataFrame:
        """Replace the raw table with ``raw`` (full refresh), creating it if missing.

        Columns the stored table has and the new rows lack are kept (NULL in the
        new rows); the raw table only ever gains columns.
        """
        stored = self.store.schema(RAW)
        if stored is not None:
            raw = sync_schema(raw, add_missing_columns(stored, raw.schema))
        return self.store.publish(raw, RAW)

    def land_frames(self, frames: Iterable[DataFrame]) -> DataFrame:
        return self.land_raw(land_frames(frames))

    def raw(self) -> DataFrame:
        return self.store.read(RAW)

    # -- zones -----------------------------------------------------------------
    def load_zones(self, seed: DataFrame, airport_zones: Sequence[str] | None = None) -> DataFrame:
        """Stage the zone lookup as a view and publish the zone dimension."""
        staged = self.stage_zones(seed)
        dim = dim_zones(staged) if airport_zones is None else dim_zones(staged, airport_zones)
        return self.store.publish(dim, DIM)

    def stage_zones(self, seed: DataFrame) -> DataFrame:
        """Register the staged zone lookup as a view."""
        staged = stage_zones(seed)
        staged.createOrReplaceTempView(self.view_prefix + STAGED_ZONES_VIEW)
        return staged

    def store_zone_files(self, files: DataFrame) -> DataFrame:
        """Replace the stored zone seed by the newest delivered lookup; returns the lines of every file."""
        lines = read_zone_files(files)
        self.store.publish(newest_zone_file(lines), ZONE_SEED)
        return lines

    def store_zone_history(self, files: DataFrame) -> DataFrame:
        """Replace the stored zone history by the dated versions that the delivered lookups make up."""
        return self.store.publish(zone_history(files), ZONE_HISTORY)

    def dim(self) -> DataFrame:
        return self.store.read(DIM)

    def staged_zones(self) -> DataFrame:
        return self.spark.table(self.view_prefix + STAGED_ZONES_VIEW)

    # -- staging ---------------------------------------------------------------
    def stage(self, typed: DataFrame | None = None, write_quarantine: bool = True) -> DataFrame:
        """Register staged trips as a view and write rejected rows to the quarantine.

        ``typed`` has the typed fields of raw rows, by default those of the raw table.
        """
        typed = type_trips(self.raw()) if typed is None else typed
        staged = stage_typed(typed)
        staged.createOrReplaceTempView(self.view_prefix + STAGED_TRIPS_VIEW)
        if write_quarantine:
            self.store.publish(rejected_typed(typed), QUARANTINE)
        return staged

    def staged_trips(self) -> DataFrame:
        return self.spark.table(self.view_prefix + STAGED_TRIPS_VIEW)

    # -- fact ------------------------------------------------------------------
    def merge_fact(self, rows: DataFrame) -> DataFrame:
        """Merge fact rows on ``trip_id``; the stored table follows the rows' columns.

        The first run creates the table.  Matching rows are replaced, new keys
        inserted and target-only rows kept; marts that exist follow in the same change.
        """
        return self.trips.merge(rows).fact()

    def build_fact(self, staged: DataFrame | None = None, dim: DataFrame | None = None) -> DataFrame:
        staged = self.staged_trips() if staged is None else staged
        dim = self.dim() if dim is None else dim
        return self.merge_fact(stored_fact_rows(staged, dim))

    def state(self) -> TripState:
        """The fact and both marts as they are now; what is read from it later merges don't change."""
        return self.trips.state()

    def fact(self) -> DataFrame:
        return self.state().fact()

    def open_loads(self, raw: DataFrame) -> list[str]:
        """The landing times in ``raw`` that are neither merged nor undone, in order."""
        state = self.state()
        loads = [r[0].isoformat(sep=" ") for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
        return [x for x in loads if x not in state.note("loads") | state.note("undone")]

    def merge_load(self, raw: DataFrame, loaded_at: str, dim: DataFrame | None = None) -> TripState:
        """Merge one load's raw rows into the fact and the marts and note the load as merged, in one change."""
        dim = self.dim() if dim is None else dim
        batch = rows_of_load(raw, loaded_at)
        notes = {"loads": self.state().note("loads") | {loaded_at}}
        return self.trips.merge(stored_fact_rows(stage_typed(type_trips(batch)), dim), notes=notes)

    def merge_loads(self, raw: DataFrame, dim: DataFrame | None = None) -> DataFrame:
        """Merge raw rows into the fact one load (``loaded_at``) at a time, in load order.

        A restarted run goes on at the first load that isn't noted as merged, so no row is
        lost or doubled.  Undone loads stay out.  The driver holds only the list of load times.
        """
        for loaded_at in self.open_loads(raw):
            self.merge_load(raw, loaded_at, dim)
        return self.fact()

    def merge_checked(self, raw: DataFrame, max_share: float, dim: DataFrame | None = None) -> DataFrame:
        """Merge the raw rows of good deliveries and hold back whole those of which staging rejects over ``max_share``.

        All deliveries are judged before a row is merged.  Held ones, valid rows included, wait in a table of their own for
        :meth:`release`.  Returns the verdict on each delivery, with the trips that the fact now has from it.
        """
        dim = self.dim() if dim is None else dim
        judged = self.store.publish(delivery_quality(type_trips(raw), max_share), "judged_trip_deliveries")
        held = of_deliveries(raw, judged.where("not accepted"))
        if self.store.exists(HELD):  # deliveries that aren't judged anew stay held
            held = held.unionByName(of_deliveries(self.held(), judged, "left_anti"))
        self.store.publish(held, HELD)
        good = of_deliveries(raw, judged.where("accepted"))
        fact = self.trips.merge(stored_fact_rows(stage_typed(type_trips(good)), dim), newest=True).fact()
        trips = fact.groupBy(*[F.col(c).alias(f"_{c}") for c in DELIVERY]).agg(F.count_distinct("trip_id").alias("trips"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DELIVERY]
        return judged.join(trips, same, "left").select(*judged.columns, F.coalesce("trips", F.lit(0)).cast("bigint").alias("fact_trips"))

    def held(self) -> DataFrame:
        """Raw rows of the deliveries that were held back."""
        return self.store.read(HELD)

    def release(self, source_file: str, dim: DataFrame | None = None) -> TripState:
        """Merge a file that was held back after all, where the fact has no newer landing of its trips."""
        dim = self.dim() if dim is None else dim
        chosen = F.col("source_file").eqNullSafe(F.lit(source_file))
        state = self.trips.merge(stored_fact_rows(stage_typed(type_trips(self.held().where(chosen))), dim), newest=True)
        self.store.publish(self.held().where(~chosen), HELD)
        return state

    def undo_load(self, raw: DataFrame, loaded_at: str, dim: DataFrame | None = None) -> DataFrame:
        """Take a load back out of the fact and the marts, restoring the trip versions that it replaced from ``raw``.

        Returns one row for each trip that the fact held from that load; later merges leave the load out.
        """
        dim = self.dim() if dim is None else dim
        left_out = [F.lit(x).cast("timestamp_ntz") for x in sorted(self.state().note("undone") | {loaded_at})]
        undone = self.fact().where(F.col("loaded_at") == F.lit(loaded_at).cast("timestamp_ntz"))
        undone, file = undone.select(*LINEAGE[:2]).persist(StorageLevel.MEMORY_AND_DISK), F.col("source_file")
        try:
            first, last = undone.agg(F.min(file), F.max(file)).first()  # a scan skips trip files beyond these
            others = raw.where(~F.col("loaded_at").isin(left_out) & file.between(F.lit(first), F.lit(last)))
            others = others.join(undone, list(LINEAGE[:2]), "left_semi").select(*raw.columns)
            return self.trips.undo(loaded_at, stored_fact_rows(stage_typed(type_trips(others)), dim))
        finally:
            undone.unpersist()

    def backfill(self, raw: DataFrame, months: Sequence[str] | None = None, dim: DataFrame | None = None) -> DataFrame:
        """Reprocess the raw rows of the files of ``months`` and merge them into the fact.

        Files are chosen by the month in their name; other months' fact rows stay.
        """
        dim = self.dim() if dim is None else dim
        chosen = raw.where(month_selector(months))
        return self.merge_fact(stored_fact_rows(stage_typed(type_trips(chosen)), dim))

    def append_changes(self, raw: DataFrame) -> DataFrame:
        """Append to the change feed what the loads in ``raw`` add or change that it doesn't cover yet; returns the whole feed.

        Loads must come in the order of their landing times.  A feed row is written once, and only trips
        of the new loads are looked up among the earlier rows.
        """
        tables = self.trips.tables
        before = tables.latest()
        covered, held = set(before.notes.get("feed_loads", ())), before.tables.get(FEED)
        loads = {r[0].isoformat(sep=" ") for r in raw.select("loaded_at").distinct().collect()} - covered
        staged = stage_typed(type_trips(raw.where(F.col("loaded_at").isin([F.lit(x).cast("timestamp_ntz") for x in sorted(loads)]))))
        known = None
        if held is not None:
            newest = Window.partitionBy("trip_id").orderBy(F.col("loaded_at").desc())
            known = tables.read(held).join(staged.select("trip_id"), "trip_id", "left_semi")
            known = known.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")
        changes = load_changes(staged, known)
        held = held or TableState.of(changes.schema)
        parts = tables.write(changes, FEED, held, before.version + 1)
        after = tables.commit(before, {FEED: replace(held, parts=(*held.parts, *parts))}, {"feed_loads": covered | loads})
        return tables.read(after.tables[FEED])

    # -- marts -----------------------------------------------------------------
    def rebuild_marts(self) -> tuple[DataFrame, DataFrame]:
        """Fully replace both marts from the fact; merges keep them current from then on."""
        state = self.trips.rebuild_marts()
        return state.daily(), state.hourly()

    def daily(self) -> DataFrame:
        return self.state().daily()

    def hourly(self) -> DataFrame:
        return self.state().hourly()

    # -- names for SQL -----------------------------------------------------------
    def publish_names(self) -> dict[str, tuple[str, DataFrame]]:
        """Give SQL users the stored tables by name, beside the staged views; returns what the names hold.

        Tables are external copies with their own columns only, which merges leave alone; dropping a name leaves
        its files.  Publish again after a refresh.  A managed table of the same name is never replaced.
        """
        catalog, found = self.spark.catalog, {}
        for view in (STAGED_TRIPS_VIEW, STAGED_ZONES_VIEW):
            found[view] = ("view", self.spark.table(self.view_prefix + view))
        for name, table in {DIM: self.dim(), FACT: self.fact(), DAILY: self.daily(), HOURLY: self.hourly()}.items():
            self.store.publish(table, f"named_{name}")
            if catalog.tableExists(name):
                if catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(f"{name} is already the name of a table that this warehouse did not publish")
                self.spark.sql(f"DROP TABLE {name}")
            catalog.createTable(name, self.store.current_path(f"named_{name}"), "parquet")
            found[name] = ("table", self.spark.table(name))
        return found

    # -- checks and summary ----------------------------------------------------
    def check_tables(self) -> dict[str, DataFrame]:
        return {
            "staged_trips": self.staged_trips(),
            "staged_zones": self.staged_zones(),
            "zone_dimension": self.dim(),
            "trip_fact": self.fact(),
            "daily_revenue": self.daily(),
            "hourly_demand": self.hourly(),
        }

    def run_checks(self) -> DataFrame:
        return quality.quality_report(self.check_tables(), self.dim())

    def table_row_counts(self) -> DataFrame:
        return reports.table_row_counts(
            {RAW: self.raw(), FACT: self.fact(), DAILY: self.daily(), HOURLY: self.hourly()}
        )

    def summary(self) -> DataFrame:
        return reports.warehouse_summary(self.raw(), self.fact(), self.daily(), self.hourly())

    # -- whole refresh -----------------------------------------------------------
    def refresh(self, trip_frames: Iterable[DataFrame], zone_seed: DataFrame) -> RefreshResult:
        """Land, load zones, stage, merge the fact, rebuild marts, check, summarize.

        Marts are published before the checks run.  If any check fails the
        summary is empty and the failing checks are named; tables written so far
        stay.
        """
        self.land_frames(trip_frames)
        self.load_zones(zone_seed)
        self.stage()
        self.build_fact()
        self.rebuild_marts()
        checks = self.run_checks().cache()
        failing = [
            f"{r['model']}.{r['column_name']}.{r['check_name']}"
            for r in checks.where(~F.col("passed")).collect()
        ]
        if failing:
            log.error("warehouse refresh failed %d checks: %s", len(failing), ", ".join(failing))
            empty = self.spark.createDataFrame([], T.StructType([
                T.StructField("metric", T.StringType()), T.StructField("value", T.StringType())
            ]))
            return RefreshResult(False, failing, checks, empty, None)
        summary = self.summary()
        top = reports.top_boroughs(self.fact())
        for row in top.collect():
            log.info("top pickup borough %s: %d trips, %.2f revenue", row[0], row[1], row[2] or 0.0)
        return RefreshResult(True, [], checks, summary, top)


def run_pipeline(
    spark: SparkSession,
    landing_root: str,
    zone_seed: str,
    out: str,
    months: Sequence[str] | None = None,
    loaded_at=None,
) -> RefreshResult:
    """Trip files and the zone seed to tested marts and a summary, in one call.

    Reads every trip file under ``landing_root`` (or only ``months``), one
    frame per file layout with lineage, skips unreadable files, loads the zone
    CSV seed, and runs :meth:`Warehouse.refresh` into the warehouse at ``out``.
    """
    from tripmart.sources.landing import read_trip_files
    from tripmart.sources.zones import load_zone_seed

    frames, files, unreadable = read_trip_files(spark, landing_root, months, loaded_at)
    for f in unreadable:
        log.warning("skipped unreadable trip file %s", f.relative)
    if not frames:
        raise FileNotFoundError(f"no readable trip files under {landing_root}")
    return Warehouse(spark, out).refresh(frames, load_zone_seed(spark, zone_seed))
