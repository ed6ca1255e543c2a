"""The trip fact and its marts, changed together by every load.

The fact is kept in groups of files by the month in the trip files' names; every
version of a trip comes from the same file, so it stays in one group.  A load into a
month that has trips is appended as changes: a reader takes the newest rows of each
trip, and only the load's own rows are written.  Months whose changes have
grown are compacted.  The marts are kept as sums and counts, to which a load
adds its trips and from which it takes the versions that it replaced.  One snapshot
makes all of this visible at once.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import file_month
from tripmart.operators.dedup import file_place
from tripmart.operators.marts import DAILY_MART, HOURLY_MART, mart_rows, merged_sums, partial_sums
from tripmart.operators.merge import sync_schema
from tripmart.sources.snapshots import ConcurrentChange, Part, Snapshot, SnapshotTables, TableState

log = logging.getLogger(__name__)

FACT = "fct_taxi_trips"
MARTS = {"mart_daily_revenue": DAILY_MART, "agg_hourly_zone_demand": HOURLY_MART}
DAILY, HOURLY = MARTS
#: The group of rows whose file name has no month.
NO_MONTH = "none"
_MONTH = "_month"
#: What files of the fact hold beside its columns: the snapshot a row came with, and whether it removes its trip.
_CHANGE = T.StructType([T.StructField("_order", T.LongType()), T.StructField("_removed", T.BooleanType())])


def month_key(source_file: str = "source_file") -> Column:
    return F.coalesce(file_month(source_file), F.lit(NO_MONTH))


def _as_written(rows: DataFrame, order: int) -> DataFrame:
    """Fact rows with what their files hold beside its columns, and their month."""
    return rows.withColumns({"_order": F.lit(order).cast("bigint"), "_removed": F.lit(False), _MONTH: month_key()})


def split_by_file(rows: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of trip files that ``changes`` has, and those of all others.

    Every version of a trip comes from the same file, so only the first can hold versions of the changed trips.
    """
    files = F.broadcast(changes.select(F.col("source_file").alias("_file")).distinct())  # names only
    changed = F.col("source_file").eqNullSafe(F.col("_file"))
    return rows.join(files, changed, "left_semi"), rows.join(files, changed, "left_anti")


def trip_ids(rows: DataFrame) -> DataFrame:
    """The trips of a load, for joins.

    A scan looks far smaller to Spark than its keys are, which would send those of a large load through the driver.
    """
    return rows.select("trip_id").hint("merge")


def newest_by_file(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The newest rows of each trip, less removed trips, with the rows of a trip file side by side.

    Rows of trip files that ``changes`` doesn't have stay where they are.
    """
    touched, others = split_by_file(rows, changes)
    newest = F.rank().over(Window.partitionBy(*file_place()).orderBy(F.col("_order").desc()))
    versions = touched.repartitionByRange(*file_place()).withColumn("_rank", newest)
    return others.unionByName(versions.where("_rank = 1 and not _removed").drop("_rank"))


class TripState:
    """The fact and the marts as one snapshot has them; later changes don't show."""

    def __init__(self, tables: SnapshotTables, snapshot: Snapshot):
        self._tables, self.snapshot = tables, snapshot

    def has(self, table: str) -> bool:
        return table in self.snapshot.tables

    def _table(self, name: str) -> TableState:
        if name not in self.snapshot.tables:
            raise LookupError(f"table {name!r} has not been built under {self._tables.root}")
        return self.snapshot.tables[name]

    def fact(self, months: Collection[str] | None = None) -> DataFrame:
        """The fact's rows, or those of some months' files; only these months' files are read."""
        table = self._table(FACT)
        parts = [p for p in table.parts if months is None or p.group in months]
        changed = {p.group for p in parts if p.changes}
        found = [self._tables.read(table, [p for p in parts if p.group not in changed])]
        if changed:
            changes = self._tables.read(table, [p for p in parts if p.changes], _CHANGE)
            newest = F.rank().over(Window.partitionBy("trip_id").orderBy(F.col("_order").desc()))
            newest = changes.withColumn("_rank", newest).where("_rank = 1 and not _removed").select(*table.schema.names)
            first = self._tables.read(table, [p for p in parts if p.group in changed and not p.changes])
            touched, others = split_by_file(first.select(*table.schema.names), changes)
            kept = touched.join(trip_ids(changes), "trip_id", "left_anti").select(*table.schema.names)
            found = [*(found if len(changed) < len({p.group for p in parts}) else []), others, kept, newest]
        return reduce(DataFrame.unionByName, found)

    def mart(self, name: str) -> DataFrame:
        table, mart = self._table(name), MARTS[name]
        sums = self._tables.read(table)
        return mart_rows(mart, sums if len(table.parts) == 1 else merged_sums(mart, sums))

    def daily(self) -> DataFrame:
        return self.mart(DAILY)

    def hourly(self) -> DataFrame:
        return self.mart(HOURLY)

    def note(self, name: str) -> set[str]:
        """What writers have recorded under a name, such as the loads merged so far."""
        return set(self.snapshot.notes.get(name, ()))


class TripTables:
    """Writes the fact and the marts under ``root``; ``state`` is for readers.

    Changes of a month are compacted once they reach ``compact_share`` of the size of its other files.
    """

    def __init__(self, spark: SparkSession, root: str, compact_share: float = 0.25):
        self.spark, self.tables, self.compact_share = spark, SnapshotTables(spark, root), compact_share

    def state(self) -> TripState:
        return TripState(self.tables, self.tables.latest())

    # -- fact ------------------------------------------------------------------
    def merge(self, rows: DataFrame, newest: bool = False, notes: Mapping[str, Iterable[str]] | None = None) -> TripState:
        """Merges fact rows on ``trip_id``: matching trips are replaced, new ones added, all others kept.

        With ``newest`` a stored trip yields only to a landing as new as its own, so that the order of
        merges doesn't matter.  The fact takes on the rows' columns.  Marts that exist follow
        in the same change, as do ``notes``.  A merge that was repeated changes nothing.
        """
        before = self.state()
        if not newest or not before.has(FACT):
            return self._merge(before, rows, notes)
        held = rows.persist(StorageLevel.MEMORY_AND_DISK)  # read three times; a lost executor recomputes its part
        try:
            months = [r[0] for r in held.select(month_key()).distinct().collect()]  # a handful
            version = F.struct("loaded_at", "source_file")
            stored = before.fact(months).select("trip_id", version.alias("_stored"))
            later = held.select("trip_id", version.alias("_version")).join(stored, "trip_id").where("_stored > _version")
            return self._merge(before, held.join(later.select("trip_id"), "trip_id", "left_anti").select(*rows.columns), notes)
        finally:
            held.unpersist()

    def _merge(self, before: TripState, rows: DataFrame, notes: Mapping[str, Iterable[str]] | None, removed: DataFrame | None = None) -> TripState:
        order = before.snapshot.version + 1
        table = before.snapshot.tables.get(FACT)
        if table is None:
            table = TableState.of(rows.schema)
        elif any(f.name in rows.columns and rows.schema[f.name].dataType != f.dataType for f in table.schema.fields):
            before = self._retyped(before, rows.schema)
            order, table = before.snapshot.version + 1, before.snapshot.tables[FACT]
        else:
            table = table.with_schema(rows.schema, order)
        rows = rows.withColumn("_removed", F.lit(False))
        if removed is not None:
            rows = rows.unionByName(removed.withColumn("_removed", F.lit(True)), allowMissingColumns=True)
        months = {p.group for p in table.parts}
        keyed = rows.withColumns({"_order": F.lit(order).cast("bigint"), _MONTH: month_key()})
        added = [replace(p, changes=p.group in months) for p in self.tables.write(keyed, FACT, table, order, _MONTH, gather=False)]
        changes = {FACT: replace(table, parts=(*table.parts, *added))}
        if any(before.has(name) for name in MARTS):
            changes |= self._follow(before, table, added, order)
        self.tables.commit(before.snapshot, changes, notes)
        try:
            return self.compact(self.compact_share, rewrite=False)
        except ConcurrentChange:  # the merge itself is done, and a later one will compact
            log.info("left %s uncompacted, as another writer changed it", FACT)
            return self.state()

    def _follow(self, before: TripState, table: TableState, added: list[Part], order: int) -> dict[str, TableState]:
        """The marts with the new rows added and the rows of the same trips taken out."""
        marts = {name: mart for name, mart in MARTS.items() if before.has(name)}
        used = {"is_airport_trip"}.union(*((*mart.keys, *mart.measures) for mart in marts.values()))
        columns = [c for c in table.schema.names if c in used]
        new = self.tables.read(table, added, _CHANGE).where("not _removed").select(*columns)
        changed = [p for p in added if p.changes]
        old = None
        if changed:
            load = self.tables.read(table, changed)
            touched, _ = split_by_file(before.fact({p.group for p in changed}), load)
            old = sync_schema(touched.join(trip_ids(load), "trip_id", "left_semi"), table.schema).select(*columns)
            old = old.persist(StorageLevel.MEMORY_AND_DISK)  # read for each mart
        changes = {}
        try:
            for name, mart in marts.items():
                held = before.snapshot.tables[name]
                sums = partial_sums(mart, new, old)
                changes[name] = replace(held, parts=(*held.parts, *self.tables.write(sums, name, held, order)))
        finally:
            if old is not None:
                old.unpersist()
        return changes

    def _retyped(self, before: TripState, schema: T.StructType) -> TripState:
        """Rewrites the fact with the types of ``schema``, which files of another type can't be read as."""
        order, table = before.snapshot.version + 1, TableState.of(schema)
        parts = self.tables.write(_as_written(sync_schema(before.fact(), schema), order), FACT, table, order, _MONTH)
        return TripState(self.tables, self.tables.commit(before.snapshot, {FACT: replace(table, parts=tuple(parts))}))

    def undo(self, loaded_at: str, others: DataFrame) -> DataFrame:
        """Takes a load out of the fact and the marts; ``others`` has the fact rows of the same trips from all other loads.

        Returns ``trip_id``, ``action`` (``restored`` or ``removed``), ``undone_total_amount``, ``restored_loaded_at`` and
        ``restored_total_amount`` for each trip that the fact held from that load.  The load is noted as ``undone``.
        """
        before = self.state()
        undone = before.fact().where(F.col("loaded_at") == F.lit(loaded_at).cast("timestamp_ntz"))
        notes = {"undone": before.note("undone") | {loaded_at}, "loads": before.note("loads") - {loaded_at}}
        kept = others.persist(StorageLevel.MEMORY_AND_DISK)  # read twice
        try:
            restored = kept.join(undone.select("trip_id"), "trip_id", "left_semi").select(*others.columns)
            gone = undone.join(kept.select("trip_id"), "trip_id", "left_anti").select("trip_id", "source_file", "source_row_number")
            after = self._merge(before, restored, notes, gone.distinct())
        finally:
            kept.unpersist()
        held, _ = split_by_file(after.fact(), undone)
        held = held.select("trip_id", F.col("loaded_at").alias("restored_loaded_at"), F.col("total_amount").alias("restored_total_amount"))
        found = undone.select("trip_id", F.col("total_amount").alias("undone_total_amount")).join(held, "trip_id", "left").distinct()
        action = F.when(F.col("restored_loaded_at").isNull(), "removed").otherwise("restored").alias("action")
        return found.select("trip_id", action, "undone_total_amount", "restored_loaded_at", "restored_total_amount")

    # -- marts -----------------------------------------------------------------
    def rebuild_marts(self, names: Collection[str] = tuple(MARTS)) -> TripState:
        """Replaces marts (by default both) by ones built from the whole fact; later merges keep them current."""
        before = self.state()
        order, changes = before.snapshot.version + 1, {}
        for name in names:
            sums = partial_sums(MARTS[name], before.fact())
            table = TableState.of(sums.schema)
            changes[name] = replace(table, parts=tuple(self.tables.write(sums, name, table, order)))
        return TripState(self.tables, self.tables.commit(before.snapshot, changes))

    # -- upkeep ------------------------------------------------------------------
    def table_sizes(self) -> DataFrame:
        """``table_name``, ``row_count``, ``folders`` and ``bytes`` of the fact and the marts as they are now."""
        state = self.state()
        rows = {FACT: state.fact()} | {name: state.mart(name) for name in MARTS if state.has(name)}
        parts = {name: state.snapshot.tables[name].parts for name in rows}
        found = [(name, frame.count(), len(parts[name]), sum(p.size for p in parts[name])) for name, frame in rows.items()]
        return self.spark.createDataFrame(found, "table_name string, row_count bigint, folders bigint, bytes bigint")

    def _settled(self, before: TripState, table: TableState, month: str, order: int) -> list[Part] | None:
        """A month whose newest changes are kept as they are, beside a new part with the trips that they leave alone.

        None if these changes remove trips.
        """
        parts = [p for p in table.parts if p.group == month]
        last = max(p.order for p in parts if p.changes)
        newest = [p for p in parts if p.order == last]
        if not self.tables.read(table, newest, _CHANGE).where("_removed").isEmpty():
            return None
        older = replace(table, parts=tuple(p for p in parts if p.order != last))
        rows = TripState(self.tables, replace(before.snapshot, tables={FACT: older})).fact()
        # Only keys are compared first: after a full reload no trip is left over, and its old rows aren't read.
        left = rows.select("trip_id").join(self.tables.read(table, newest).select("trip_id"), "trip_id", "left_anti").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept = [] if not left.count() else self.tables.write(
                _as_written(rows.join(left, "trip_id", "left_semi").select(*table.schema.names), order), FACT, table, order, _MONTH
            )
        finally:
            left.unpersist()
        return [*kept, *(replace(p, changes=False) for p in newest)]

    def _compacted(self, before: TripState, table: TableState, months: Collection[str], order: int) -> list[Part]:
        """Writes months as one new part each."""
        parts = [p for p in table.parts if p.group in months]
        changes = self.tables.read(table, [p for p in parts if p.changes], _CHANGE)
        if not changes.where("_removed and source_row_number is null").isEmpty():  # removed by trip_id alone
            return self.tables.write(_as_written(before.fact(months), order), FACT, table, order, _MONTH)
        rows = newest_by_file(self.tables.read(table, parts, _CHANGE), changes).select(*table.schema.names)
        return self.tables.write(_as_written(rows, order), FACT, table, order, _MONTH, gather=False)

    def compact(self, share: float = 0.0, mart_parts: int = 16, rewrite: bool = True) -> TripState:
        """Settles months whose changes have over ``share`` of the size of their other files, without changing a row.

        Each is written as one part, or without ``rewrite`` as two at most, of which the newest changes are one already.
        Marts are compacted when they have more than ``mart_parts`` parts.
        """
        before = self.state()
        order, changes, table = before.snapshot.version + 1, {}, before.snapshot.tables[FACT]
        size = {(p.group, p.changes): 0 for p in table.parts}
        for p in table.parts:
            size[p.group, p.changes] += p.size
        due = {month for month, changed in size if changed and size[month, True] > share * size.get((month, False), 0)}
        if rewrite and not share:
            months = [p.group for p in table.parts]
            due |= {month for month in months if months.count(month) > 1}
        if due:
            settled = {} if rewrite else {month: self._settled(before, table, month, order) for month in sorted(due)}
            parts = [p for found in settled.values() for p in found or ()]
            whole = {month for month in due if settled.get(month) is None}
            if whole:
                parts += self._compacted(before, table, whole, order)
            changes[FACT] = replace(table, parts=(*(p for p in table.parts if p.group not in due), *parts))
        for name, mart in MARTS.items():
            if before.has(name) and len(before.snapshot.tables[name].parts) > mart_parts:
                held = before.snapshot.tables[name]
                sums = merged_sums(mart, self.tables.read(held))
                changes[name] = replace(held, parts=tuple(self.tables.write(sums, name, held, order)))
        return TripState(self.tables, self.tables.commit(before.snapshot, changes)) if changes else before
