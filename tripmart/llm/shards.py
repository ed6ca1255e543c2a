"""Balanced shards through fixed virtual slots and a versioned map from slots to shards.

A record's slot is a hash of its id and never changes.  Only the small map from slots to
shards does: it is planned from the bytes of each slot, kept in numbered versions, and
edited when shards are added.  Everything is plain DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of each slot of records with ``virtual_slot`` and ``size``: at most as many rows as there are slots."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def _place(state: Column, slot: Column) -> Column:
    """Adds a slot to the shard with the fewest bytes so far."""
    least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
    loads = F.transform(state["loads"], lambda load, shard: F.when(shard == least, load + slot["bytes"]).otherwise(load))
    return F.struct(loads.alias("loads"), F.array_append(state["shards"], least).alias("shards"))


def plan_map(sizes: DataFrame, shards: int) -> DataFrame:
    """``virtual_slot`` and ``shard``: slots in descending size, each to the lightest shard so far."""
    slots = F.reverse(F.array_sort(F.collect_list(F.struct("bytes", "virtual_slot"))))  # one entry for each slot
    nothing = F.struct(F.array_repeat(F.lit(0).cast("bigint"), shards).alias("loads"), F.array().cast("array<int>").alias("shards"))
    planned = sizes.agg(slots.alias("slots")).select("slots", F.aggregate("slots", nothing, _place)["shards"].alias("shards"))
    pairs = planned.select(F.explode(F.arrays_zip("slots", "shards")).alias("pair"))
    return pairs.select(F.col("pair.slots.virtual_slot").alias("virtual_slot"), F.col("pair.shards").alias("shard"))


def add_shard(planned: DataFrame, sizes: DataFrame) -> DataFrame:
    """The map with one more shard: every shard gives up its share of bytes in whole slots, and no slot moves elsewhere."""
    held = planned.join(F.broadcast(sizes), "virtual_slot")  # no more rows than slots
    count = held.agg((F.max("shard") + 1).alias("new"))
    own = Window.partitionBy("shard")
    order = own.orderBy("bytes", "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    given = F.sum("bytes").over(order) * (F.col("new") + 1) <= F.sum("bytes").over(own)
    return held.join(F.broadcast(count)).select("virtual_slot", F.when(given, F.col("new")).otherwise(F.col("shard")).alias("shard"))


def save_map(planned: DataFrame, path: str, version: int) -> None:
    """Writes a new version of the map; an existing version is never replaced."""
    planned.coalesce(1).write.mode("error").parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The given version of the map, or the newest."""
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    wanted = F.lit(version) if version is not None else versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == wanted)


def assign(records: DataFrame, planned: DataFrame, sizes: DataFrame) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's place in its shard: gapless from 0, by virtual slot and then ``doc_id``."""
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_first")
    starts = planned.join(sizes, "virtual_slot").select("virtual_slot", "shard", first)
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id"))
    dealt = records.withColumn("_place", place).join(F.broadcast(starts), "virtual_slot")  # no more rows than slots
    return dealt.withColumn("slot", F.col("_first") + F.col("_place") - 1).drop("_first", "_place")
