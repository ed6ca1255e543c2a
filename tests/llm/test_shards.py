from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripmart.llm import shards


@pytest.fixture(scope="module")
def records(spark):
    sized = spark.range(5000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(900)) + 16).alias("size"))
    return sized.withColumn("virtual_slot", shards.virtual_slot(F.col("doc_id"), 512))


def test_sizes_are_near_equal_and_places_gapless(spark, records):
    sizes = shards.slot_sizes(records)
    placed = shards.assign(records, shards.plan_map(sizes, 7), sizes).collect()
    held, places = Counter(), defaultdict(list)
    for row in placed:
        held[row.shard] += row["size"]
        places[row.shard].append(row.slot)
    assert len(placed) == 5000 and set(held) == set(range(7))
    assert max(held.values()) - min(held.values()) < 1000
    assert all(sorted(own) == list(range(len(own))) for own in places.values())


def test_a_new_shard_only_takes(spark, records, scratch_dir):
    sizes = shards.slot_sizes(records)
    shards.save_map(shards.plan_map(sizes, 7), scratch_dir + "/map", 1)
    shards.save_map(shards.add_shard(shards.load_map(spark, scratch_dir + "/map", 1).drop("version"), sizes), scratch_dir + "/map", 2)
    old = {r.virtual_slot: r.shard for r in shards.load_map(spark, scratch_dir + "/map", 1).collect()}
    new = {r.virtual_slot: r.shard for r in shards.load_map(spark, scratch_dir + "/map").collect()}
    bytes_of = {r.virtual_slot: r.bytes for r in sizes.collect()}
    assert old.keys() == new.keys() == bytes_of.keys()
    assert {new[slot] for slot in old if old[slot] != new[slot]} == {7}
    held = Counter()
    for slot, shard in new.items():
        held[shard] += bytes_of[slot]
    assert min(held.values()) > 0.8 * max(held.values())


def test_no_records(spark, records):
    none = records.limit(0)
    sizes = shards.slot_sizes(none)
    assert shards.assign(none, shards.plan_map(sizes, 4), sizes).count() == 0
