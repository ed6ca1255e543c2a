"""Near-duplicate documents: SimHash fingerprints, linked exactly through vantage-point trees.

Two fingerprints link when at most ``bits`` of their 64 bits differ.  The bits are cut
into bands, and such a pair differs by no more than a band's radius in at least one
band (``radii``).  Each band has a vantage-point tree that splits fingerprints by
their Hamming distance, within the band, to a vantage point; the leaves are shards.
The triangle inequality bounds which leaves can hold a fingerprint's partners: it
is kept in its own leaf and visits every other leaf that its radius overlaps.  Inside a
shard a further vantage point orders the fingerprints, and only those whose
distances to it differ by at most ``bits`` are compared.

The trees are fitted on a bounded sample, which decides how even the shards are
and never which links are found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import components, spanning
from tripmart.llm.tables import saved

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes.maketrans(_UPPER, _LOWER)
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_PLACES = np.arange(64, dtype=np.uint64)


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of a text's shingles of so many words: a bit is set if over half the shingles' hashes set it.

    Words are runs without ASCII white space, A-Z in lower case.  A text with fewer
    words is one shingle; one without words has fingerprint zero.
    """
    found = (text or "").encode().translate(_FOLD).split()
    if not found:
        return 0
    digest, last = xxhash.xxh64_intdigest, max(1, len(found) - words + 1)
    hashes = np.array([digest(b" ".join(found[i : i + words]), 42) for i in range(last)], np.uint64)
    places = np.zeros(2048, np.int64)
    for low in range(0, last, 1 << 17):
        held = hashes[low : low + (1 << 17)].view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
        places += np.bincount(held.ravel(), minlength=2048)
    ones = (places.reshape(8, 256) @ _BITS).ravel()
    return int(((ones * 2 > last).astype(np.uint64) << _PLACES).sum())


def fingerprint(text: Column, words: int) -> Column:
    """``simhash`` of a text column, its 64 bits as a long."""

    def of(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(x.as_py(), words) for x in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return F.arrow_udf(of, "bigint")(text)


def radii(bits: int, bands: int) -> list[int]:
    """A radius for each band such that fingerprints ``bits`` apart are within it in at least one band."""
    if not 1 <= bands <= bits + 1:
        raise ValueError("there can be one band for each differing bit, and one more")
    each, more = divmod(bits + 1, bands)
    return [each - (band >= more) for band in range(bands)]


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree over one band: node i has children 2i + 1 (near) and 2i + 2 (far)."""

    mask: int
    points: np.ndarray
    splits: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, mask: int, depth: int) -> VantageTree:
        points, splits = np.zeros(2**depth - 1, np.uint64), np.zeros(2**depth - 1, np.int64)
        held = {0: sample & np.uint64(mask)}
        for node in range(2**depth - 1):
            own = held.pop(node)
            if len(own):
                # of a few points and radii, the ones that halve the node best
                ways = [(p, np.bitwise_count(own ^ p)) for p in own[:: -(-len(own) // 8)]]
                ways = [(p, away, int(np.median(away)) - less) for p, away in ways for less in (0, 1)]
                points[node], away, splits[node] = min(ways, key=lambda way: abs((way[1] <= way[2]).mean() - 0.5))
                held[2 * node + 1], held[2 * node + 2] = own[away <= splits[node]], own[away > splits[node]]
            else:
                held[2 * node + 1] = held[2 * node + 2] = own
        return cls(mask, points, splits, depth)

    def leaves(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``prints``, and a leaf within the radius of each; the triangle inequality rules out all others."""
        place, node = np.arange(len(prints)), np.zeros(len(prints), np.int64)
        for _ in range(self.depth):
            away = np.bitwise_count((prints[place] ^ self.points[node]) & np.uint64(self.mask)).astype(np.int64)
            near, far = away - radius <= self.splits[node], away + radius > self.splits[node]
            place = np.concatenate([place[near], place[far]])
            node = np.concatenate([2 * node[near] + 1, 2 * node[far] + 2])
        return place, node - (2**self.depth - 1)


def _forest(sample: np.ndarray, bits: int, bands: int, depth: int) -> list[tuple[VantageTree, int]]:
    edges = np.linspace(0, 64, bands + 1).astype(int)
    masks = [(1 << int(high)) - (1 << int(low)) for low, high in zip(edges, edges[1:])]
    return [(VantageTree.fit(sample, mask, depth), radius) for mask, radius in zip(masks, radii(bits, bands))]


def close_pairs(prints: np.ndarray, ids: np.ndarray, home: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``bits`` in one shard, where at least one side is at home."""
    away = np.bitwise_count(prints ^ prints[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    prints, ids, home, away = prints[order], ids[order], home[order], away[order]
    own, own_ids, own_away = prints[home], ids[home], away[home]
    links = [(ids[:0], ids[:0])]
    for low in range(0, len(prints), 256):
        some = slice(low, low + 256)
        first, last = np.searchsorted(own_away, [away[some][0] - bits, away[some][-1] + bits + 1])
        for start in range(first, last, 4096):
            part = slice(start, min(start + 4096, last))
            x, y = np.nonzero(np.bitwise_count(prints[some, None] ^ own[None, part]) <= bits)
            a, b = ids[some][x], own_ids[part][y]
            if (a != b).any():
                links.append(spanning(a[a != b], b[a != b]))
    return spanning(*(np.concatenate(side) for side in zip(*links)))


def link_fingerprints(
    prints: DataFrame,
    bits: int,
    bands: int | None = None,
    sample: int = 20_000,
    shard_rows: int = 1_000,
    block_rows: int = 20_000,
) -> DataFrame:
    """Pairs of ids that connect all fingerprints at most ``bits`` apart, of distinct (``fingerprint``, ``id``) rows.

    The links are a spanning set: every pair within ``bits`` is joined through them.
    With one band more than ``bits``, the default, every radius is zero and each
    fingerprint lies in one shard of each band; fewer bands are wider, split
    further, and send fingerprints to the shards that their radius overlaps.
    A shard of over ``block_rows`` rows is compared block against block in tasks of
    their own.
    """
    rows = prints.count()
    held = prints.orderBy(F.xxhash64("fingerprint")).limit(sample).toArrow()["fingerprint"].to_numpy().view(np.uint64)
    depth = int(np.clip(np.log2(max(rows, 1) / shard_rows), 0, np.log2(max(len(held), 8) / 8)))
    forest = _forest(held, bits, bands or bits + 1, depth)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), 4096):
                batch = whole.slice(low, 4096)
                own, ids = batch["fingerprint"].to_numpy().view(np.uint64), batch["id"].to_numpy()
                for band, (tree, radius) in enumerate(forest):
                    _, leaf = _by_place(*tree.leaves(own, 0))
                    place, shard = tree.leaves(own, radius)
                    columns = [shard + (band << depth), own[place].view(np.int64), ids[place], shard == leaf[place]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "fingerprint", "id", "home"])

    def compare(table: pa.Table) -> pa.Table:
        own = [table[name].to_numpy() for name in ("fingerprint", "id", "home")]
        a, b = close_pairs(own[0].view(np.uint64), own[1], own[2].astype(bool), bits)
        return pa.table({"a": a, "b": b})

    shards = prints.mapInArrow(spread, "shard bigint, fingerprint bigint, id bigint, home boolean")
    # at most bands x 2 ** depth rows, and depth is bounded by the sample
    blocks = F.ceil(F.count("*") / block_rows).alias("blocks")
    sizes = F.broadcast(shards.groupBy("shard").agg(blocks))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    meets = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other),
    )
    dealt = shards.join(sizes, "shard").withColumn("meeting", F.explode(meets))
    return dealt.groupBy("shard", "meeting").applyInArrow(compare, "a bigint, b bigint")


def _by_place(place: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(place, kind="stable")
    return place[order], leaf[order]


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4, also: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null, empty and
    blank texts have fingerprint zero and link like any other.  Repeated rows come out
    as often as they came in.  No document, no rows.  Columns named in ``also`` come along.
    """
    found = saved(docs.select("doc_id", *also, fingerprint(F.col("text"), words).alias("fingerprint")), "fingerprints")
    prints = saved(found.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    roots = components(link_fingerprints(prints, bits))
    classes = prints.join(roots, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return found.join(classes, "fingerprint").select("doc_id", hexed, "component_id", *also)
