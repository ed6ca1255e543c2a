"""Finding benchmark items inside documents by greedy string tiling.

Shared seeds (runs of ``min_match`` words) bring documents and items together, where they
are enough for the coverage asked for.  A Bloom filter of fixed size over the items' seeds first drops nearly every run of a
document, so that only passages that can match leave the scan; seeds are then
joined exactly, whatever the number of items.  Each candidate pair is tiled: the
longest match that overlaps no earlier tile is marked, again and again.  Coverage
is the share of the item's words under tiles, so a passage in another order counts in full.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.ngrams import utf8
from tripmart.llm.tables import saved

#: Scripts written without spaces, as first and last code points: each of their characters counts as a word.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BITS = 24
_GAP = np.uint64(0)  # stands between passages; no word has this number
_ITEM = pa.schema(
    [("item_id", pa.int64()), ("item_words", pa.binary()), ("size", pa.int32()), ("least", pa.int32())]
    + [("seeds", pa.list_(pa.struct([("seed", pa.int64()), ("times", pa.int32())])))]
)


@lru_cache(maxsize=1)
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: 0 if it separates words, 1 if it is a letter, digit or mark, 2 if it is a word; and its lower case."""
    kinds, lower = np.zeros(0x110000, np.uint8), np.arange(0x110000, dtype=np.uint64)
    for point, char in enumerate(map(chr, range(0x20000))):
        if unicodedata.category(char)[0] in "LMN":
            kinds[point] = 1
            if len(char.lower()) == 1:
                lower[point] = ord(char.lower())
    for first, last in _UNSPACED:
        own = slice(first, last + 1)
        kinds[own] = np.where((kinds[own] > 0) | (first >= 0x20000), 2, 0)
    return kinds, lower


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word of the texts, and each text's first word with the end of the last."""
    data, starts = utf8(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[starts]
    kinds, lower = _alphabet()
    kind = kinds[points]
    edge = (kind == 2) | (kind == 1) & np.concatenate([[True], kind[:-1] != 1])[: len(kind)]
    inner = starts[:-1][starts[:-1] < len(points)]
    edge[inner] = kind[inner] > 0
    first = np.flatnonzero(edge)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    used = np.flatnonzero(kind)
    place = used - first[np.cumsum(edge[used]) - 1]
    value = (lower[points[used]] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ value >> np.uint64(32)) * np.cumprod(np.full(place.max() + 1, _FACTOR))[place]
    numbers = np.add.reduceat(value, np.searchsorted(used, first))
    return np.maximum(numbers ^ numbers >> np.uint64(29), 1), np.searchsorted(first, starts)


def seed_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of every run of ``size`` words, as it rolls over them."""
    count = max(len(words) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = (out + words[i : i + count]) * _FACTOR
        out ^= out >> np.uint64(29)
    return out


def _probes(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (seeds >> np.uint64(64 - _BITS)).astype(np.int64), (seeds & np.uint64((1 << _BITS) - 1)).astype(np.int64)


def tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in the item, place in the text, length), the longest match first.

    Tiles overlap neither in the item nor in the text.  The longest length that still
    matches is found by halving, with rolling hashes of all runs of one length.
    """
    free_item, free_text = item != _GAP, text != _GAP
    found: list[tuple[int, int, int]] = []

    def open_runs(words: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free)])
        places = np.flatnonzero(taken[size:] == taken[: len(taken) - size])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[: len(words)], dtype=np.uint64)])
        return places, (sums[places + size] - sums[places]) * powers[longest - places]

    longest = max(len(item), len(text))
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(longest + 1, _FACTOR, np.uint64), dtype=np.uint64)
    most = min(len(item), len(text))
    while most >= min_match:
        low, high = min_match - 1, most
        while low < high:
            size = (low + high + 1) // 2
            if np.isin(open_runs(item, free_item, size)[1], open_runs(text, free_text, size)[1]).any():
                low = size
            else:
                high = size - 1
        if low < min_match:
            break
        places, before = {}, len(found)
        for place, value in zip(*(x.tolist() for x in open_runs(text, free_text, low))):
            places.setdefault(value, []).append(place)
        for own in places.values():
            own.reverse()
        for start, value in zip(*(x.tolist() for x in open_runs(item, free_item, low))):
            own = places.get(value)
            while own and free_item[start : start + low].all():
                other = own.pop()
                if free_text[other : other + low].all() and np.array_equal(item[start : start + low], text[other : other + low]):
                    found.append((start, other, low))
                    free_item[start : start + low] = free_text[other : other + low] = False
        most = low if len(found) > before else low - 1
    return found


def contaminated(docs: DataFrame, items: DataFrame, min_match: int = 5, coverage: float = 0.5) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where tiles cover at least ``coverage`` of the item's words.

    Also ``covered`` and ``item_words``.  Words are runs of letters and digits of any script,
    without regard to case; scripts written without spaces count by characters.  Items under
    ``min_match`` words match as a whole, wherever all their words stand in a row.  Null and
    empty texts match nothing; rows with the same id count as one, with the best of their coverages.
    """

    def item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words, _ = word_hashes(pa.array([text.as_py()], pa.string()))
                size = min(min_match, len(words))
                if size:
                    seeds, times = np.unique(seed_hashes(words, size), return_counts=True)
                    least = max(1, math.ceil(coverage * len(words) / size - 1e-9))
                    rows.append((item.as_py(), words.tobytes(), size, least, [*zip(seeds.view(np.int64).tolist(), times.tolist())]))
            if rows:
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), _ITEM.types)]
                yield pa.RecordBatch.from_arrays(columns, schema=_ITEM)

    schema = "item_id bigint, item_words binary, size int, least int, seeds array<struct<seed: bigint, times: int>>"
    known = saved(items.select("item_id", "text").mapInArrow(item_rows, schema), "items")
    seeds = known.select("item_id", "least", F.explode("seeds").alias("seed")).select("item_id", "least", "seed.*")
    sizes = [row["size"] for row in known.select("size").distinct().orderBy("size").collect()]  # at most ``min_match`` numbers
    probe = F.explode(F.array(F.shiftrightunsigned("seed", 64 - _BITS), F.col("seed").bitwiseAND((1 << _BITS) - 1)))
    # at most 2 ** 18 rows, however many items there are
    held = seeds.select(probe.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
    held = held.agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
    bloom = np.zeros(1 << (_BITS - 6), np.int64)
    bloom[held["word"].to_numpy()] = held["bits"].to_numpy()
    bloom = bloom.view(np.uint8)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), 500):
                batch = whole.slice(low, 500)
                words, starts = word_hashes(batch["text"])
                inside, found = np.zeros(len(words) + 1, np.int64), [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
                for size in sizes:
                    hashes = seed_hashes(words, size)
                    hit = np.ones(len(hashes), bool)
                    for bit in _probes(hashes):
                        hit &= (bloom[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                    hits = np.flatnonzero(hit)
                    owner = np.searchsorted(starts, hits, "right") - 1
                    own = hits + size <= starts[owner + 1]
                    hits, owner = hits[own], owner[own]
                    inside += np.bincount(hits, minlength=len(inside)) - np.bincount(hits + size, minlength=len(inside))
                    found.append((owner, hashes[hits]))
                owner, hashes = (np.concatenate(x) for x in zip(*found))
                covered, rows = np.cumsum(inside) > 0, []
                order = np.argsort(owner, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(order) else []:
                    doc = owner[own[0]]
                    used = np.flatnonzero(covered[starts[doc] : starts[doc + 1]]) + starts[doc]
                    text = np.insert(words[used], np.flatnonzero(np.diff(used) > 1) + 1, _GAP)
                    rows.append((batch["doc_id"][doc].as_py(), text.tobytes(), np.unique(hashes[own]).view(np.int64)))
                if rows:
                    ids, texts, found = zip(*rows)
                    columns = [pa.array(ids, pa.int64()), pa.array(texts), pa.array(found, pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "passages", "seeds"])

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_words, covered = [], []
            for item, text in zip(batch["item_words"], batch["passages"]):
                words = np.frombuffer(item.as_buffer(), np.uint64)
                found = tiles(words, np.frombuffer(text.as_buffer(), np.uint64), min(min_match, len(words)))
                item_words.append(len(words))
                covered.append(sum(size for *_, size in found))
            columns = [batch["doc_id"], batch["item_id"], pa.array(covered, pa.int64()), pa.array(item_words, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "covered", "item_words"])

    found = docs.select("doc_id", "text").mapInArrow(passages, "doc_id bigint, passages binary, seeds array<bigint>")
    found = saved(found, "passages")
    shared = found.select("doc_id", F.explode("seeds").alias("seed")).join(seeds, "seed").groupBy("doc_id", "item_id")
    # enough tiles to cover the item start at so many places of it at least
    pairs = shared.agg(F.sum("times").alias("_places"), F.min("least").alias("_least")).where("_places >= _least").select("doc_id", "item_id")
    pairs = pairs.join(found.select("doc_id", "passages"), "doc_id").join(known.select("item_id", "item_words"), "item_id")
    tiled = pairs.mapInArrow(tile, "doc_id bigint, item_id bigint, covered bigint, item_words bigint")
    best = tiled.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("covered", "item_words"), F.col("covered") / F.col("item_words")).alias("best"))
    result = best.select("doc_id", "item_id", "best.*").withColumn("coverage", F.col("covered") / F.col("item_words"))
    return result.where(F.col("coverage") >= coverage)
