"""Removing passages that occur more than once in a corpus, by level-wise doubling.

A passage is a window of ``size`` words.  Windows of a quarter of that length are
counted first; only those that repeat are extended to half the length, and only what
still repeats to the whole.  One quarter stands for every window around it: the one with the
smallest hash.  Equal windows choose equal quarters at equal places, so no repeat
is lost while about one word in ten sends a row.  All windows around one quarter form a
run; whole runs that repeat are settled at once, and single windows are compared
only where a run has no equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import saved

_SLICE = 200  # documents in memory at once
_RUN = "doc_id bigint, text_hash bigint, first int, windows int, quarter bigint, half bigint, run bigint"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (no ASCII white space) of the texts, and each text's first word with the end of the last."""
    digest, found, ends = xxhash.xxh3_64_intdigest, [], [0]
    for text in texts:
        found += map(digest, (text.as_py() or "").encode().split())
        ends.append(len(found))
    return np.array(found, np.uint64), np.array(ends)


def joined(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes."""
    mixed = (one ^ one >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + other
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def extended(hashes: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Hashes of all windows of ``wanted`` items from those of ``size``: each is a pair that overlaps or touches."""
    while size < wanted:
        step = min(size, wanted - size)
        hashes, size = joined(hashes[:-step], hashes[step:]), size + step
    return hashes


def smallest(hashes: np.ndarray, size: int) -> np.ndarray:
    """The place of the smallest (first, if equal) of every ``size`` hashes in a row."""
    at, width = np.arange(len(hashes)), 1
    while width < size:
        step = min(width, size - width)
        left, right = at[:-step], at[step:]
        at, width = np.where(hashes[right] < hashes[left], right, left), width + step
    return at


def window_runs(words: np.ndarray, ends: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Runs of the texts' windows around one quarter: text, first window, number of windows, and the hashes of three lengths."""
    short, middle = -(-size // 4), -(-size // 2)
    names = ("text", "first", "windows", "quarter", "half", "run")
    if len(words) < size:
        return {name: np.zeros(0, np.int64) for name in names}
    quarters = extended(words, 1, short)
    halves = extended(quarters, short, middle)
    wholes = extended(halves, middle, size)
    owner = np.searchsorted(ends, np.arange(len(wholes)), "right") - 1
    at = smallest(quarters, size - short + 1)
    late = at - np.arange(len(wholes)) > size - middle  # then the half that ends with the quarter is inside, else the one that starts with it
    inside = np.flatnonzero(np.arange(len(wholes)) + size <= ends[owner + 1])
    if not len(inside):
        return {name: np.zeros(0, np.int64) for name in names}
    key = at[inside] * 2 + late[inside]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    count = np.diff(np.append(starts, len(inside)))
    first = inside[starts]
    at, late = at[first], late[first]
    half = halves[np.where(late, at + short - middle, at)]
    side = late.astype(np.uint64)
    run = joined(joined(wholes[first], wholes[first + count - 1]), count.astype(np.uint64))
    values = (owner[first], first - ends[owner[first]], count, joined(quarters[at], side), joined(half, side), run)
    return {name: value.astype(np.int64, copy=False) if value.dtype != np.uint64 else value.view(np.int64) for name, value in zip(names, values)}


def _occurring_again(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key another row has too.  The keys are written first, so that Spark can split a frequent one in the join."""
    again = saved(rows.groupBy(key).agg(F.count("*").alias("_times")).where("_times > 1").select(key), f"keys-{key}")
    return saved(rows.join(again, key, "left_semi"), f"repeated-{key}")


def _text_hash() -> Column:
    return F.xxhash64("text", F.col("doc_id").isNull())


def _by_document(places: DataFrame) -> DataFrame:
    """One row for each document with its ``places`` (``first``, ``windows``): no more than it has words."""
    return places.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "windows")).alias("places"))


def repeated_windows(docs: DataFrame, size: int = 35) -> DataFrame:
    """Where windows of ``size`` words stand whose words also start elsewhere, in the same document or another one.

    Rows are runs of ``windows`` windows from word ``first`` on, with ``doc_id`` (null as 0)
    and ``text_hash``, which tell documents apart even if they share an id.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("doc_id"), _text_hash().alias("text_hash"), "text")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), _SLICE):
                batch = whole.slice(low, _SLICE)
                found = window_runs(*word_hashes(batch["text"]), size)
                text = pa.array(found.pop("text"))
                places = [pa.array(found.pop(name), pa.int64()).cast(pa.int32()) for name in ("first", "windows")]
                columns = [batch["doc_id"].take(text), batch["text_hash"].take(text), *places, *map(pa.array, found.values())]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _RUN.split(", ")])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), _SLICE):
                batch = whole.slice(low, _SLICE)
                words, ends = word_hashes(batch["text"])
                hashes = extended(words, 1, size).view(np.int64) if len(words) >= size else np.zeros(0, np.int64)
                runs = batch["places"].flatten()
                owner = batch["places"].value_parent_indices().to_numpy()
                first, count = (runs.field(name).to_numpy().astype(np.int64) for name in ("first", "windows"))
                of_run = np.repeat(np.arange(len(first)), count)
                place = first[of_run] + np.arange(len(of_run)) - (np.cumsum(count) - count)[of_run]
                text = pa.array(owner[of_run])
                columns = [batch["doc_id"].take(text), batch["text_hash"].take(text), pa.array(place.astype(np.int32))]
                columns.append(pa.array(hashes[place + ends[owner[of_run]]]))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "first", "window"])

    found = saved(docs.mapInArrow(runs, _RUN), "runs")
    found = _occurring_again(found, "quarter").drop("quarter")
    found = _occurring_again(found, "half")

    # One place of each distinct run.  A run that occurs once is settled by its windows, against all runs of its half.
    place = F.min(F.struct("doc_id", "text_hash", "first", "windows")).alias("place")
    distinct = saved(found.groupBy("half", "run").agg(F.count("*").alias("times"), place), "distinct-runs")
    whole = found.join(distinct.where("times > 1").select("half", "run"), ["half", "run"], "left_semi")
    open_halves = distinct.where("times = 1").select("half").distinct()
    compared = distinct.join(open_halves, "half", "left_semi").select("times", "place.*")
    compared = saved(compared, "compared-runs")
    texts = docs.join(_by_document(compared), ["doc_id", "text_hash"])
    single = saved(texts.mapInArrow(windows, "doc_id bigint, text_hash bigint, first int, window bigint"), "windows")
    single = _occurring_again(single, "window").select("doc_id", "text_hash", "first", F.lit(1).alias("windows"))
    return whole.select("doc_id", "text_hash", "first", "windows").union(single)


def without_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """Every row's ``doc_id``, ``n_words``, ``n_removed`` and ``kept``: its words outside repeated windows, joined by one space.

    All copies of a passage go, and windows are judged on the texts as given.  Words are runs
    without ASCII white space, compared exactly.  Null, empty and blank texts have no
    words.  Rows with equal ids are documents of their own, and a repeated row repeats every
    window it has.  No document, no rows.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), _SLICE):
                batch, rows = whole.slice(low, _SLICE), []
                for text, places in zip(batch["text"], batch["places"]):
                    words = (text.as_py() or "").encode().split()
                    removed = 0
                    if places.is_valid and len(places):
                        first, count = (places.values.field(name).to_numpy() for name in ("first", "windows"))
                        edges = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + count + size - 1, minlength=len(words) + 1)
                        kept = np.cumsum(edges)[:-1] == 0
                        removed = len(words) - int(kept.sum())
                        words = [words[i] for i in np.flatnonzero(kept)]
                    rows.append((len(words) + removed, removed, b" ".join(words).decode()))
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
                if rows:
                    yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "kept"])

    places = saved(_by_document(repeated_windows(docs, size)), "repeated").withColumnRenamed("doc_id", "_id")
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("_id"), _text_hash().alias("text_hash"))
    marked = rows.join(places, ["_id", "text_hash"], "left").select("doc_id", "text", "places")
    return marked.mapInArrow(keep, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
