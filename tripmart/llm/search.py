"""Exact top-k inner products over integer vectors, pruned by Cauchy-Schwarz bounds.

Vectors are taken by descending length.  The longest ones give every query a first
threshold; ranges of shorter vectors that can't reach it are never sent to the query.
What remains is compared in blocks: a rotation from a singular value decomposition
moves most of each vector's length into its first dimensions, whose partial products,
with a bound on the residuals' product, rule out most candidates.  Exact integer scores
are computed for the others only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import saved


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: the floor of ``scale`` times each component.

    Vectors that are null or hold null or non-finite components are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("embedding").isNotNull() & sound).select("vec_id", whole.alias("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers; shorter vectors are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten()
    return out


class _Best:
    """The ``k`` best (score, smaller id) of each query so far."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.rows, self.scores, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        rows, scores, ids = (np.concatenate(x) for x in zip((self.rows, self.scores, self.ids), (rows, scores, ids)))
        order = np.lexsort((ids, -scores, rows))
        rows, scores, ids = rows[order], scores[order], ids[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        self.rows, self.scores, self.ids = (x[rank < self.k] for x in (rows, scores, ids))

    def floor(self, floor: np.ndarray) -> np.ndarray:
        """The score that a candidate must reach for each query."""
        last = np.searchsorted(self.rows, np.arange(len(self.queries)), "right") - 1
        full = np.bincount(self.rows, minlength=len(self.queries)) >= self.k
        return np.where(full, np.maximum(floor, self.scores[np.maximum(last, 0)] if len(self.scores) else floor), floor)


def best_products(
    queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, rows: np.ndarray, ids: np.ndarray, turn: np.ndarray, k: int, head: int = 16
) -> _Best:
    """The best candidates of each query that reach its ``floor``, other than the query itself."""
    best = _Best(query_ids, k)
    length = np.sqrt((rows.astype(float) ** 2).sum(1))
    order = np.argsort(-length, kind="stable")
    rows, ids, length = rows[order], ids[order], length[order]
    turned, asked = rows @ turn, queries @ turn
    rest, asked_rest = (np.sqrt((x[:, head:] ** 2).sum(1)) for x in (turned, asked))
    asked_length = np.sqrt((asked**2).sum(1))
    for low in range(0, len(rows), 1024):
        part = slice(low, low + 1024)
        need = best.floor(floor)
        slack = 1e-9 * asked_length * length[low] + 1e-6
        live = np.flatnonzero(asked_length * length[low] + slack >= need)
        for some in (live[i : i + 1024] for i in range(0, len(live), 1024)):
            bound = asked[some, :head] @ turned[part, :head].T + asked_rest[some, None] * rest[None, part]
            x, y = np.nonzero(bound + slack[some, None] >= need[some, None])
            x, y = some[x], y + low
            own = query_ids[x] != ids[y]
            x, y = x[own], y[own]
            for at in range(0, len(x), 1 << 17):
                q, c = x[at : at + (1 << 17)], y[at : at + (1 << 17)]
                scores = np.einsum("ij,ij->i", queries[q], rows[c])
                good = scores >= need[q]
                best.add(q[good], scores[good], ids[c[good]])
    return best


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, sample: int = 5_000, block_rows: int = 50_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` highest inner products of each query.

    ``vectors`` has ``vec_id`` and ``vector`` (integers); ``is_query`` picks the queries, and every
    row but the query's own is a candidate.  Ties go to the smaller ``vec_id``.
    The rotation and the first thresholds come from up to ``sample`` vectors each, which
    changes the work and never the result.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    held = saved(vectors.select("vec_id", "vector", length.alias("length")), "vectors")
    width, count, asked = held.agg(F.max(F.size("vector")), F.count("*"), F.count_if(is_query)).first()
    if not asked:
        return held.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("bigint").alias("score")).limit(0)
    some = _matrix(held.orderBy(F.xxhash64("vec_id")).limit(sample).toArrow()["vector"], width).astype(float)
    turn = np.linalg.svd(some.T @ some)[0] if width else np.zeros((0, 0))
    longest = held.orderBy(F.desc("length"), "vec_id").limit(sample).toArrow()
    first, first_ids = _matrix(longest["vector"], width), longest["vec_id"].to_numpy()
    # eight ranges of length, each dealt over enough cells that none exceeds the block size even if all lengths are equal
    edges = sorted(set(held.approxQuantile("length", [i / 8 for i in range(1, 8)], 0.01)), reverse=True)
    tops = [float("inf"), *edges]
    cells, groups = -(-count // block_rows), -(-asked // block_rows)

    def thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries, ids = _matrix(batch["vector"], width), batch["vec_id"].to_numpy()
            found = best_products(queries, ids, np.full(len(ids), -np.inf), first, first_ids, turn, k)
            floor = pa.array(found.floor(np.full(len(ids), -np.inf)))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], batch["length"], floor], ["vec_id", "vector", "length", "floor"])

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids = queries["vec_id"].to_numpy()
        found = best_products(
            _matrix(queries["vector"], width), ids, queries["floor"].to_numpy(), _matrix(rows["vector"], width), rows["vec_id"].to_numpy(), turn, k
        ) if len(ids) and len(rows) else _Best(ids, k)
        return pa.table({"query_id": ids[found.rows], "vec_id": found.ids, "score": found.scores})

    queries = held.where(is_query).mapInArrow(thresholds, "vec_id bigint, vector array<bigint>, length double, floor double")
    reach = F.array(*(F.when((F.col("length") * top * (1 + 1e-9) + 1e-6 >= F.col("floor")) | F.lit(i == 0), i) for i, top in enumerate(tops)))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    queries = queries.withColumn("group", group).withColumn("range", F.explode(F.array_compact(reach)))
    queries = queries.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    range_of = sum((F.when(F.col("length") <= edge, 1).otherwise(0) for edge in edges), F.lit(0))
    rows = held.withColumn("range", range_of).withColumn("cell", F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int"))
    rows = rows.withColumn("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))))
    keys = ("range", "cell", "group")
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
