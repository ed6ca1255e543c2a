import math
import random

import pytest
from pyspark.sql import functions as F

from tripmart.llm.search import integer_vectors, top_products


def brute_force(rows, k):
    whole = {}
    for i, vector in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = [math.floor(256 * x) for x in vector]
    for query in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], whole[i])), i) for i in whole if i != query)
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("rows,block", [(4, 50_000), (300, 50_000), (300, 40)])
def test_equals_brute_force(spark, rows, block):
    chance = random.Random(rows)
    vectors = [(i, [chance.choice([0.25, 1.0, 6.0]) * chance.gauss(0, 1) for _ in range(20)]) for i in range(rows)]
    vectors += [(1000 + i, vectors[i % 4][1]) for i in range(12)]  # ties
    vectors += [(2000, None), (2005, [None] * 20), (2010, [math.nan] * 20), (2015, [math.inf] * 20), (2020, [0.0] * 20), (2025, [1.0, 2.0])]
    frame = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id bigint, embedding array<float>, rank int")
    exact = [(r.vec_id, r.embedding) for r in frame.collect()]  # as single-precision numbers
    found = top_products(integer_vectors(frame), F.col("vec_id") % 5 == 0, k=5, sample=30, block_rows=block)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(exact, 5))


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert top_products(integer_vectors(none), F.col("vec_id") % 5 == 0).count() == 0
