"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.ngrams import NgramSpace, SparseRows, fit_linear
from tripmart.llm.tables import saved


def sample_by_class(rows: DataFrame, label: str, per_class: int, parts: int = 32) -> DataFrame:
    """At most about ``per_class`` rows of each non-null value of ``label``, chosen by a hash of the row: a small table.

    Each value's rows are dealt into ``parts`` groups that give up to an equal number, so
    that every task passes on a few rows however frequent a value is.
    """
    key = F.xxhash64(*rows.columns)
    order = Window.partitionBy(label, F.pmod(key, F.lit(parts))).orderBy(F.hash(*rows.columns), *rows.columns)
    chosen = rows.where(F.col(label).isNotNull()).withColumn("_rank", F.row_number().over(order))
    return saved(chosen.where(F.col("_rank") <= -(-per_class // parts)).drop("_rank"), "examples")


def examples(docs: DataFrame, labelled: DataFrame, label: str, per_class: int, class_bytes: int) -> pa.Table:
    """``text`` and ``label`` of about ``per_class`` labelled documents of each class, in an order without meaning.

    Texts of any length are taken as long as a class's texts fit into ``class_bytes``
    together; a class whose texts are all longer gives its shortest.
    """
    chosen = sample_by_class(labelled.select("doc_id", label), label, per_class)
    texts = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
    texts = saved(texts.withColumn("_key", F.xxhash64("doc_id", "text", label)), "example-texts")
    sizes = texts.select("_key", label, F.octet_length("text").alias("size")).distinct().orderBy("_key").toArrow()
    least = sizes.group_by(label).aggregate([("size", "min")])
    room = {name: max(class_bytes, size) for name, size in zip(least[label].to_pylist(), least["size_min"].to_pylist())}
    kept = []
    for key, name, size in zip(*(sizes[column].to_pylist() for column in ("_key", label, "size"))):
        if size <= room[name]:
            room[name] -= size
            kept.append((key,))
    found = texts.join(docs.sparkSession.createDataFrame(kept, "_key bigint"), "_key", "left_semi").dropDuplicates(["_key"])
    return found.orderBy(F.xxhash64("doc_id"), "doc_id", "text", label).select("text", label).toArrow()


@dataclass(frozen=True)
class ToxicityModel:
    space: NgramSpace
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Between 0 and 1, at least 0.5 for toxic texts.

        Null, empty and very short texts get the score of the bias alone, which is under 0.35.
        """
        space, weights, bias = self.space, self.weights, self.bias

        def of(texts: pa.Array) -> pa.Array:
            margin = np.clip(space.means(texts, weights)[:, 0] + bias, -30, 30)
            return pa.array(1 / (1 + np.exp(-margin)))

        return F.arrow_udf(of, "double")(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 4_000, class_bytes: int = 30_000_000, smoothing: float = 1e-6
) -> ToxicityModel:
    """Learns from documents joined to ``labels`` (``doc_id``, ``toxic``), about ``per_class`` of each class.

    The log-count ratio of a bucket compares its share of the toxic texts' n-grams
    with its share of the others'.  The texts learned from have up to ``class_bytes``
    together in each class, whatever the length of one.  Null labels are left out, and
    repeated rows are learned once.  The bias stays under -0.7, so that only what was
    found in toxic texts makes a text toxic; without toxic or without other examples
    no text reaches 0.5.
    """
    space = NgramSpace((5,), 18)
    found = examples(docs, labels, "toxic", per_class, class_bytes)
    toxic = found["toxic"].to_numpy() == 1
    rows = SparseRows.of(found["text"].to_pylist(), space)
    shares = [rows.totals(side, 1 << space.bits) for side in (toxic, ~toxic)]
    toxic_share, clean_share = (x / max(x.sum(), 1e-12) + smoothing for x in shares)
    weights, bias = fit_linear(rows, toxic, np.log(toxic_share / clean_share), hinge=False, passes=15, most_bias=-0.7)
    return ToxicityModel(space, weights.astype(np.float32)[:, None], bias)
