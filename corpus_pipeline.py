"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before kept,
and returns what it keeps with the columns of ``docs``; the last returns packed pieces.
A column ``_key`` or ``_found`` of ``docs`` is not kept.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import queries
from tripmart.llm.decontamination import contaminated
from tripmart.llm.language import UNKNOWN
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.tables import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps what the toxicity classifier scores under 0.5, null and empty texts among it."""
    model = queries.toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def keep_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] | None = None, least_score: float = 0.0
) -> DataFrame:
    """Keeps texts of the given languages (by default of any) that the model is sure enough of, and adds what it found.

    Later stages carry ``lang_pred`` and ``lang_score`` along.  Null texts and texts without
    a letter have no language and go.  Without examples to learn languages from, every
    text with a letter stays, with nulls in both columns, unless languages were asked for.
    """
    model = queries.language_model(docs)
    if not model.groups:
        lettered = docs.where(F.col("text").rlike(r"\p{L}") & F.lit(languages is None))
        return lettered.withColumns({"lang_pred": F.lit(None).cast("string"), "lang_score": F.lit(None).cast("double")})
    found = docs.withColumn("_found", model.predict(F.col("text")))
    kept = found.withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}).drop("_found")
    wanted = F.col("lang_pred") != UNKNOWN if languages is None else F.col("lang_pred").isin(*languages)
    return kept.where(wanted & (F.col("lang_score") >= least_score))


def row_key() -> Column:
    """A number for each distinct pair of id and text, as different texts may share an id."""
    return F.xxhash64("doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, one with the group's smallest id."""
    keyed = docs.select(row_key().alias("doc_id"), F.col("doc_id").alias("given_id"), "text")
    groups = near_duplicates(keyed, words=4, bits=4, also=["given_id"]).withColumnRenamed("doc_id", "_key")
    groups = saved(groups.groupBy("_key", "given_id", "component_id").agg(F.count("*").alias("rows")), "groups")
    first = groups.groupBy("component_id").agg(F.min_by("_key", F.struct("given_id", "_key")).alias("_key"))
    first = saved(first.select("_key"), "first")
    gone = saved(groups.join(first, "_key", "left_anti").select("_key"), "duplicates")
    repeated = saved(groups.where("rows > 1").join(first, "_key", "left_semi").select("_key"), "repeated")
    docs = docs.withColumn("_key", row_key())
    once = docs.join(gone.union(repeated), "_key", "left_anti")
    return once.unionByName(docs.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])).drop("_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that hold less than half of every benchmark item."""
    found = contaminated(docs.select(row_key().alias("doc_id"), "text"), queries.read(spark, sf_dir, "benchmark"))
    leaks = saved(found.select(F.col("doc_id").alias("_key")).distinct(), "leaks")
    return docs.withColumn("_key", row_key()).join(leaks, "_key", "left_anti").drop("_key")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every id of every document in sequences of 1,024."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to ``documents``, each to the written result of the one before."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
