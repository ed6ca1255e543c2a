"""The corpus operators applied to whole tables: functions of a session and a folder of Parquet tables.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    alignment, chat, decontamination, fill_middle, language, near_duplicates, packing, repeats, search, shards, token_counts, token_files, toxicity
)
from tripmart.llm.tables import saved
from tripmart.session import fresh_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id; models never learn from them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), words=4, bits=4)


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 40 shards of nearly equal size, through a stored map of virtual slots."""
    docs, content = read(spark, folder, "documents"), F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(content) + 16).cast("bigint").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        shards.virtual_slot(F.col("doc_id")).alias("virtual_slot"),
    )
    records = saved(records, "records")
    sizes = saved(shards.slot_sizes(records), "slot-sizes")
    maps = fresh_dir(spark, "slot-map")
    shards.save_map(shards.plan_map(sizes, 40), maps, version=1)
    placed = shards.assign(records, shards.load_map(spark, maps).drop("version"), sizes)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "virtual_slot")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = search.integer_vectors(read(spark, folder, "embeddings"), scale=256)
    return search.top_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, with the share of documents that the model never saw marked as held out."""
    docs = read(spark, folder, "documents")
    model = toxicity_model(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    docs = read(spark, folder, "documents")
    counted = docs.select("doc_id", token_counts.token_counts(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("counts"))
    return counted.select("doc_id", "counts.*")


def language_model(docs: DataFrame) -> language.LanguageModel:
    return language.fit_languages(docs.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, with the share of documents that the model never saw marked as held out."""
    docs = read(spark, folder, "documents")
    found = language_model(docs).predict(F.col("text")).alias("found")
    predicted = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found)
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of 1,024 ids, with a checksum of its ids."""
    return packed_pieces(read(spark, folder, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half the words of a benchmark item in shared passages."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Folds chat events into conversations, renders them for training and reports what the rendered text holds."""
    return chat.digests(saved(chat.render(chat.fold_events(events)), "conversations"))


def written_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's ids to token files and reports, from the files, where each lies, with a checksum."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    tokens = token_files.read_token_files(spark, path)
    size = (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens")
    found = saved(tokens.select("file", "position", "doc_id", size, F.crc32("tokens").alias("ids_crc32")), "token-index")
    return token_files.with_start(found).select("doc_id", "start", "n_tokens", "ids_crc32")


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, cuts and checksums of the example and of the text found again from it."""
    made = fill_middle.fill_in_middle(read(spark, folder, "documents"))
    text = fill_middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2(x.cast("binary"), 256).alias(name) for x, name in ((F.col("output"), "output_sha256"), (text, "restored_sha256"))]
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur more than once: word counts and a checksum of the rest."""
    kept = repeats.without_repeats(read(spark, folder, "documents"), size=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level and SentencePiece tokens aligned: counts, a checksum of the groups, and how common its links are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_tokens(read(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256")
    scored = alignment.with_link_scores(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
