"""Aligning the tokens that two tokenizers make of the same texts.

Both token rows spell out the same bytes.  Where a token of each ends at the same byte
the texts can be cut into groups; between such places every two tokens that share
a byte are linked.  All steps work on Arrow columns of many texts: token lists are
flattened with their parent index, lengths summed up to byte ends, and the ends
of both sides met in a hash join on document and end.  How many documents hold a
link is counted in each task and merged by Spark.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.tables import saved
from tripmart.llm.tokens import BYTE_LEVEL, WordEncoder

_SLICE = 250  # documents in memory at once
_WORDS = re.compile("[ ▁]+[^ ▁]*")  # SentencePiece takes one for the other


class ByteTokens:
    """A byte-level tokenizer of the tokenizers library; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        self._encoder = WordEncoder(path, ordinary=True)
        byte_of = {chr(shown): byte for byte, shown in BYTE_LEVEL.items()} | {chr(b): b for b in range(256) if b not in BYTE_LEVEL}
        vocabulary = Tokenizer.from_file(path).get_vocab()
        spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            spelled[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.spelled = pa.array(spelled, pa.binary())

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self._encoder.encode(text) for text in texts]


class PieceTokens:
    """A SentencePiece tokenizer that puts a space before each text; ids of recurring words are kept in two generations.

    Texts are cut before spaces if no piece of the vocabulary reaches over such a place.
    """

    def __init__(self, path: str, held: int = 250_000):
        self._model, self._held = sentencepiece.SentencePieceProcessor(model_file=path), held
        pieces = [self._model.id_to_piece(i) for i in range(len(self._model))]
        self._cut = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._words: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        spell = lambda i, piece: bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
        self.spelled = pa.array([spell(i, piece) for i, piece in enumerate(pieces)], pa.binary())

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self._model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that begin with a space, which is the one that the model adds."""
        if not self._cut:
            return self._encode([text[1:] for text in texts])
        if len(self._words) > self._held:
            self._words, self._before = {}, self._words
        cut, own = [_WORDS.findall(text) for text in texts], self._words
        own[" "] = own["▁"] = array("I", [self._model.piece_to_id("▁")]).tobytes()
        wanted = {word for words in cut for word in words} - own.keys()
        own.update((word, self._before[word]) for word in wanted if word in self._before)
        new = [word for word in wanted if word not in own]
        own.update(zip(new, self._encode([word[1:] for word in new])))
        ids = [b"".join(map(own.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > 64:
                del own[word]
        return ids


@lru_cache(maxsize=2)
def _tokens(path: str) -> ByteTokens | PieceTokens:
    """This worker's tokenizer for a file."""
    return ByteTokens(path) if path.endswith(".json") else PieceTokens(path)


def _lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.uint32).view(np.int32)))


def _spells(lists: pa.ListArray, spelled: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Which texts the bytes of their tokens spell out."""
    tokens = spelled.take(lists.values)
    ends = np.frombuffer(tokens.buffers()[1], np.int32)[np.frombuffer(lists.buffers()[1], np.int32)[: len(texts) + 1]]
    data = memoryview(tokens.buffers()[2] or b"").cast("B")
    return np.array([data[a:b] == text for a, b, text in zip(ends.tolist(), ends[1:].tolist(), texts)], bool)


def _ends(lists: pa.ListArray, spelled: pa.Array, side: str) -> pa.Table:
    """Each token with its document (place in ``lists``) and the byte of it at which the token ends."""
    tokens, doc = pc.list_flatten(lists), pc.list_parent_indices(lists)
    total = pc.cumulative_sum(pc.binary_length(spelled).take(tokens).cast(pa.int64()))
    before = np.concatenate([[0], total.to_numpy()])[np.cumsum([0, *pc.list_value_length(lists).to_pylist()])[:-1]]
    return pa.table({"doc": doc, "end": pc.subtract(total, pa.array(before).take(doc)), side: tokens})


@lru_cache(maxsize=1)
def _numerals(one: int, other: int) -> pa.Array:
    """Ids as text with what may follow them in a written group: ``,`` or ``|`` on the first side, then ``,``, ``;`` or nothing."""
    sides = ((one, (",", "|")), (other, (",", ";", "")))
    return pa.array([f"{i}{after}" for count, marks in sides for i in range(count) for after in marks], pa.large_string())


def aligned_slice(texts: list[str | None], one: ByteTokens | PieceTokens, other: ByteTokens | PieceTokens) -> pa.Table:
    """A row for each text: ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``pairs``."""
    given = [" " + text if text else "" for text in texts]
    sides = [(_lists(ids := side.encode(given)), side.spelled, ids) for side in (one, other)]
    plain = [text.encode() for text in given]
    fine = np.logical_and(*(_spells(lists, spelled, plain) for lists, spelled, _ in sides))
    if not fine.all():
        sides = [(_lists([x if ok else b"" for x, ok in zip(ids, fine)]), spelled, ids) for _, spelled, ids in sides]
    left, right = (_ends(lists, spelled, name) for (lists, spelled, _), name in zip(sides, "ab"))
    met = left.join(right, ["doc", "end"], join_type="full outer", use_threads=False).combine_chunks()
    met = met.take(pc.sort_indices(pc.add(pc.shift_left(met["doc"].cast(pa.int64()), 40), met["end"])))

    # Each row is a stretch of bytes inside one token of either side; a token that has no end here goes on to its next row.
    doc, has = met["doc"].to_numpy(), [pc.is_valid(met[name]).to_numpy() for name in "ab"]
    links = pa.table({"doc": met["doc"], "a": pc.fill_null_backward(met["a"]), "b": pc.fill_null_backward(met["b"])})
    pairs = links.group_by(["doc", "a", "b"], use_threads=False).aggregate([([], "count_all")])
    pairs = pairs.take(pc.sort_indices(pairs["doc"])).combine_chunks()
    shut = has[0] & has[1]
    group = np.cumsum(shut) - shut
    tokens = [links[name].to_numpy()[own].astype(np.int64) for name, own in zip("ab", has)]
    last_of_text = np.append(doc[1:] != doc[:-1], True)[has[1]] if len(doc) else np.zeros(0, bool)
    after = [shut[has[0]].astype(np.int64), np.where(last_of_text, 2, shut[has[1]])]
    before = [np.concatenate([[0], np.cumsum(np.bincount(group[own], minlength=int(shut.sum())))]) for own in has]
    written = np.zeros(sum(map(len, tokens)), np.int64)
    written[np.arange(len(tokens[0])) + before[1][group[has[0]]]] = tokens[0] * 2 + after[0]
    written[np.arange(len(tokens[1])) + before[0][group[has[1]] + 1]] = tokens[1] * 3 + after[1] + 2 * len(one.spelled)
    numerals = _numerals(len(one.spelled), len(other.spelled)).take(pa.array(written))

    count = lambda docs: np.bincount(docs, minlength=len(texts))
    sizes = [pc.list_value_length(lists).to_numpy() for lists, *_ in sides]
    ends = np.frombuffer(numerals.buffers()[1], np.int64)[np.cumsum([0, *(sizes[0] + sizes[1])])] if len(written) else np.zeros(len(texts) + 1, np.int64)
    groups = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends.tobytes()), numerals.buffers()[2] or pa.py_buffer(b"")])
    fields = [pairs[name].combine_chunks().cast(pa.int32()) for name in ("a", "b", "count_all")]
    held = pa.array(np.cumsum([0, *count(pairs["doc"].to_numpy())]).astype(np.int32))
    columns = {"n_a": sizes[0], "n_b": sizes[1], "n_groups": count(doc[shut]), "n_links": count(doc)}
    table = pa.table({name: pa.array(x.astype(np.int64)) for name, x in columns.items()} | {"groups": groups.cast(pa.string())})
    return table.append_column("pairs", pa.ListArray.from_arrays(held, pa.StructArray.from_arrays(fields, ["a", "b", "times"])))


def align_tokens(docs: DataFrame, one: str, other: str) -> DataFrame:
    """The tokens of every text by two tokenizers, aligned: a row for each row of ``docs``.

    ``one`` and ``other`` are files: byte-level ones of the tokenizers library (``.json``) or SentencePiece models.  Both read
    the text after one space.  ``n_a`` and ``n_b`` count tokens, ``n_groups`` the places where
    tokens of both end, ``n_links`` the pairs of tokens that share bytes.  ``groups`` is the
    text ``a1,a2|b1;a3|b2,b3`` of ids; ``pairs`` has each linked pair of ids and how often it
    occurs.  Null and empty texts, and texts that either side's tokens don't spell out byte by
    byte, have no tokens: zeros and empty values.  Special tokens' strings are plain text.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), _SLICE):
                batch = whole.slice(low, _SLICE)
                found = aligned_slice(batch["text"].to_pylist(), _tokens(one), _tokens(other))
                yield from found.add_column(0, "doc_id", batch["doc_id"]).combine_chunks().to_batches()

    counts = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    return docs.select("doc_id", "text").mapInArrow(align, f"{counts}, groups string, pairs array<struct<a: int, b: int, times: int>>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``docs`` (how many rows have the pair) and ``best`` (no pair of ``a`` is in more): at most one row for each two ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pc.list_flatten(batch["pairs"])
            table = pa.table({name: pairs.field(name) for name in "ab"})
            found = table.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from found.rename_columns(["a", "b", "docs"]).combine_chunks().to_batches()

    partial = aligned.select("pairs").mapInArrow(count, "a int, b int, docs bigint")
    merged = saved(partial.groupBy("a", "b").agg(F.sum("docs").alias("docs")), "link-counts")
    return merged.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def with_link_scores(aligned: DataFrame, broadcast_rows: int = 2_000_000) -> DataFrame:
    """Adds ``n_best`` (links that are their first token's most frequent, ties included) and ``count_sum`` (documents with the link, over all links).

    ``pairs`` is dropped.  The pair counts are sent to every worker while they have at most ``broadcast_rows`` rows,
    and joined by a shuffle beyond that.
    """
    aligned = saved(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = saved(link_counts(aligned), "best-links")
    if counts.count() <= broadcast_rows:
        counts = F.broadcast(counts)
    links = aligned.select("_row", F.explode("pairs").alias("pair")).select("_row", "pair.*").join(counts, ["a", "b"])
    best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0))
    scores = links.groupBy("_row").agg(best.alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return aligned.drop("pairs").join(scores, "_row", "left").drop("_row").na.fill(0, ["n_best", "count_sum"])
