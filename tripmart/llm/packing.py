"""Packing documents into training sequences by harmonic classes, each worker on its own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripmart.llm.tokens import encoder

_SCHEMA = "doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_TYPES = pa.schema(
    [(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (x.split() for x in _SCHEMA.split(", "))]
)


class HarmonicPacker:
    """Fills sequences of ``capacity`` ids: class k holds pieces of at most capacity / k ids, k to a sequence.

    A document's whole sequences are cut off first.  The rest is a piece of the class it
    fits if that wastes at most one part in ``slack`` of its place, and else loses
    a piece that fills a place of the next class exactly.  ``close`` joins what the open
    sequences hold; its last few sequences shrink to powers of two.
    """

    def __init__(self, capacity: int = 1024, classes: int = 64, slack: int = 64):
        self.capacity, self.classes, self.slack = capacity, min(classes, capacity), slack
        self._open: dict[int, list[tuple[int, int, bytes, int]]] = {}
        self._sequences = 0

    def cut(self, length: int) -> Iterator[tuple[int, int]]:
        """The class and length of each piece of a document."""
        for _ in range(length // self.capacity):
            yield 1, self.capacity
        length %= self.capacity
        while length:
            kind = min(self.capacity // length, self.classes)
            place = self.capacity // kind
            if kind < self.classes and (place - length) * self.slack > place:
                kind += 1
                yield kind, self.capacity // kind
                length -= self.capacity // kind
            else:
                yield kind, length
                length = 0

    def _sequence(self, pieces: list[tuple[int, int, bytes, int]]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids) // 4, ids, total, self._sequences, offset
            offset += len(ids) // 4
        self._sequences += 1

    def add(self, doc: int, ids: bytes) -> Iterator[tuple]:
        """Rows of the sequences that a document of 32-bit ids completes."""
        start, total = 0, len(ids) // 4
        for kind, length in self.cut(total):
            held = self._open.setdefault(kind, [])
            held.append((doc, start, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(held) == kind:
                yield from self._sequence(self._open.pop(kind))

    def close(self) -> Iterator[tuple]:
        left = [piece for _, held in sorted(self._open.items()) for piece in held]
        rest = sum(len(ids) // 4 for _, _, ids, _ in left)
        self._open = {}
        sizes = [self.capacity] * (rest // self.capacity)
        sizes += [1 << bit for bit in reversed(range(self.capacity.bit_length())) if (rest % self.capacity) >> bit & 1]
        for size in sizes:
            taken = []
            while size:
                doc, start, ids, total = left.pop(0)
                if len(ids) // 4 > size:
                    left.insert(0, (doc, start + size, ids[4 * size :], total))
                    ids = ids[: 4 * size]
                taken.append((doc, start, ids, total))
                size -= len(ids) // 4
            yield from self._sequence(taken)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Every id of every document in exactly one piece of one sequence of at most ``capacity`` ids.

    Rows are pieces: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  ``tokenizer`` is a file of the tokenizers library;
    ``end_id`` ends each document.  Null and empty texts are that id alone; repeated
    rows are packed as often as they occur.  Each task packs the documents it reads, so no row is
    shuffled and a lost task repeats only its own sequences.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, packer = TaskContext.get().partitionId() << 40, HarmonicPacker(capacity)
        end, rows = np.array([end_id], "<u4").tobytes(), []

        def table() -> pa.RecordBatch:
            columns = [list(x) for x in zip(*rows)]
            columns[5] = [base + x for x in columns[5]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES.types)], schema=_TYPES)

        for whole in batches:
            for low in range(0, len(whole), 250):
                batch = whole.slice(low, 250)
                for doc, ids in zip(batch["doc_id"].to_pylist(), map(encoder(tokenizer).encode, batch["text"].to_pylist())):
                    rows += packer.add(doc, ids + end)
                if rows:
                    yield table()
                    rows = []
        rows += packer.close()
        if rows:
            yield table()

    return docs.select("doc_id", "text").mapInArrow(pack, _SCHEMA)
