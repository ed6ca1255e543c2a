"""Token-id files in patched frame-of-reference blocks, written and read by Spark.

A file is a run of segments, each followed by one line feed.  A segment holds whole
documents in order:

- header: magic ``TIDS``, then as unsigned 64-bit integers its bytes, documents,
  ids and blocks;
- for each document its id and number of ids (signed 64-bit integers);
- for each block the byte, from the segment's first, at which it starts (unsigned 64-bit);
- blocks of 1,024 ids, the last one filled up with its first id.

A block is its smallest id (unsigned 32-bit), the bit width w and the number of exceptions
(unsigned 16-bit each), then w planes of 1,024 bits (bit 0 first) of each id less the
smallest, then the exceptions: places (unsigned 16-bit) and full differences
(unsigned 32-bit) of the ids that w bits don't hold.  All numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tokens import encoder

BLOCK = 1024
_MAGIC = b"TIDS"
_HEAD = len(_MAGIC) + 4 * 8
_BLOCK_HEAD = 8


def pack_blocks(ids: np.ndarray, percentile: float = 0.95) -> tuple[bytes, np.ndarray]:
    """The blocks of some ids, and where each starts.

    A block's width holds the given share of its differences; the others are exceptions.
    """
    if not len(ids):
        return b"", np.zeros(0, np.uint64)
    blocks = -(-len(ids) // BLOCK)
    rows = np.full(blocks * BLOCK, ids[(blocks - 1) * BLOCK], np.uint32)
    rows[: len(ids)] = ids
    rows = rows.reshape(blocks, BLOCK)
    lowest = rows.min(1)
    rows = rows - lowest[:, None]
    bits = np.frexp(rows.astype(np.float64))[1].astype(np.uint8)
    rank = min(int(percentile * BLOCK), BLOCK - 1)
    widths = np.partition(bits, rank, axis=1)[:, rank]
    odd = bits > widths[:, None]
    planes = [np.packbits((rows >> np.uint32(bit)).astype(np.uint8) & 1, axis=1) for bit in range(int(widths.max()))]
    out, starts, at = [], np.zeros(blocks, np.uint64), 0
    exceptions = odd.sum(1)
    for row in range(blocks):
        width, starts[row] = int(widths[row]), at
        part = [lowest[row].astype("<u4").tobytes(), np.array([width, exceptions[row]], "<u2").tobytes()]
        part += [planes[bit][row].tobytes() for bit in range(width)]
        if exceptions[row]:
            places = np.flatnonzero(odd[row])
            part += [places.astype("<u2").tobytes(), rows[row, places].astype("<u4").tobytes()]
        out += part
        at += sum(map(len, part))
    return b"".join(out), starts


def unpack_blocks(data: bytes, starts: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks that start at ``starts``."""
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for row, at in enumerate(map(int, starts)):
        lowest = np.frombuffer(data, "<u4", 1, at)[0]
        width, odd = map(int, np.frombuffer(data, "<u2", 2, at + 4))
        at += _BLOCK_HEAD
        planes = np.frombuffer(data, np.uint8, width * BLOCK // 8, at).reshape(width, BLOCK // 8)
        for bit, plane in enumerate(np.unpackbits(planes, axis=1)):
            out[row] |= plane.astype(np.uint32) << np.uint32(bit)
        at += width * BLOCK // 8
        if odd:
            out[row, np.frombuffer(data, "<u2", odd, at)] = np.frombuffer(data, "<u4", odd, at + 2 * odd)
        out[row] += lowest
    return out.ravel()[:count]


def segment(docs: list[int], ids: list[bytes]) -> bytes:
    """One segment of the format, from documents and their 32-bit ids."""
    index = np.array([docs, [len(x) // 4 for x in ids]], "<i8").T.tobytes()
    values = np.frombuffer(b"".join(ids), "<u4")
    data, starts = pack_blocks(values)
    first = _HEAD + len(index) + 8 * len(starts)
    head = np.array([first + len(data), len(docs), len(values), len(starts)], "<u8").tobytes()
    return b"".join([_MAGIC, head, index, (starts + np.uint64(first)).astype("<u8").tobytes(), data])


def segments(file: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, ids per document and all ids of each segment of a file."""
    held, at = memoryview(file), 0
    while at < len(held):
        if bytes(held[at : at + 4]) != _MAGIC:
            raise ValueError(f"no segment starts at byte {at}")
        size, docs, count, blocks = map(int, np.frombuffer(held, "<u8", 4, at + 4))
        own = held[at : at + size]
        index = np.frombuffer(own, "<i8", 2 * docs, _HEAD).reshape(docs, 2)
        starts = np.frombuffer(own, "<u8", blocks, _HEAD + 16 * docs)
        yield index[:, 0], index[:, 1], unpack_blocks(own, starts, count)
        at += size + 1


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, segment_ids: int = 1 << 20) -> None:
    """Writes the ids of every text, ended by ``end_id``, in ascending ``doc_id`` over the files in their names' order.

    Files go through Spark's own writer to any file system it knows, so a lost task leaves no
    partial file.  Null and empty texts are the end id alone.  Rows with one ``doc_id`` are
    written one after another.  Without documents the folder holds no segment.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, names, held, size = np.array([end_id], "<u4").tobytes(), [], [], 0

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([segment(names, held)], pa.binary())], ["segment"])

        for whole in batches:
            for low in range(0, len(whole), 250):
                batch = whole.slice(low, 250)
                for doc, ids in zip(batch["doc_id"].to_pylist(), map(encoder(tokenizer).encode, batch["text"].to_pylist())):
                    names.append(doc)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= segment_ids:
                        yield done()
                        names, held, size = [], [], 0
        if names:
            yield done()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # a cast keeps every byte, and the text writer writes them as they are
    ordered.mapInArrow(write, "segment binary").select(F.col("segment").cast("string")).write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the files' documents: ``file`` (its number), ``position`` (ids before it in the file), ``doc_id``, ``tokens``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"]):
                before = 0
                for docs, counts, ids in segments(content.as_buffer()):
                    ends = np.cumsum(counts)
                    offsets = pa.array(np.concatenate([[0], ends * 4]), pa.int64()).buffers()[1]
                    tokens = pa.Array.from_buffers(pa.large_binary(), len(docs), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                    columns = [pa.array(np.full(len(docs), file)), pa.array(before + ends - counts), pa.array(docs), tokens.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["file", "position", "doc_id", "tokens"])
                    before += int(ends[-1]) if len(ends) else 0

    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("bigint").alias("file")
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(number, "content")
    return files.mapInArrow(read, "file bigint, position bigint, doc_id bigint, tokens binary")


def with_start(docs: DataFrame) -> DataFrame:
    """Adds ``start``: the ids of all documents before each one, over all files.  ``docs`` has ``n_tokens`` for each row."""
    sizes = docs.groupBy("file").agg(F.sum("n_tokens").alias("_size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = sizes.select("file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return docs.join(starts, "file").withColumn("start", F.col("position") + F.col("_before")).drop("_before")
