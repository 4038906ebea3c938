"""Removal of repeated passages by content-defined chunking.

A gear hash rolls over each text's bytes, and a chunk ends where its low bits
are zero.  The ends depend on the bytes before them alone, so text inserted
ahead of a passage doesn't shift the passage's chunks.  Chunks with the same
digest are the same passage; all but the first are cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.session import materialize

#: A random number for each byte value.
_GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)
#: Bytes hashed at a time; each window of them needs the 31 bytes before.
BLOCK, WINDOW = 1 << 20, 32


def cut_points(text: bytes, average: int) -> np.ndarray:
    """Places where a chunk may end: after a byte at which the gear hash of the
    last 32 bytes has log2(average) zero bits, and not within a character."""
    raw, found = np.frombuffer(text, np.uint8), []
    for at in range(0, len(raw), BLOCK):
        begin = max(0, at - WINDOW + 1)
        gear = _GEAR[raw[begin: at + BLOCK]]
        step = 1
        while step < WINDOW:  # double the window: the older half is shifted by its length
            gear[step:] += gear[:-step] << np.uint32(step)
            step *= 2
        # the highest bits depend on most bytes of the window
        ends = np.flatnonzero(gear >> np.uint32(32 - (average - 1).bit_length()) == 0) + begin + 1
        found.append(ends[ends > at])
    ends = np.concatenate(found) if found else np.zeros(0, np.int64)
    ends = ends[ends < len(raw)]
    return ends[(raw[ends] & 0xC0) != 0x80]


def chunks(text: bytes, least: int, average: int, most: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the chunks of a text, each of ``least`` to ``most``
    bytes but for the last, which may be shorter."""
    start = 0
    for end in [*cut_points(text, average).tolist(), len(text)]:
        while end - start > most:
            stop = start + most
            while stop > start + 1 and text[stop] & 0xC0 == 0x80:
                stop -= 1
            yield start, stop
            start = stop
        if end - start >= least or end == len(text) > start:
            yield start, end
            start = end


def drop_repeats(docs: DataFrame, least: int = 32, average: int = 32, most: int = 256, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, text, bytes_removed, chunks_removed) of every row of ``docs``, its
    text without the chunks that stand earlier in the corpus.

    Earlier is a smaller id, then an earlier place in the text.  An ending of
    under ``least`` bytes goes when it stands earlier as the ending after the
    same chunk, a whole text of that size when it stands earlier as a whole
    text; so nothing is left of exact copies.  Every shared passage much longer than
    ``least + average`` bytes holds a whole chunk and is found.  Null texts
    stay null.  Rows that repeat an id and its text keep the same chunks; null
    ids count as smallest.  Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, sizes, digests = [], [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                before = 0
                for i, j in chunks(text, least, average, most):
                    rows.append(row)
                    starts.append(i)
                    sizes.append(j - i)
                    # a short ending proves little alone, so it is compared with the chunk before it
                    passage = text[i if j - i >= least else before: j]
                    digests.append(hashlib.blake2b(passage, digest_size=16).digest())
                    before = i
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["id", "body", "start", "size", "d", "e"])

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text"))
    found = materialize(texts.where("text is not null").withColumn("text", F.col("text").cast("binary")).mapInArrow(
        cut, f"id {kind}, body long, start int, size int, d long, e long"), "chunks")
    place = F.struct("id", "body", "start")
    first = found.groupBy("d", "e").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = materialize(first.where("first <> last").drop("last"), "repeated-chunks")
    spans = (found.join(repeated, ["d", "e"]).where(~place.eqNullSafe(F.col("first"))).groupBy("id", "body")
             .agg(F.array_sort(F.collect_set(F.struct("start", "size"))).alias("spans")))
    spans = spans.select(F.struct("id", "body").alias("row"), "spans.start", "spans.size")
    joined = texts.select(F.struct("id", "body").alias("row"), "text").join(spans, "row", "left")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, gone, count = [], [], []
            for text, starts, sizes in zip(*(batch.column(c).to_pylist() for c in (1, 2, 3))):
                if starts:
                    ends = [0, *(i + n for i, n in zip(starts, sizes))]
                    text = b"".join(text[i:j] for i, j in zip(ends, [*starts, len(text)]))
                kept.append(text)
                gone.append(sum(sizes or ()))
                count.append(len(starts or ()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(gone, pa.int64()), pa.array(count, pa.int32())],
                ["id", "text", "bytes_removed", "chunks_removed"])

    return joined.select(F.col("row.id").alias("id"), F.col("text").cast("binary").alias("text"), "start", "size").mapInArrow(
        drop, f"id {kind}, text string, bytes_removed long, chunks_removed int")
