"""SimHash near-duplicates through a Gray-ordered hierarchical index.

A document's 64-bit fingerprint is the bitwise majority of its shingles'
hashes.  Fingerprints at most ``max_bits`` bits apart are linked, and linked
documents form classes.

Search: when two fingerprints differ in at most d bits, one of d + 1 equal
bands of them is the same.  So each distinct fingerprint is dealt out once per
band, rotated so that the band leads, in the order of its Gray rank: equal
bands are then neighbours, and among them fingerprints that share bits are.
Over each stretch of that order a tree is built whose upper nodes hold the bits
that all fingerprints below share.  A pair of nodes is dropped with everything
below it as soon as the shared bits that differ add up to more than d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.components import components
from tasador.session import materialize

SEED = 42
FANOUT = 8
#: Shingles hashed, node pairs compared, and fingerprints indexed at a time.
SHINGLES, PAIRS, STRETCH = 1 << 16, 1 << 20, 1 << 17
#: Fingerprints in one block of a band that goes on in the next stretch.
BLOCK = 1 << 12


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Bitwise majority of the XXH64 hashes of all shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    count = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES):
        spans = zip(starts[at: at + SHINGLES], ends[at: at + SHINGLES])
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], "<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(starts)).view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([text_fingerprint(x or b"", shingle_words) for x in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, f"id {kind}, fingerprint long")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each 64-bit word in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _bands(max_bits: int) -> list[int]:
    """First bit of each band, counted from the top, and 64 at the end."""
    return [64 * i // (max_bits + 1) for i in range(max_bits + 2)]


def _join_roots(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Unite the classes of i and j; ``label`` maps each member to its root."""
    while i.size:
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def linked(prints: np.ndarray, keys: np.ndarray, max_bits: int) -> np.ndarray:
    """Class roots of fingerprints in Gray order, linked within equal keys.

    Pairs of tree nodes are compared from the root down.  A pair goes when no
    key lies in both, when the bits shared below either node differ in more
    than ``max_bits`` places, or when all below is in one class already, so a
    dense group of thousands doesn't cost all its pairs.
    """
    n = len(prints)
    label = np.arange(n)
    ones, zeros, first, last = [prints], [prints], [keys], [keys]
    while len(ones[-1]) > 1:
        at = np.arange(0, len(ones[-1]), FANOUT)
        ones.append(np.bitwise_and.reduceat(ones[-1], at))
        zeros.append(np.bitwise_or.reduceat(zeros[-1], at))
        first.append(first[-1][at])
        last.append(last[-1][np.minimum(at + FANOUT, len(last[-1])) - 1])
    x, y = (v.ravel() for v in np.meshgrid(np.arange(FANOUT), np.arange(FANOUT), indexing="ij"))
    todo = [(len(ones) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > PAIRS // FANOUT**2 and level:
            half = len(a) // 2
            todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        if level == 0:
            _join_roots(label, a[a < b], b[a < b])
            continue
        at = np.arange(0, n, FANOUT**level)
        low, high = np.minimum.reduceat(label, at), np.maximum.reduceat(label, at)
        apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        a, b = a[apart], b[apart]
        level -= 1
        a, b = (a[:, None] * FANOUT + x).ravel(), (b[:, None] * FANOUT + y).ravel()
        inside = (a <= b) & (b < len(ones[level]))
        a, b = a[inside], b[inside]
        near = (a == b) | (last[level][a] == first[level][b])
        a, b = a[near], b[near]
        one_a, one_b = ones[level][a], ones[level][b]
        shared = ~((one_a ^ zeros[level][a]) | (one_b ^ zeros[level][b]))
        near = np.bitwise_count((one_a ^ one_b) & shared) <= max_bits
        if near.any():
            todo.append((level, a[near], b[near]))
    return label


def _links(ids: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    moved = label != np.arange(len(label))
    return ids[moved], ids[label[moved]]


_LINKS = "a long, b long, band int, key long, part long, ones long, zeros long, prints binary, ids binary"


def _within_stretches(cuts: list[int], max_bits: int):
    """Links inside each stretch of the order, and as blocks the fingerprints
    of its first and last key, which the neighbouring stretches may share."""
    shifts = np.array([64 - (b - a) for a, b in zip(cuts, cuts[1:])], np.uint64)

    def stretch(band: int, rank: np.ndarray, ids: np.ndarray, part: int) -> Iterator[pa.RecordBatch]:
        prints = rank ^ (rank >> np.uint64(1))
        keys = prints >> shifts[band]
        a, b = _links(ids, linked(prints, keys, max_bits))
        rows = [(int(i), int(j), *[None] * 7) for i, j in zip(a, b)]
        # equal keys are neighbours, but in Gray order keys don't ascend
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        low, high = (int(changes[0]), int(changes[-1])) if changes.size else (len(keys), 0)
        for i, j in {(0, low), (high, len(keys))}:
            for at in range(i, j, BLOCK):
                p, d = prints[at: min(j, at + BLOCK)], ids[at: min(j, at + BLOCK)]
                ones, zeros = (f(p).view(np.int64) for f in (np.bitwise_and.reduce, np.bitwise_or.reduce))
                rows.append((None, None, band, int(keys[i]), part, int(ones), int(zeros), p.tobytes(), d.tobytes()))
        names = [x.split()[0] for x in _LINKS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, number = [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal held, rows, number
            if held:
                part, band, rank, ids = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in held])
                                         for c in range(4))
                rank = (rank ^ np.int64(-2**63)).view(np.uint64)
                for x in np.unique(band):
                    one = band == x
                    yield from stretch(int(x), rank[one], ids[one], (int(part[0]) << 32) + number)
                    number += 1
            held, rows = [], 0

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= STRETCH:
                yield from flush()
        yield from flush()

    return run


def _between_blocks(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, q, i, j in zip(*(batch.column(c).to_pylist() for c in range(4))):
                prints, ids = np.frombuffer(p + q, np.uint64), np.frombuffer(i + j, np.int64)
                order = np.argsort(gray_rank(prints))
                a, b = _links(ids[order], linked(prints[order], np.zeros(len(order), np.uint64), max_bits))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def close_pairs(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits.

    ``distinct`` holds one row (id, fingerprint) per fingerprint.  Every class
    of close fingerprints comes out connected, but not as all its pairs.
    """
    cuts = _bands(max_bits)
    ranked = None
    for band, start in enumerate(cuts[:-1]):
        x = F.col("fingerprint")
        if start:
            x = F.shiftleft(x, start).bitwiseOR(F.shiftrightunsigned(x, 64 - start))
        for shift in (1, 2, 4, 8, 16, 32):
            x = x.bitwiseXOR(F.shiftrightunsigned(x, shift))
        # flip the top bit so that signed order is the order of the rank
        one = distinct.select(F.lit(band).alias("band"), x.bitwiseXOR(F.lit(-2**63)).alias("rank"), "id")
        ranked = one if ranked is None else ranked.union(one)
    ordered = ranked.repartitionByRange("band", "rank").sortWithinPartitions("band", "rank")
    found = materialize(ordered.select(F.spark_partition_id().cast("long").alias("part"), "band", "rank", "id")
                        .mapInArrow(_within_stretches(cuts, max_bits), _LINKS), "simhash-links")
    blocks = found.where("band is not null")
    left, right = blocks.alias("l"), blocks.alias("r")
    shared = "~((l.ones ^ l.zeros) | (r.ones ^ r.zeros))"
    pairs = left.join(right, F.expr(f"l.band = r.band and l.key = r.key and l.part < r.part "
                                    f"and bit_count((l.ones ^ r.ones) & {shared}) <= {max_bits}"))
    across = pairs.selectExpr("l.prints p", "r.prints q", "l.ids i", "r.ids j").mapInArrow(
        _between_blocks(max_bits), "a long, b long")
    return found.where("a is not null").select("a", "b").union(across)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Fingerprint and class of every document: (id, fingerprint, component).

    The class is the smallest id reachable over links of at most ``max_bits``
    differing bits.  Words are separated by ASCII white space and only A-Z is
    lower-cased.  A text with fewer words than a shingle is one shingle; null,
    empty and blank texts have fingerprint 0, which links like any other.
    Ids may be of any type that has an order.  Rows with a null id are left out; rows that repeat an id are kept, each
    with its own fingerprint.  Other columns of ``docs`` are ignored.
    """
    prints = materialize(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words), "simhash")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash-distinct")
    links = close_pairs(distinct.select("fingerprint", F.col("fingerprint").alias("id")), max_bits)
    named = distinct.join(components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    smallest = named.groupBy("root").agg(F.min("least").alias("component"))
    return prints.join(named.join(smallest, "root"), "fingerprint").select("id", "fingerprint", "component")
