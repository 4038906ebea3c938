"""Removal of exact repeats of a minimum length, found with suffix arrays.

A byte goes when a string of ``least`` bytes that covers it also stands in a
document with a smaller id.

No suffix array of the whole corpus is built.  Each string of ``least`` bytes is
known by its anchor: of the short runs of bytes in it, the one with the smallest
hash.  Neighbouring strings mostly share their anchor, so a text falls into a
few overlapping stretches, and equal strings always lie in stretches with equal
anchors.  Stretches whose anchor stands in one document only are left out; the
rest is dealt out by anchor.  A task joins its stretches to one text, sorts its
suffixes, and derives common prefixes from the Burrows-Wheeler transform by
increasing length: intervals of suffixes with a common prefix are extended
backward, level by level, and the walk stops at ``least`` bytes.  What is still
undivided then is a repeat.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.session import materialize

#: Bytes of an anchor.
GRAM = 16
#: Stretches of one anchor beyond which it is dealt out string by string, so
#: that an anchor found in a third of all documents isn't one task's.
HOT = 1 << 15
#: Bytes of text looked at, and joined for one suffix array, at a time.
BLOCK, JOINED = 1 << 20, 1 << 17
#: Share of the documents, and rows for each partition, from which the bounds of
#: the partitions by anchor are taken.  They even out the tasks only.
SAMPLED, PER_PARTITION = 1 / 64, 50

_LOW = np.uint64((1 << 24) - 1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_DISTINCT = np.uint64(7)
#: Where a string stands: document, hash of its text and byte, packed so that
#: packed places have the order of (document, hash, byte).
_PLACES = np.dtype([("id", ">u8"), ("body", ">u4"), ("start", ">u4")])


def _hashed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of short runs of bytes, given as their two halves."""
    value = (first * _A) ^ (second * _B >> _DISTINCT)
    value *= _B
    value ^= value >> np.uint64(32)
    return value & ~_LOW


def stretches(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, more, offset) of each stretch of a text: the strings of
    ``least`` bytes from ``start`` to ``start + more`` have the same anchor, which
    stands ``offset`` bytes behind ``start``."""
    width, found = least - GRAM + 1, []
    for at in range(0, len(text) - least + 1, BLOCK):
        part = text[at: at + BLOCK + least - 1]
        n = len(part) - GRAM + 1
        words = np.empty(len(part) - 7, np.uint64)  # the eight bytes from each place on
        for k in range(min(8, len(words))):
            words[k::8] = np.frombuffer(part, "<u8", (len(words) - k + 7) // 8, k)
        # the low bits hold the place, so that the first of equal hashes is the smallest
        low, size = _hashed(words[:n], words[8: 8 + n]) | np.arange(n, dtype=np.uint64), 1
        while 2 * size <= width:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        count = n - width + 1
        low = np.minimum(low[:count], low[width - size: width - size + count])
        start = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
        low = low[start]
        found.append((low >> np.uint64(24), start + at, np.diff(np.append(start, count)) - 1, (low & _LOW).astype(np.int64) - start))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))


def _beginnings(text: np.ndarray) -> np.ndarray:
    """The first eight bytes of all rotations, as numbers of the same order."""
    windows = np.lib.stride_tricks.sliding_window_view(np.resize(text, len(text) + 7), 8)
    return windows.copy().view(">u8").ravel().astype(np.uint64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all rotations of a text whose last byte stands only there."""
    n, words = len(text), _beginnings(text)
    order = np.argsort(words)
    first = np.concatenate(([True], words[order][1:] != words[order][:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    size = 8
    while not first.all():
        slot = np.flatnonzero(~(first & np.append(first[1:], True)))  # rows that share their rank
        rows = order[slot]
        key = rank[rows] * n + rank[(rows + size) % n]
        by = np.argsort(key)
        rows, key = rows[by], key[by]
        order[slot] = rows
        first[slot] = np.concatenate(([True], key[1:] != key[:-1]))
        rank[rows] = np.maximum.accumulate(np.where(first[slot], slot, 0))
        size *= 2
    return order


def repeated_prefixes(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For each row of a suffix array: whether it shares fewer than ``least``
    bytes with the row before.

    Rows of the transform with the same byte keep their order when that byte is
    put in front of their suffixes.  So two neighbours after that step share
    one byte more than their sources do, which is the least of what all rows
    between the sources share.  Starting with rows that share less than an
    anchor's length, each level finds the rows that share exactly one byte more.
    """
    source = np.argsort(text[order - 1], kind="stable")
    shared, words = min(GRAM, least), _beginnings(text)
    known = np.arange(len(text)) == 0
    for at in range(0, shared, 8):
        part = words[(order + at) % len(text)] >> np.uint64(8 * max(at + 8 - shared, 0))
        known[1:] |= part[1:] != part[:-1]
    rows = np.flatnonzero(~known).astype(np.int32)
    low, high = source[rows - 1].astype(np.int32), source[rows].astype(np.int32)
    for _ in range(shared, least):
        below = np.cumsum(known, dtype=np.int32)
        new = below[high] > below[low]
        if not new.any():
            break
        known[rows[new]] = True
        rows, low, high = rows[~new], low[~new], high[~new]
    return known


def earlier(strings: list[bytes], owners: np.ndarray, least: int) -> list[int]:
    """For each string, as bits, the places in it at which ``least`` bytes start
    that also stand in a string with a smaller owner."""
    sizes = np.array([len(s) + 1 for s in strings])
    text = np.frombuffer(b"\xfe".join(strings) + b"\xff", np.uint8)  # bytes that no UTF-8 text has
    order = suffix_array(text)
    group = np.cumsum(repeated_prefixes(text, order, least)) - 1
    which = np.repeat(np.arange(len(strings)), sizes)
    owner = owners[which[order]]
    smallest = np.minimum.reduceat(owner, np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))))
    at = order[smallest[group] < owner]
    place = at - (np.cumsum(sizes) - sizes)[which[at]]
    real = place + least < sizes[which[at]]
    bits = np.zeros(len(strings), np.int64)
    np.bitwise_or.at(bits, which[at][real], np.int64(1) << place[real])
    return bits.tolist()


def _anchors(least: int, bounds: np.ndarray):
    """The stretches of every text, and the partition that each belongs to: how
    many of the ascending (anchor, id) ``bounds`` don't lie beyond it."""
    first, ids = bounds[:, 0], bounds[:, 1]

    def partition(anchor: np.ndarray, owner: np.ndarray) -> np.ndarray:
        low, high = np.searchsorted(first, anchor, "left"), np.searchsorted(first, anchor, "right")
        for i in np.flatnonzero(high > low):  # anchors that are bounds themselves go on by id
            low[i] += np.searchsorted(ids[low[i]: high[i]], owner[i], "right")
        return low.astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                some = batch.slice(part, 500)
                found = [stretches(x, least) for x in some.column(0).to_pylist()]
                row = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
                anchor, start, more, offset = (np.concatenate(x) for x in zip(*found))
                owner = some.column(1).to_numpy()[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(owner), some.column(2).take(pa.array(row)),
                     pa.array(start << 13 | offset << 7 | more << 1),
                     pa.array(partition(anchor, owner))], ["anchor", "id", "body", "place", "part"])

    return run


def _by_anchor(texts: DataFrame, least: int) -> DataFrame:
    """The stretches of all texts, dealt out by ranges of (anchor, id), so that
    even one anchor's rows are spread.

    Bounds from a few documents spare a second look at every text, which Spark's
    own range partitioning would need.
    """
    schema = "anchor long, id long, body int, place long, part int"
    count = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    some = texts.sample(SAMPLED, seed=0).mapInArrow(_anchors(least, np.zeros((0, 2), np.int64)), schema)
    rows = sorted(some.select("anchor", "id").orderBy(F.xxhash64("anchor", "id", "place")).limit(count * PER_PARTITION).collect())
    bounds = np.array([rows[len(rows) * i // count] for i in range(1, count)] if rows else [], np.int64).reshape(-1, 2)
    return texts.mapInArrow(_anchors(least, bounds), schema).repartitionById(count, "part").drop("part")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor and document, those whose anchor has several
    documents.

    The lowest bit of ``place`` marks anchors with many rows, and those at the
    partition's ends, which may go on in the next one.
    """
    def kept(anchor: np.ndarray, ids: np.ndarray, body: np.ndarray, place: np.ndarray, edge: bool) -> pa.RecordBatch:
        start = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        size = np.diff(np.append(start, len(anchor)))
        end = start + size - 1
        several, hot = (ids[start] != ids[end]) | (body[start] != body[end]), size > HOT
        if edge:
            several[0] = hot[0] = True
        keep = np.repeat(several, size)
        columns = ids, body, place | np.repeat(hot, size)
        return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], ["id", "body", "place"])

    held, first = None, True
    for batch in batches:
        new = [batch.column(c).to_numpy() for c in range(4)]
        if not len(new[0]):
            continue
        held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        # the last anchor's rows wait for the next batch
        cut = int(np.searchsorted(held[0], held[0][-1], "left"))
        if cut:
            yield kept(*(x[:cut] for x in held), edge=first)
            held, first = [x[cut:] for x in held], False
    if held is not None:
        yield kept(*held, edge=True)


def _strings(text: bytes, places: list[int], least: int) -> Iterator[tuple[int, int]]:
    """(start, end) of what is compared for each place: the whole stretch, or
    each of its strings where the anchor is hot."""
    for place in places:
        start, more = place >> 13, place >> 1 & 63
        if place & 1:
            yield from ((i, i + least) for i in range(start, start + more + 1))
        else:
            yield start, start + more + least


def _ends(lists: pa.ListArray) -> np.ndarray:
    """Where each row's values start and end in the flattened lists."""
    return np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))


def _key(string: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(string, digest_size=8).digest(), "little", signed=True)


def _dealt(least: int):
    """The distinct strings of a batch, each followed by its first place, under
    the anchor that equal ones share.

    Anchors are hashed again from the texts: stored with the places, they would
    take twice the room of these.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("id", "ascending"), ("body", "ascending")])
            texts, ends = batch.column(2).to_pylist(), _ends(batch.column(3))
            places = batch.column(3).flatten().to_numpy()
            if not len(places):
                continue
            row = np.repeat(np.arange(len(texts)), np.diff(ends))
            begins = np.cumsum([0, *map(len, texts)])[row]
            grams = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(texts), np.uint8), GRAM)
            halves = grams[begins + (places >> 13) + (places >> 7 & 63)].view("<u8")
            anchors = (_hashed(halves[:, 0], halves[:, 1]) >> np.uint64(24)).astype(np.int64).tolist()
            first = np.empty(len(places), _PLACES)
            first["id"] = batch.column(0).to_numpy()[row].view(np.uint64) ^ np.uint64(1 << 63)
            first["body"], first["start"] = batch.column(1).to_numpy()[row].astype(np.int64) + (1 << 31), places >> 13
            firsts, places = first.tobytes(), places.tolist()
            seen: set[bytes] = set()
            keys, strings = [], []
            for text, low, high in zip(texts, ends[:-1].tolist(), ends[1:].tolist()):
                for n in range(low, high):
                    place, at = places[n], n * _PLACES.itemsize
                    if place & 1:
                        for i, j in _strings(text, [place], least):
                            string = text[i:j]
                            if string not in seen:
                                seen.add(string)
                                keys.append(_key(string))
                                strings.append(string + firsts[at: at + 12] + struct.pack(">I", i))
                    else:
                        i = place >> 13
                        string = text[i: i + (place >> 1 & 63) + least]
                        if string not in seen:
                            seen.add(string)
                            keys.append(anchors[n])
                            strings.append(string + firsts[at: at + _PLACES.itemsize])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(strings, pa.binary())], ["anchor", "string"])

    return run


def _compared(least: int):
    """Bits of what each string repeats, for the document that has it first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings: list[bytes] = []
        firsts: list[bytes] = []
        alone: list[tuple[bytes, bytes]] = []
        seen: dict[bytes, bytes] = {}
        held, last = 0, None

        def close_anchor() -> int:
            """Put the last anchor's strings with those to compare; a single one
            has nothing to be compared with."""
            if len(seen) > 1:
                strings.extend(seen)
                firsts.extend(seen.values())
            else:
                alone.extend(seen.items())
            size = sum(map(len, seen))
            seen.clear()
            return size

        def flush() -> pa.RecordBatch:
            place = np.frombuffer(b"".join(firsts + [f for _, f in alone]), _PLACES)
            ids, body = place["id"].astype(np.uint64), place["body"].astype(np.int64)
            bits = []
            if strings:
                order = np.lexsort((body[:len(strings)], ids[:len(strings)]))
                by_id, by_body = ids[order], body[order]
                new = np.concatenate(([False], (by_id[1:] != by_id[:-1]) | (by_body[1:] != by_body[:-1])))
                owner = np.empty(len(strings), np.int64)
                owner[order] = np.cumsum(new)
                bits = earlier(strings, owner, least)
            size = [len(s) for s in strings] + [len(s) for s, _ in alone]
            bits += [0] * len(alone)
            for x in (strings, firsts, alone):
                x.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array((ids ^ np.uint64(1 << 63)).view(np.int64)), pa.array((body - (1 << 31)).astype(np.int32)),
                 pa.array(place["start"].astype(np.int64)), pa.array(size, pa.int32()), pa.array(bits, pa.int64())],
                ["id", "body", "start", "size", "bits"])

        for batch in batches:
            for anchor, row in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last:
                    held += close_anchor()
                    last = anchor
                    if held >= JOINED:
                        yield flush()
                        held = 0
                string, first = row[:-_PLACES.itemsize], row[-_PLACES.itemsize:]
                known = seen.get(string)
                if known is None or first < known:
                    seen[string] = first
        if close_anchor() + held:
            yield flush()

    return run


def removed_spans(text: bytes, places: list[int], firsts: Iterator[tuple[int, int, int]], least: int) -> list[tuple[int, int]]:
    """Maximal stretches of bytes to remove.  ``firsts`` has (start, size, bits) of
    the strings that no smaller document has as a whole; all others of
    ``places`` go."""
    own = {text[i: i + size]: bits for i, size, bits in firsts}
    found = []
    for i, j in _strings(text, places, least):
        bits = own.get(text[i:j])
        if bits is None or bits == (2 << (j - i - least)) - 1:
            found.append((i, j))
        elif bits:
            found += [(i + k, i + k + least) for k in range(j - i - least + 1) if bits >> k & 1]
    spans: list[tuple[int, int]] = []
    for i, j in sorted(found):
        if spans and i <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(j, spans[-1][1])
        else:
            spans.append((i, j))
    return spans


def drop_repeats(docs: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bytes, spans, kept) of every row: the length of its text in bytes,
    the (start, end) of removed bytes, and the bytes that stay.

    Ids are integers; a repeat within a document isn't removed.  Of rows that
    repeat an id, equal ones are alike, and others count as documents of their
    own, in the order of a hash of their text.  Null texts count as empty.
    Rows with a null id stay as they are and are compared with none.  ``least``
    lies between 17 and 79 bytes.  Other columns are ignored.
    """
    if not GRAM < least < GRAM + 64:
        raise ValueError(f"least must be from {GRAM + 1} to {GRAM + 63}")
    spark = docs.sparkSession
    # stage tables are written once, so the shuffles behind them can go at once
    tidy = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(tidy)
    spark.conf.set(tidy, "true")
    try:
        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("body"),
                            F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
        known = texts.where("id is not null")
        anchors = _by_anchor(known.where(F.length("text") >= least).select("text", "id", "body"), least)
        order = "anchor", "id", "body"
        shared = materialize(
            anchors.sortWithinPartitions(*order).mapInArrow(_shared, "id long, body int, place long")
            .groupBy("id", "body").agg(F.collect_list("place").alias("places")), "repeat-places")
        dealt = known.join(shared, ["id", "body"]).select("id", "body", "text", "places").mapInArrow(
            _dealt(least), "anchor long, string binary")
        firsts = materialize(dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
            _compared(least), "id long, body int, start long, size int, bits long"), "repeat-strings")
    finally:
        spark.conf.set(tidy, before)
    firsts = firsts.groupBy("id", "body").agg(F.collect_list(F.struct("start", "size", "bits")).alias("firsts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            own = batch.column(3).flatten()
            own = [own.field(c).to_numpy().tolist() for c in range(3)]
            ends = _ends(batch.column(3)).tolist()
            for text, places, low, high in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), ends, ends[1:]):
                gone = removed_spans(text, places or [], zip(*(c[low:high] for c in own)), least)
                left = zip([0, *(j for _, j in gone)], [*(i for i, _ in gone), len(text)])
                sizes.append(len(text))
                spans.append([{"start": i, "end": j} for i, j in gone])
                kept.append(b"".join(text[i:j] for i, j in left))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                                             ["id", "bytes", "spans", "kept"])

    found = shared.join(firsts, ["id", "body"], "left").select("id", "body", "places", "firsts")
    return texts.join(found, ["id", "body"], "left").select("id", "text", "places", "firsts").mapInArrow(
        cut, "id long, bytes long, spans array<struct<start:long,end:long>>, kept binary")
