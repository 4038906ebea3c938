"""Content-defined chunks: their bounds, their resistance to shifts, and the
removal of repeats against a direct pass over all chunks."""

from __future__ import annotations

import random

from tasador.llm import chunks as c


def test_chunks_cover_the_text_and_resist_shifts(monkeypatch):
    rng = random.Random(1)
    text = "".join(rng.choice("abcde é梦\n") for _ in range(30_000)).encode()
    spans = list(c.chunks(text, 32, 32, 256))
    assert b"".join(text[i:j] for i, j in spans) == text
    assert all(32 <= j - i <= 256 for i, j in spans[:-1])
    assert all(text[i:j].decode() for i, j in spans)
    pieces = {text[i:j] for i, j in spans}
    moved = b"xyz" + text[:500] + b"!" + text[500:]
    assert len(pieces - {moved[i:j] for i, j in c.chunks(moved, 32, 32, 256)}) < 15
    whole = c.cut_points(text, 32).tolist()
    monkeypatch.setattr(c, "BLOCK", 1000)
    assert c.cut_points(text, 32).tolist() == whole
    gear = lambda end: sum(int(c._GEAR[text[end - 1 - j]]) << j for j in range(min(32, end))) % 2**32
    assert whole == [e for e in range(1, len(text)) if gear(e) >> 27 == 0 and text[e] & 0xC0 != 0x80]
    assert list(c.chunks(b"", 32, 32, 256)) == [] and len(list(c.chunks(b"a" * 10_000, 32, 32, 256))) >= 40


def test_repeats_lose_all_but_their_first_place(spark):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choice("abcdefghilmnoé") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    shared = [words(60) for _ in range(5)]
    rows = [(i, words(rng.randrange(80)) + rng.choice(["", *shared]) + words(rng.randrange(80))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "short"), (303, "short"), (304, rows[5][1]), (304, rows[5][1]), (None, shared[0]), (305, "same " * 5000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, body int")
    seen, want = {}, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        kept, before = b"", 0
        for a, b in c.chunks((text or "").encode(), 32, 32, 256):
            piece = text.encode()[a if b - a >= 32 else before:b]
            if seen.setdefault(piece, (i, text, a)) == (i, text, a):
                kept += text.encode()[a:b]
            before = a
        want.append((i, None if text is None else kept.decode()))
    got = c.drop_repeats(docs)
    assert sorted(map(repr, ((r.id, r.text) for r in got.collect()))) == sorted(map(repr, want))
    texts = {r.id: r for r in got.collect()}
    late = [i for i, t in rows[150:300] if any(s in t for s in shared)]
    assert all(texts[i].bytes_removed > 100 for i in late)
    assert all(texts[i].bytes_removed == 0 for i, t in rows[:300] if not any(s in t for s in shared))
    assert c.drop_repeats(docs.limit(0)).count() == 0


def test_nothing_is_left_of_exact_copies(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdefgh é") for _ in range(n)) for n in (1, 5, 31, *range(32, 400, 9))]
    rows = [(i + 1000 * copy, t) for copy in range(3) for i, t in enumerate(texts)]
    # the same short ending after another text stays
    rows += [(5000, "".join(rng.choice("xyz") for _ in range(200)) + texts[1])]
    got = {r.id: r.text for r in c.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: t if i < 1000 or i == 5000 else "" for i, t in rows}
