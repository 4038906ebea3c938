"""Personal data against Python's regular expressions with the plain patterns."""

from __future__ import annotations

import hashlib
import random
import re
import time

from tasador.llm import jobs
from tasador.llm.pii import find_personal_data, joined
from tasador.sources.tables import read_table

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def direct(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(out))


def test_base_spans_equal_those_of_the_plain_patterns(spark, data_root):
    rng = random.Random(2)
    # made-up texts with the characters that the patterns are about
    texts = ["".join(rng.choice("a1.@-+ 25(é😀_%\n") for _ in range(rng.randrange(60))) for _ in range(4000)]
    texts += ["".join(rng.choice(["4111111111111111", " ", "-", ".", "1", "10.0.0.256", "a@b.c", "_d@e.f", "+1 (555) 123-4567", "é"])
                      for _ in range(8)) for _ in range(1500)]
    texts += [None, "", "1.2.3.4" * 200]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    got = {r.id: r.b for r in find_personal_data(docs).select("id", joined("base").alias("b")).collect()}
    assert got == {i: direct(t) for i, t in enumerate(texts)}
    folder = f"{data_root}/odd"
    want = {r.doc_id: direct(r.text) for r in read_table(spark, folder, "documents").collect()}
    rows = jobs.personal_data(spark, folder).collect()
    assert {r.doc_id: r.base_sha256 for r in rows} == {i: hashlib.sha256(s.encode()).hexdigest() for i, s in want.items()}
    assert all(r[f"n_{k}"] == want[r.doc_id].count(k) for r in rows for k in PATTERNS)


def test_long_runs_take_linear_time(spark):
    texts = {"a" * 200_000: "", "1" * 100_000: "", "a@b" + ".c" * 50_000: "email:0:100003", "+1" + " (" * 50_000: "", "1-" * 50_000: ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.b for r in find_personal_data(docs).select("id", joined("base").alias("b")).collect()}
    assert got == dict(enumerate(texts.values()))


def test_many_spans_take_linear_time(spark):
    # made-up addresses, numbers and words around them
    def seconds(n):
        text = "a@b.io 12 " * n + "call 555 123-4567 "
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.perf_counter()
        spans = find_personal_data(docs).first().spans
        assert [(s.start, s.end) for s in spans] == [(10 * i, 10 * i + 6) for i in range(n)] + [(10 * n + 5, 10 * n + 17)]
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(64_000) < 8 * seconds(16_000)


def test_checks_and_context_words(spark):
    texts = {1: "iban DE89 3704 0044 0532 0130 00 ok", 2: "iban DE88 3704 0044 0532 0130 00 ok",
             3: "call (555) 123-4567", 4: "part (555) 123-4567", 5: "GB82WEST12345698765432"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.id: [(s.kind, s.start, s.end, round(s.score, 1)) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got == {1: [("iban", 5, 32, 1.0)], 2: [], 3: [("local_phone", 5, 19, 0.6)], 4: [], 5: [("iban", 0, 22, 0.9)]}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_account_numbers_among_other_capitals_and_digits(spark):
    # made-up sentences around the example numbers that the banks' standard prints
    german, spaced, british = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    texts = {f"{spaced} BIC COBADEFFXXX": [spaced], f"{british} EUR 50": [british], f"{german} 2024": [german],
             f"{spaced} Bic": [spaced], f"{german} {british} {spaced}": [german, british, spaced], f"AB12 {spaced} 1": [spaced],
             f"{german}X": [], f"{german}_": [], f"é {spaced[:-1]}1 EUR": [], "AB12 " * 40_000 + german: [german]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_personal_data(docs).collect()
    got = {r.id: [text[s.start:s.end] for s in r.spans if s.kind == "iban"] for r in rows for text in [list(texts)[r.id]]}
    assert got == dict(enumerate(texts.values()))


def test_context_words_count_on_both_sides(spark):
    # made-up phone numbers
    texts = {"555 123-4567 (mobile)": 1, "é 555 123-4567" + " " * 34 + "mobile": 1, "555 123-4567" + " " * 35 + "mobile": 0,
             "mobile" + " " * 34 + "555 123-4567": 1, "mobile" + " " * 35 + "555 123-4567": 0, "555 123-4567": 0}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.id: len(r.spans) for r in find_personal_data(docs).collect()} == dict(enumerate(texts.values()))
