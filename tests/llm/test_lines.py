"""Boilerplate lines against a direct count of each line's sites."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tasador.llm.lines import drop_boilerplate


def direct(rows, least):
    sites, first = defaultdict(set), {}
    for i, text, site in rows:
        for pos, line in enumerate((text or "").split("\n")):
            if line.strip():
                sites[line.strip()].add(site)
                first.setdefault(line.strip(), (i, pos))
    wide = {x for x, s in sites.items() if len(s - {None}) >= least}
    return [(i, None if text is None else "\n".join(
        x for pos, x in enumerate(text.split("\n")) if x.strip() not in wide or first[x.strip()] == (i, pos)), site)
        for i, text, site in rows]


@pytest.mark.parametrize("least", [2, 5, 60])
def test_lines_on_many_sites_keep_their_first_place_only(spark, least):
    rows = [(i, "\n".join([f"own {i}", "everywhere ", *(["five"] if i % 40 < 5 else []), "", "  everywhere", f"pair {i // 2}"]),
             f"site{i % 80}") for i in range(400)]
    rows += [(400, None, "site1"), (401, "", "site2"), (402, "everywhere", None), (403, "\n\n", "site3"),
             (404, "everywhere\n" * 3000, "site4")]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, source string, line string, _cut int")
    got = drop_boilerplate(docs, least)
    assert got.columns == [*docs.columns, "lines_removed"]
    assert sorted((r.doc_id, r.text, r.source) for r in got.where("text is not null").collect()) == sorted(
        x for x in direct(rows, least) if x[1] is not None)
    assert got.where("text is null").count() == 1 and got.where("line = 'x' and _cut = 7").count() == len(rows)


def test_repeated_and_null_ids_keep_their_rows(spark):
    rows = [(1, "a\nb", "s1"), (1, "a\nb", "s1"), (1, "c\na", "s2"), (None, "a\nd", "s3"), (None, "a", "s4"), (2, "a\ne", "s5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = drop_boilerplate(docs, 3).collect()
    assert len(got) == len(rows) and sorted(r.text for r in got if r.doc_id == 2) == ["e"]
    assert drop_boilerplate(docs.limit(0), 3).count() == 0
