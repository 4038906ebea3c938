"""The corpus pipeline: its stages take effect and keep clean documents."""

from __future__ import annotations

import corpus_pipeline
from tasador.sources.tables import read_table


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/odd"
    docs = read_table(spark, folder, "documents")
    left, columns = docs, docs.columns
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, corpus_pipeline.materialize(stage(spark, left, folder), "test")
        assert left.columns == columns and left.dtypes == docs.dtypes
        assert ids(left) <= ids(before) and (name == "line_dedup") == (left.count() == before.count())
    good = {r.doc_id for r in read_table(spark, folder, "labels").where("quality = 1").collect()}
    poor = {r.doc_id for r in read_table(spark, folder, "labels").where("quality = 0").collect()}
    first = ids(corpus_pipeline.drop_poor(spark, docs, folder))
    assert len(good & first) > 0.98 * len(good & ids(docs)) and len(poor & first) < 0.3 * len(poor)
    final = corpus_pipeline.run(spark, folder)
    assert ids(final) == ids(left) and len(ids(final)) > 600
    assert final.select("doc_id", "text").exceptAll(left.select("doc_id", "text")).count() == 0


def test_empty_documents_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test")
        assert docs.count() == 0
        docs = docs if "n_chars" in docs.columns else None


def test_one_row_of_each_near_duplicate_class_stays(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(300)) for x in "abcde")
    rows = [(1, a), (1, a), (2, a.upper()), (2, b), (3, c), (4, c), (5, d), (5, e), (6, d), (7, e), (None, c), (None, "alone")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(1, a), (2, b), (3, c), (5, d), (5, e), (None, "alone")]
    assert left.columns == docs.columns
    assert sorted(map(repr, ((r.doc_id, r.text) for r in left.collect()))) == sorted(map(repr, want))
