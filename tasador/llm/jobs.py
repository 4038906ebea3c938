"""The corpus operators applied to the stored tables, with production settings.

Each job takes (spark, data_dir) and returns a frame; ``data_dir`` is the
folder that holds the tables as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm import (chunks, clusters, decontaminate, inner_product, languages, lines, pieces, pii, quality, ranked, repeats,
                         simhash, toxicity)
from tasador.sources.tables import read_table


#: The model of the SentencePiece job, in the folder that TOKENIZER_DIR names.
PIECES = "piece_bpe_32k.model"

#: A document whose quality is at least this is good.
GOOD = 0.3


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds 80% of a benchmark item or more."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.flag_contaminated(docs, items, coverage=0.8, least=5).withColumnsRenamed(
        {"id": "doc_id", "item": "item_id"})


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that stand in
    an earlier one."""
    left = repeats.drop_repeats(read_table(spark, data_dir, "documents"), least=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select(F.col("id").alias("doc_id"), F.col("bytes").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return inner_product.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256.0)


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that stand earlier in the corpus."""
    return chunks.drop_repeats(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *(count(k.name) for k in pii.BASE),
                        F.sha2(pii.joined("base"), 256).alias("base_sha256"), pii.joined("spans").alias("spans"))


def piece_model(folder: str | None = None) -> pieces.PieceModel:
    return pieces.PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    model = piece_model()
    ids = pieces.encode(read_table(spark, data_dir, "documents"), model)
    return pieces.decode(ids, model).select(F.col("id").alias("doc_id"), F.size("ids").alias("n_pieces"), "ids", "text")


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no quality label is learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fitted_quality(docs: DataFrame, data_dir: str) -> quality.LineField:
    labels = read_table(docs.sparkSession, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.fit_quality(docs, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.score_quality(docs, fitted_quality(docs, data_dir))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def toxicity_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each toxicity category for every document.

    The labels only say whether a document is toxic.  The two categories that
    lead the chain are kinds of toxic text found among the labelled ones."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels, "toxic", kinds=2)
    return toxicity.score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), (F.col("p_toxic") >= 0.5).alias("toxic"), "p_kind1", "p_kind2", "p_toxic")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that ten or more sources carry."""
    return lines.drop_boilerplate(read_table(spark, data_dir, "documents"), min_sites=10).select(
        "doc_id", "lines_removed", "text")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector of 64 components among 40, with a digest of the
    cluster's centroid."""
    found = clusters.centroid_clusters(read_table(spark, data_dir, "embeddings"), k=40, rounds=5, dims=64, scale=256.0, seed=2)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def apart(doc_id: Column) -> Column:
    """The quarter of the documents that no language is learnt from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = languages.fit_languages(docs.where(~apart(F.col("doc_id"))))
    return languages.predict_languages(docs, model).select(
        F.col("id").alias("doc_id"), apart(F.col("id")).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by its words."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return ranked.best_documents(docs, items, k=20).select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
