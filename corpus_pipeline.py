"""From raw documents to token ids in five stages.

Poor documents go, then lines that many sites repeat, near-duplicates, and
documents that hold benchmark items; what is left is encoded.  Every stage gets
what the one before wrote, and works on all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.functions.columns import content_digest
from tasador.llm import decontaminate, jobs, lines, pieces, quality, simhash
from tasador.session import materialize
from tasador.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose lines are mostly good."""
    return quality.keep_good(docs, jobs.fitted_quality(docs, data_dir), jobs.GOOD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that ten or more sources carry; each such
    line stays in its first document."""
    shorter = lines.drop_boilerplate(docs, min_sites=10)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class, that with the smallest id.

    Ids may repeat, so a document is known by a digest of its id and text.  Of
    rows that repeat both, one stays; a null id counts as largest."""
    rows = docs.select(F.struct("*").alias("row"), content_digest(docs, ["doc_id", "text"]).alias("key"))
    classes = simhash.near_duplicates(rows.select("key", "row.text"), "key", shingle_words=3, max_bits=3)
    members = rows.select("key", "row.doc_id").join(classes.select(F.col("id").alias("key"), "component").distinct(), "key")
    first = members.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that don't hold 80% of any benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), coverage=0.8, least=5)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, and the text decoded from them."""
    model = jobs.piece_model()
    coded = pieces.decode(pieces.encode(docs, model), model)
    return coded.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_pieces"), "ids", "text")


STAGES = [
    ("quality", drop_poor),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the
    shared folder and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
