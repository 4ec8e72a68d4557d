"""From raw documents to packed training sequences, in stages that are each stored.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps with their columns; the last returns the packed pieces.  ``run`` applies
them in order to the stored documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.contamination import find_leaks
from rollcall.llm.lines import drop_repeated_lines
from rollcall.llm.near_duplicates import near_duplicates
from rollcall.llm.packing import pack_documents
from rollcall.llm.quality import score_quality
from rollcall.llm.stored import counted, stored
from rollcall.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``ids``; a document without an id stays."""
    return docs.join(counted(stored(ids.select("doc_id").distinct(), "pipeline")), "doc_id", "left_anti").select(*docs.columns)


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1")
    return _without(docs, score_quality(docs, trusted).filter("NOT accepted"))


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those left without any words go."""
    cleaned = drop_repeated_lines(docs)
    kept = cleaned.filter((F.col("n_dropped") == 0) | (F.trim("text") != "")).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).filter("NOT kept"))


def unseen_tests(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_text),
    ("line dedup", new_lines),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", unseen_tests),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed training sequences of all documents that pass the stages."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
