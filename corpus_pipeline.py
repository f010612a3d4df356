"""Corpus pipeline: from raw documents to packed training sequences.

STAGES lists the stages in order. Each takes (spark, docs, folder) and works on all
documents that the one before kept; `run` writes each result as Parquet under the shared
folder and gives the table it wrote to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm import lines, packing, quality, simhash, substrings
from retail_mart.llm.common import stored, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """`docs` with changed texts (doc_id, new_text) in place of their own; repeated rows come back as often as they came."""
    return (docs.select("doc_id", "lang", "source").dropDuplicates(["doc_id"]).join(texts, "doc_id")
            .select("doc_id", F.col("new_text").alias("text"), "lang", "source", F.length("new_text").cast("long").alias("n_chars")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.scored_documents(docs, table(spark, folder, "labels"))
    return docs.join(scored.where("predicted = 1").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of repeated line runs; every document keeps its row."""
    return _with_text(docs, lines.without_repeated_lines(docs).select("doc_id", F.col("text").alias("new_text")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest doc_id; rows that share a doc_id are copies."""
    groups = simhash.near_duplicate_groups(docs)
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return kept.select(COLUMNS).dropDuplicates(["doc_id"])


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long strings that a document with a smaller doc_id also has, in whole characters."""
    kept = substrings.without_repeated_strings(docs, keep_characters=True)
    return _with_text(docs, kept.select("doc_id", F.col("kept").cast("string").alias("new_text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack what is left."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", remove_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; rows out: the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
