"""Prepares the documents table for training a language model.

Each stage takes (spark, docs, tables_dir) and works on every document that
the stage before it kept. ``run`` applies all stages in order; between stages
the documents are written to the cluster's shared folder and read again, so a
lost executor never reaches back beyond one stage.

Rows with the same doc_id count as one document. Documents without a doc_id
can't be named as copies or leaks, so those stages keep them. Columns beyond
those of the documents table pass through all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.llm import decontamination, pieces, quality_neighbours, quality_rules, simhash
from audiencelens.llm.queries import piece_digests
from audiencelens.llm.texts import read_table, tokenizer_file, written

LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly of good quality."""
    labels = read_table(spark, tables_dir, "labels")
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    scored = quality_neighbours.score_quality(rows, labels, F.lit(True), ["row"])
    return scored.where(F.col("quality_score") >= LEAST_QUALITY).select("row.*")


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return quality_rules.judge_documents(docs, docs.columns).where("kept").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that repeat an id and its text leave one."""
    groups = simhash.near_duplicates(docs)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
    docs = once.union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests to check them by."""
    return piece_digests(pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model")), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_rule_abiding),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
