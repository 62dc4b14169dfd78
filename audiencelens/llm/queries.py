"""Corpus queries: each binds one operator to the tables of a folder.

Every function takes (spark, tables_dir) and returns one row per input row,
with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelens.llm import decontamination, personal_data, pieces, quality_neighbours, quality_rules, simhash, token_counts, toxicity, warc, whitening
from audiencelens.llm.texts import id_remainder, read_table, tokenizer_file
from audiencelens.plans.workspace import new_run_folder

#: Documents with more tokens than this don't fit a training context.
CONTEXT_TOKENS = 2048


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it outgrows a context."""
    docs = read_table(spark, tables_dir, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    return piece_digests(pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model")))


def piece_digests(encoded: DataFrame, *keep: str) -> DataFrame:
    """Number of ids and digests of encoded documents, with the columns in ``keep``."""
    return encoded.select(
        "doc_id",
        *keep,
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What deduplicated archives of all pages hold, read back from them."""
    path = new_run_folder(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether rules keep it."""
    judged = quality_rules.judge_documents(read_table(spark, tables_dir, "documents"), ["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *counts, "base_failed", "kept", "host_rate")


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learnt from two thirds of the labelled ones."""
    held_out = id_remainder(3) == 1
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = quality_neighbours.score_quality(docs, labels, ~held_out, ["doc_id"])
    predicted = (F.col("quality_score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), predicted.alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from three quarters of the labelled ones."""
    held_out = id_remainder(4) == 2
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, labels, ~held_out)
    predicted = (F.col("toxicity") >= 0.3).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"), "passages"
    )


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and how well it matches."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_leaks(docs, items)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's coordinates on the 32 main components, at unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: what strict patterns find, and all spans with those that a classifier adds."""
    docs = read_table(spark, tables_dir, "documents")
    return personal_data.span_digests(personal_data.find_personal_data(docs, ["doc_id"]), "doc_id")
