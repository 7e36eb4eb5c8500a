"""The corpus jobs over tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import (
    collocations,
    decontamination,
    html_extraction,
    line_dedup,
    lm_scoring,
    packing,
    quality_rules,
    ranked_search,
    simhash,
    substring_dedup,
    token_files,
)
from postflow.sources.tables import read_table
from postflow.workspace import new_folder


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, good): labelled documents of good quality that are not toxic."""
    return read_table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, score and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    judged = quality_rules.judge(docs, quality_rules.fit(docs, good_labels(spark, folder)))
    return judged.select(F.col("row.doc_id").alias("doc_id"), *judged.columns[1:])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.withColumn("fingerprint", digits)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = decontamination.contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2,048."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], with_ids=False)


def site_boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    cleaned = line_dedup.without_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "row.source", "text", "n_removed")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_extraction.extract(read_table(spark, folder, "pages"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen earlier."""
    return substring_dedup.without_repeated_bytes(read_table(spark, folder, "documents"), with_text=False)


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 20 words seen earlier."""
    return substring_dedup.without_repeated_words(read_table(spark, folder, "documents"), with_text=False)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model of the other documents finds each document."""
    return lm_scoring.score(read_table(spark, folder, "documents"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, written to token files and read back."""
    path = new_folder(spark, "token-files")
    token_files.write(read_table(spark, folder, "documents"), path, os.environ["TOKENIZER_DIR"])
    return token_files.read(spark, path, with_ids=False)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two or three words."""
    return collocations.collocations(read_table(spark, folder, "documents"))
