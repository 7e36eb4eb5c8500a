"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads what its predecessor kept, written as Parquet, so a lost machine
never costs more than the stage it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import decontamination, line_dedup, packing, quality_rules, simhash
from postflow.llm.queries import good_labels
from postflow.llm.storage import stored
from postflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality_rules.fit(docs, good_labels(spark, sf_dir))
    return quality_rules.judge(docs, model).where("kept").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    cleaned = line_dedup.without_boilerplate(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(
        *(changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns)
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.deduplicated(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.decontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in sequences of bounded length."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
