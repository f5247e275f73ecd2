"""A training corpus from raw documents, stage by stage.

``run`` applies the stages to a folder's documents. Each stage's result is written as
Parquet and read again by the next one, so that a stage can be repeated or resumed on
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import decontamination, mixing, queries, quality_rules, simhash, token_archive
from cardsieve.session import materialize, new_run_folder

#: The column that carries the random order of the mixed documents to the archive.
MIXED_ORDER = "mixed_order"


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and don't come from a rejected host."""
    rows = docs.select(F.struct("*").alias("document"), "text", "source")
    counted = quality_rules.count_rules(rows).drop("text")  # it stays in the document
    return quality_rules.judge(counted).filter("kept").select("document.*")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, queries.table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or dropped so that their sources have even shares, in random order."""
    return mixing.mix_sources(docs, order_column=MIXED_ORDER)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus as a token archive: place and ids of every document, read back from its files.

    Mixed documents keep their random order; others are stored by doc_id.
    """
    archive = new_run_folder(spark, "token-archive")
    token_archive.write_archive(docs, archive, order=MIXED_ORDER if MIXED_ORDER in docs.columns else "doc_id")
    return token_archive.read_archive(spark, archive)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
