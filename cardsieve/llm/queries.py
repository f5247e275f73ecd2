"""The corpus operators applied to the tables of one deployment folder.

Each function takes (spark, folder) and returns one row per document, page or match,
with digests in place of the texts.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import (decontamination, language, lines, mixing, passages, pseudonyms, quality_rules, ranking, simhash,
                           token_archive, warc)
from cardsieve.session import new_run_folder

#: The setting that holds the secret of the pseudonyms. Without it each run takes a secret of its
#: own, so that its pseudonyms can't be linked to those of other runs.
PSEUDONYM_KEY = "cardsieve.pseudonyms.key"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def held_out() -> Column:
    """Whether a document is left out of learning: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether it is kept after its host's verdict."""
    counted = quality_rules.count_rules(documents(spark, folder).select("doc_id", "source", "text")).drop("text")
    return quality_rules.judge(counted).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that learned from two thirds of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    found = language.identify_languages(docs, language.learn_centroids(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in a document, with its place and its number of edits."""
    return decontamination.find_passages(documents(spark, folder), table(spark, folder, "benchmark"))


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left of it."""
    left = passages.remove_repeats(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document many others have too, and a digest of what is left of it."""
    left = lines.remove_common_lines(documents(spark, folder))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for the personal data in its text."""
    docs = documents(spark, folder).select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, spark.conf.get(PSEUDONYM_KEY, "") or secrets.token_hex())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    labels = table(spark, folder, "labels").filter(~held_out()).select("doc_id", (F.col("quality") == 1).alias("good"))
    scored = ranking.score_documents(documents(spark, folder), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its sources evened out: whole documents in random order, repeated as drawn."""
    return mixing.mix_sources(documents(spark, folder))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, as read back from a new archive."""
    archive = new_run_folder(spark, "token-archive")
    token_archive.write_archive(documents(spark, folder), archive)
    return token_archive.read_archive(spark, archive, with_ids=False)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What a new WARC archive of all pages holds for each page, as read back from its files."""
    archive = new_run_folder(spark, "web-archive")
    written = warc.write_archives(table(spark, folder, "pages"), archive)
    records = warc.read_archives(spark, archive, written, with_payload=False).filter("gap is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
