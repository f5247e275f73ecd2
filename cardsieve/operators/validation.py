"""Line validation: cleaning, the four rules, the first-failing-rule tag and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.constants import ACCEPTED
from cardsieve.functions import (
    REJECTION_RULES, amount_bad, card_bad, clean_amount, clean_zip, client_bad, date_bad, header_column_count,
    header_is_standard, reject_reason,
)
from cardsieve.session import small_side
from cardsieve.sources import landed_versions
from cardsieve.sources.submissions import HEADER_LINE, VERSION

TAGGED_COLUMNS = [
    "file_id", "landed_at", "id", "date", "client_id", "card_id", "amount", "use_chip",
    "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors", "reject_reason",
]


def rule_violation_flags(lines: DataFrame) -> DataFrame:
    """Each rule evaluated on its own, so every failure of a line is visible."""
    amount = clean_amount(F.col("amount"))
    return lines.select(
        "file_id", "landed_at", "id",
        amount_bad(amount, F.col("errors")).alias("amount_bad"),
        client_bad(F.col("client_id")).alias("client_bad"),
        date_bad(F.col("date")).alias("date_bad"),
        card_bad(F.col("card_id")).alias("card_bad"),
    )


def tag_reject_reason(lines: DataFrame, rules=REJECTION_RULES) -> DataFrame:
    """Clean amount (to double) and zip, and tag each line with its first failing rule or ``-``.

    The original amount text is not kept; the rules see the cleaned amount.
    """
    passed_through = [c for c in lines.columns if c == HEADER_LINE]
    cleaned = lines.select(
        "file_id", "landed_at", "id", "date", "client_id", "card_id",
        clean_amount(F.col("amount")).alias("amount"),
        "use_chip", "merchant_id", "merchant_city", "merchant_state",
        clean_zip(F.col("zip")).alias("zip"), "mcc", "errors", *passed_through,
    )
    return cleaned.withColumn("reject_reason", reject_reason(rules))


def accepted_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reject_reason") == ACCEPTED)


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reject_reason") != ACCEPTED)


def header_checks(landed_files: DataFrame) -> DataFrame:
    """Per non-marker landed version: number of header names and whether it is standard."""
    return landed_versions(landed_files).select(
        *VERSION, "size_bytes", "header",
        header_column_count(F.col("header")).alias("n_columns"),
        header_is_standard(F.col("header")).alias("header_ok"),
    )


def standard_versions(landed_files: DataFrame) -> DataFrame:
    """Versions whose header is the standard one (the only ones validated)."""
    return header_checks(landed_files).where("header_ok").select(*VERSION).distinct()


def validate_submissions(lines: DataFrame, landed_files: DataFrame, rules=REJECTION_RULES) -> DataFrame:
    """Tagged lines of every version with a standard header; other versions fail alone.

    The version list is one row per landed file, so it is broadcast when its
    row count is under the bound and shuffle-joined otherwise.
    """
    ok = small_side(standard_versions(landed_files))
    return tag_reject_reason(lines.join(ok, VERSION, "left_semi"), rules)
