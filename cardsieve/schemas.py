"""Explicit schemas of every stored table; nothing is inferred."""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

from cardsieve.constants import RAW_FIELDS


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# The twelve raw CSV fields, all text.
RAW_LINE = StructType(_text(*RAW_FIELDS))

SUBMISSION_ROWS = StructType(
    [StructField("path", StringType(), False), StructField("landed_at", TimestampNTZType(), False)]
    + _text(*RAW_FIELDS)
)

LANDED_FILES = StructType([
    StructField("path", StringType(), False),
    StructField("size_bytes", LongType(), False),
    StructField("landed_at", TimestampNTZType(), False),
    StructField("header", StringType(), True),
])

JOB_INFO = StructType([
    StructField("status", StringType(), False),
    StructField("time_updated", DateType(), False),
    StructField("job_id", LongType(), False),
    StructField("file_id", StringType(), False),
])

STATUS_CHANGES = StructType([
    StructField("change_id", LongType(), False),
    StructField("job_id", LongType(), True),
    StructField("file_id", StringType(), True),
    StructField("status", StringType(), False),
    StructField("changed_at", TimestampNTZType(), False),
])

MERCHANT_INFO = StructType(_text("merchant_id", "merchant_name", "business_type", "merchant_state"))

MCC_CODES = StructType(_text("mcc_code", "description"))

# Validated line: cleaned amount and zip plus the first failing rule.
TAGGED_LINE = StructType(
    [StructField("file_id", StringType()), StructField("landed_at", TimestampNTZType())]
    + _text("id", "date", "client_id", "card_id")
    + [StructField("amount", DoubleType())]
    + _text("use_chip", "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors",
            "reject_reason")
)

# The loaded transactions table.
TRANSACTIONS = StructType(
    [StructField("file_id", StringType()), StructField("landed_at", TimestampNTZType()),
     StructField("id", LongType()), StructField("date", TimestampNTZType())]
    + _text("client_id", "card_id")
    + [StructField("amount", DoubleType())]
    + _text("use_chip", "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors",
            "reject_reason")
)

QUALITY_SUMMARY = StructType([
    StructField("file_id", StringType()), StructField("landed_at", TimestampNTZType()),
    StructField("label", StringType()), StructField("valid_count", LongType()),
    StructField("invalid_count", LongType()),
])

LEDGER_EXPORT = StructType([
    StructField("job_id", LongType()), StructField("status", StringType()),
    StructField("updated_at", DateType()),
])

__all__ = [
    "BooleanType", "IntegerType", "JOB_INFO", "LANDED_FILES", "LEDGER_EXPORT", "MCC_CODES",
    "MERCHANT_INFO", "QUALITY_SUMMARY", "RAW_LINE", "STATUS_CHANGES", "SUBMISSION_ROWS",
    "TAGGED_LINE", "TRANSACTIONS",
]
