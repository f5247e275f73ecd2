"""Cleaning of the amount and ZIP fields, as validation applies it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Not-a-number and infinities, either sign, any letter case.
NAN_PATTERN = r"^[+-]?nan$"
INFINITY_PATTERN = r"^[+-]?infinity$"
ZIP_PATTERN = r"^[0-9]{5}$"


def clean_amount(raw: Column) -> Column:
    """Remove every ``$``, ignore surrounding white space and read the rest as a double.

    Only decimal numbers, NaN and Infinity are read; thousands separators,
    parentheses, hexadecimal or suffixed forms give null. The shape is checked
    first so that the result never depends on the cast's leniency or ANSI mode.
    """
    text = F.regexp_replace(F.replace(raw, F.lit("$"), F.lit("")), r"^\s+|\s+$", "")
    infinity = F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
            .when(F.lower(text).rlike(NAN_PATTERN), F.lit(float("nan")))
            .when(F.lower(text).rlike(INFINITY_PATTERN), infinity))


def clean_zip(raw: Column) -> Column:
    """Text before the first ``.``; the whole text when there is none. No padding."""
    return F.substring_index(raw, ".", 1)


def zip_is_valid(zip_code: Column) -> Column:
    """Exactly five ASCII digits; false for null."""
    return F.coalesce(zip_code.rlike(ZIP_PATTERN) & (F.length(zip_code) == 5), F.lit(False))
