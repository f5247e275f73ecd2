"""Conversion of text fields to the transactions table's types, and date shapes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.rules import date_has_standard_shape

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Recognised ways of writing a transaction date (d = ASCII digit), in test order.
DATE_SHAPES = (
    ("standard", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", 19),
    ("date only", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", 10),
    ("slash", r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$", 16),
    ("iso", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", 19),
)


def id_value(raw_id: Column) -> Column:
    """Signed 64-bit integer for an optional sign followed by digits within range; else null."""
    return F.when(raw_id.rlike(INTEGER_PATTERN), raw_id.try_cast("bigint"))


def date_value(raw_date: Column) -> Column:
    """Time without zone for ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time; else null.

    ``2024-02-30``, ``24:00:00`` and ``23:59:60`` give null.
    """
    return F.when(F.coalesce(date_has_standard_shape(raw_date), F.lit(False)),
                  raw_date.try_cast("timestamp_ntz"))


def microseconds_between(start: Column, end: Column) -> Column:
    """Microseconds from one time without zone to another, in any session time zone."""
    return ((end - start).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def date_shape(raw_date: Column) -> Column:
    """Name of the way a date is written: null, standard, date only, slash, iso or other."""
    expr = F.when(raw_date.isNull(), F.lit("null"))
    for name, pattern, length in DATE_SHAPES:
        expr = expr.when(raw_date.rlike(pattern) & (F.length(raw_date) == length), F.lit(name))
    return expr.otherwise(F.lit("other"))


def ntz_literal(value) -> Column:
    """A time without zone from a ``datetime`` or text, independent of any time zone.

    A Python ``datetime`` passed to ``lit`` becomes a zoned timestamp read in the
    Python process's zone; going through its text keeps the wall-clock value.
    """
    import datetime as dt
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")
