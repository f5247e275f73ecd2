"""Checks of a file's first line against the standard header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.constants import RAW_FIELDS


def bare_header_names(header: Column) -> Column:
    """The header with names that stand in quotes as a whole written without them.

    A quoted name that holds a comma keeps its quotes, so it can't pass for two names.
    """
    return F.regexp_replace(header, r'(^|,)"([^",]*)"(?=,|$)', "$1$2")


def header_column_count(header: Column) -> Column:
    """Number of comma-separated names; 0 when there is no header."""
    return F.when(header.isNull(), F.lit(0)).otherwise(F.size(F.split(header, ",", -1))).cast("int")


def header_is_standard(header: Column) -> Column:
    """True when the names, after dropping one trailing CR, trimming spaces and
    ignoring case, are exactly the twelve standard fields in order."""
    without_cr = F.when(header.endswith("\r"),
                        F.substr(header, F.lit(1), F.length(header) - 1)).otherwise(header)
    names = F.transform(F.split(without_cr, ",", -1), lambda n: F.lower(F.trim(n)))
    expected = F.array(*[F.lit(n) for n in RAW_FIELDS])
    return F.coalesce(names == expected, F.lit(False))
