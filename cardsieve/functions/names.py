"""Identifiers derived from object paths and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.constants import LANDING_PREFIX


def file_id_from_path(path: Column) -> Column:
    """Object path without its leading ``landing/``; sub-folders and case are kept."""
    return F.when(path.startswith(LANDING_PREFIX),
                  F.substr(path, F.lit(len(LANDING_PREFIX) + 1))).otherwise(path)


def _after_last_underscore(file_id: Column) -> Column:
    return F.substring_index(file_id, "_", -1)


def merchant_key(file_id: Column) -> Column:
    """Text before the last ``_``; the whole name (``.csv`` included) when there is none."""
    tail = _after_last_underscore(file_id)
    return F.when(file_id.contains("_"),
                  F.substr(file_id, F.lit(1), F.length(file_id) - F.length(tail) - 1)
                  ).otherwise(file_id)


def _drop_csv_suffix(text: Column) -> Column:
    return F.when(text.endswith(".csv"), F.substr(text, F.lit(1), F.length(text) - 4)).otherwise(text)


def sequence_text(file_id: Column) -> Column:
    """Text after the last ``_`` with one trailing ``.csv`` removed; null without ``_``."""
    return F.when(file_id.contains("_"), _drop_csv_suffix(_after_last_underscore(file_id)))


def report_name(file_id: Column) -> Column:
    """Name of a version's report: one trailing ``.csv`` replaced by ``.pdf``."""
    return F.concat(_drop_csv_suffix(file_id), F.lit(".pdf"))


def report_label(text: Column) -> Column:
    """Merchant name or business type as printed in a report: spaces become ``_``."""
    return F.translate(text, " ", "_")


def name_length(file_id: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(file_id)
