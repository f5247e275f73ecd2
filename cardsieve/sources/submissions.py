"""Submission lines as landed: one row per CSV data line, all fields text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.constants import RAW_FIELDS
from cardsieve.functions import file_id_from_path, is_header_line

VERSION = ["file_id", "landed_at"]
HEADER_LINE = "header_line"
LINE_COLUMNS = [*VERSION, *RAW_FIELDS]


def read_submission_files(submission_rows: DataFrame, keep_header_lines: bool = False) -> DataFrame:
    """Lines of every landed version with their file id, header-text lines dropped.

    ``submission_rows`` holds what a CSV reader with the fixed twelve-column text
    schema returns for each data line, plus the object ``path`` and ``landed_at``.
    Lines whose twelve fields all equal their own column names are repeated
    headers, not data. Fields are copied without trimming or case change.
    With ``keep_header_lines`` those rows stay, marked by a ``header_line``
    column, so a per-version aggregate can still see versions that have rows
    but no data line.
    """
    lines = submission_rows.select(file_id_from_path(F.col("path")).alias("file_id"), "landed_at",
                                   *RAW_FIELDS)
    if keep_header_lines:
        return lines.withColumn(HEADER_LINE, is_header_line())
    return lines.where(~is_header_line())
