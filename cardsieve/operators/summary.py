"""Per-version counters and the quality summary built from them in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.constants import ACCEPTED, LABEL_CHIP, LABEL_RECORDS, LABEL_STATE, LABEL_ZIP, ONLINE_CITY
from cardsieve.functions import (
    REJECTION_RULES, date_value, id_value, reason_counters, state_missing, zip_is_valid,
)
from cardsieve.sources import landed_versions
from cardsieve.sources.submissions import HEADER_LINE, VERSION

_PROFILE_COLUMNS = ["chip_valid", "chip_invalid", "zip_valid", "zip_invalid", "state_valid", "state_invalid"]


def report_counters(rules=REJECTION_RULES) -> list[str]:
    """The counters that a version's report holds, one for each reason of the rules included."""
    return ["n_lines", "accepted", "rejected", *reason_counters(rules).values(), *_PROFILE_COLUMNS]


def counter_columns(rules=REJECTION_RULES) -> list[str]:
    return [*report_counters(rules), "state_unknown", "n_unconvertible"]


def _accepted() -> Column:
    return F.col("reject_reason") == ACCEPTED


def state_valid() -> Column:
    return F.col("merchant_state").isNotNull() | (F.col("merchant_city") == ONLINE_CITY)


def state_invalid() -> Column:
    return state_missing(F.col("merchant_state"), F.col("merchant_city"))


def state_unknown() -> Column:
    return F.col("merchant_state").isNull() & F.col("merchant_city").isNull()


def unconvertible() -> Column:
    """An accepted line whose id or date cannot be loaded into the typed table."""
    bad_id = F.col("id").isNotNull() & id_value(F.col("id")).isNull()
    return bad_id | date_value(F.col("date")).isNull()


def counter_aggregates(data_line: Column | None = None, rules=REJECTION_RULES) -> list[Column]:
    """All per-version counters as one list of aggregates (one scan, partial + final).

    Each reason of ``rules`` has a counter of its own.
    ``data_line`` restricts every counter to data lines when the input still
    holds marked repeated-header rows.
    """
    if data_line is None:
        acc = _accepted()
        reason = F.col("reject_reason")
        n_lines = F.count(F.lit(1))
    else:
        acc = data_line & _accepted()
        reason = F.when(data_line, F.col("reject_reason"))
        n_lines = F.count_if(data_line)
    not_acc = ~_accepted() if data_line is None else data_line & ~_accepted()
    return [
        n_lines.alias("n_lines"),
        F.count_if(acc).alias("accepted"),
        F.count_if(not_acc).alias("rejected"),
        *[F.count_if(reason == label).alias(counter) for label, counter in reason_counters(rules).items()],
        F.count_if(acc & F.col("use_chip").isNotNull()).alias("chip_valid"),
        F.count_if(acc & F.col("use_chip").isNull()).alias("chip_invalid"),
        F.count_if(acc & zip_is_valid(F.col("zip"))).alias("zip_valid"),
        F.count_if(acc & ~zip_is_valid(F.col("zip"))).alias("zip_invalid"),
        F.count_if(acc & state_valid()).alias("state_valid"),
        F.count_if(acc & state_invalid()).alias("state_invalid"),
        F.count_if(acc & state_unknown()).alias("state_unknown"),
        F.count_if(acc & unconvertible()).alias("n_unconvertible"),
    ]


def version_counters(tagged: DataFrame, rules=REJECTION_RULES) -> DataFrame:
    """One row per version with rows: every count the summary, report and load need.

    When ``tagged`` keeps marked repeated-header rows, versions holding only
    such rows get a row with ``n_lines`` 0.
    """
    data_line = ~F.col(HEADER_LINE) if HEADER_LINE in tagged.columns else None
    return tagged.groupBy(*VERSION).agg(*counter_aggregates(data_line, rules))


def summary_versions(landed_files: DataFrame) -> DataFrame:
    """Versions that get a summary even without lines: non-marker landings with a header."""
    return (landed_versions(landed_files).where(F.col("header").isNotNull())
            .select(*VERSION).distinct())


def _rows(counters: DataFrame, rules) -> DataFrame:
    """Unpivot counters into (label, valid_count, invalid_count) rows per version."""
    null_long = F.lit(None).cast("long")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0).cast("long"))

    has_lines = F.col("n_lines") > 0
    entries = [F.struct(F.lit(LABEL_RECORDS).alias("label"),
                        F.when(has_lines, F.col("accepted")).alias("valid_count"),
                        F.when(has_lines, F.col("rejected")).alias("invalid_count"))]
    for label, c in reason_counters(rules).items():  # a reason that never occurs gets no row
        entries.append(F.when(F.col(c) > 0, F.struct(F.lit(label).alias("label"), F.col(c).alias("valid_count"),
                                                     null_long.alias("invalid_count"))))
    for label, v, i in ((LABEL_CHIP, "chip_valid", "chip_invalid"),
                        (LABEL_ZIP, "zip_valid", "zip_invalid"),
                        (LABEL_STATE, "state_valid", "state_invalid")):
        entries.append(F.struct(F.lit(label).alias("label"), zero(v).alias("valid_count"),
                                zero(i).alias("invalid_count")))
    occurring = F.filter(F.array(*entries), lambda entry: entry.isNotNull())
    return counters.select(*VERSION, F.inline(occurring))


def summary_from_counters(counters: DataFrame, versions: DataFrame | None = None,
                          rules=REJECTION_RULES) -> DataFrame:
    """Quality summary rows; ``versions`` adds line-less versions (Records null, profiles 0)."""
    if versions is not None:
        counters = versions.join(counters, VERSION, "full_outer")
    return _rows(counters, rules)


def quality_summary(tagged: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per version: Records, one row per occurring reason, Chip, ZipCode, Merchant State.

    One aggregate computes all counters; the per-version result (one row per
    file version) is then unpivoted, so the input lines are scanned once. Pass
    lines read with ``keep_header_lines`` to also summarise versions whose rows
    are all repeated headers (Records null, profiles 0).
    """
    return summary_from_counters(version_counters(tagged), summary_versions(landed_files))


def completeness_profile(tagged: DataFrame, landed_files: DataFrame) -> DataFrame:
    """The Chip, ZipCode and Merchant State rows of the quality summary."""
    return (quality_summary(tagged, landed_files)
            .where(F.col("label").isin(LABEL_CHIP, LABEL_ZIP, LABEL_STATE)))


def file_row_counts(tagged: DataFrame) -> DataFrame:
    """Total, accepted and rejected lines per version with lines."""
    acc = _accepted()
    return tagged.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(acc).alias("accepted"),
        F.count_if(~acc).alias("rejected"))


def reject_reason_counts(tagged: DataFrame) -> DataFrame:
    """Rejected lines per version and occurring reason."""
    return (tagged.where(~_accepted())
            .groupBy(*VERSION, "reject_reason").agg(F.count(F.lit(1)).alias("n_rows")))
