"""Rejection rules and the first-failing-rule tag.

Rules are an ordered list; a line is tagged with the reason of the first rule whose
condition holds, or ``-``. Any such list can be given to validation, which then counts
each of its reasons in summaries and reports; the service's own list has four. Nothing is
trimmed or case-folded: a client id of one space passes, `` Insufficient Balance`` does
not excuse a negative amount.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.constants import (
    ACCEPTED, DATE_LENGTH, DATE_PATTERN, EXEMPTING_ERROR, ONLINE_CITY, RAW_FIELDS, REASON_AMOUNT,
    REASON_CARD, REASON_CHIP, REASON_CLIENT, REASON_DATE, REASON_STATE, REASON_ZIP,
)
from cardsieve.functions.cleaning import zip_is_valid


def amount_bad(amount: Column, errors: Column) -> Column:
    """Cleaned amount is null, or negative without the exempting error text (zero and NaN pass)."""
    return amount.isNull() | ((amount < 0) & ~errors.eqNullSafe(EXEMPTING_ERROR))


def client_bad(client_id: Column) -> Column:
    return client_id.isNull()


def date_has_standard_shape(date: Column) -> Column:
    """Exactly ``dddd-dd-dd dd:dd:dd`` (the length check rules out a trailing newline)."""
    return date.rlike(DATE_PATTERN) & (F.length(date) == DATE_LENGTH)


def date_bad(date: Column) -> Column:
    return date.isNull() | ~F.coalesce(date_has_standard_shape(date), F.lit(False))


def card_bad(card_id: Column) -> Column:
    return card_id.isNull()


def state_missing(merchant_state: Column, merchant_city: Column) -> Column:
    """No state, though the line names a city that isn't ``ONLINE``."""
    return merchant_state.isNull() & merchant_city.isNotNull() & (merchant_city != ONLINE_CITY)


class Rule(NamedTuple):
    """A reason for rejection and its condition.

    The condition sees a cleaned line: ``amount`` as a double, ``zip`` without its decimals
    and the other fields as text. A condition that is null doesn't hold. ``counter`` names
    the reason's count in reports; without one it is named by the rule's place.
    """

    reason: str
    fails: Callable[[], Column]
    counter: str | None = None


# The service's own rules, in their order.
REJECTION_RULES: tuple[Rule, ...] = (
    Rule(REASON_AMOUNT, lambda: amount_bad(F.col("amount"), F.col("errors")), "rejected_amount"),
    Rule(REASON_CLIENT, lambda: client_bad(F.col("client_id")), "rejected_client_id"),
    Rule(REASON_DATE, lambda: date_bad(F.col("date")), "rejected_date"),
    Rule(REASON_CARD, lambda: card_bad(F.col("card_id")), "rejected_card_id"),
)

# Rules that also reject lines which the service only counts as incomplete.
STRICT_RULES: tuple[Rule, ...] = (
    *REJECTION_RULES,
    Rule(REASON_STATE, lambda: state_missing(F.col("merchant_state"), F.col("merchant_city")), "rejected_merchant_state"),
    Rule(REASON_ZIP, lambda: ~zip_is_valid(F.col("zip")), "rejected_zip"),
    Rule(REASON_CHIP, lambda: F.col("use_chip").isNull(), "rejected_use_chip"),
)


def reason_counters(rules: Sequence[Rule] = REJECTION_RULES) -> dict[str, str]:
    """The counter's name for each different reason, in the rules' order."""
    named: dict[str, str] = {}
    for place, rule in enumerate(rules, 1):
        named.setdefault(rule.reason, rule.counter or f"rejected_rule_{place}")
    return named


def reject_reason(rules: Sequence[Rule] = REJECTION_RULES) -> Column:
    """Reason of the first failing rule, or ``-``; never null. One flat CASE expression."""
    accepted = F.lit(ACCEPTED)
    expr = None
    for rule in rules:
        expr = (F if expr is None else expr).when(rule.fails(), F.lit(rule.reason))
    return accepted if expr is None else expr.otherwise(accepted)


def is_header_line() -> Column:
    """True when all twelve fields equal their own column names (a repeated header)."""
    cond = None
    for name in RAW_FIELDS:
        term = F.col(name) == F.lit(name)
        cond = term if cond is None else cond & term
    return F.coalesce(cond, F.lit(False))
