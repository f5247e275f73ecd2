"""Column expressions shared by the operators. Everything here is a built-in
Spark expression, so it stays inside whole-stage code generation."""

from cardsieve.functions.cleaning import clean_amount, clean_zip, zip_is_valid
from cardsieve.functions.conversion import date_shape, date_value, id_value, microseconds_between, ntz_literal
from cardsieve.functions.headers import bare_header_names, header_column_count, header_is_standard
from cardsieve.functions.names import (
    file_id_from_path, merchant_key, name_length, report_label, report_name, sequence_text,
)
from cardsieve.functions.rules import (
    REJECTION_RULES, STRICT_RULES, Rule, amount_bad, card_bad, client_bad, date_bad, is_header_line,
    reason_counters, reject_reason, state_missing,
)

__all__ = [
    "REJECTION_RULES", "STRICT_RULES", "Rule", "amount_bad", "bare_header_names", "card_bad", "clean_amount", "clean_zip", "client_bad",
    "date_bad", "date_shape", "date_value", "file_id_from_path", "header_column_count",
    "header_is_standard", "id_value", "microseconds_between", "ntz_literal", "is_header_line", "merchant_key", "name_length",
    "reason_counters", "reject_reason", "report_label", "report_name", "sequence_text", "state_missing", "zip_is_valid",
]
