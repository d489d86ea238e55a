"""Column-level cleaning, money and validity expressions."""

from forecourt.functions.cleaning import (
    canonical_name,
    clean_email,
    clean_part_number,
    clean_phone,
    clean_state,
    digits_only,
    epoch_micros,
    extract_integer,
    is_full_timestamp_text,
    is_iso_date_text,
    is_plausible_age,
    is_valid_email,
    month_start,
    month_start_timestamp,
    normalize_category,
    nullable_id,
    parse_date,
    title_case,
    to_date,
    to_timestamp,
    to_temporal,
    to_timestamp_lenient,
)
from forecourt.functions.money import (
    cents,
    exact_mean,
    line_amount,
    money_sum,
    round_half_away,
    round_money,
    to_money,
)
from forecourt.functions.predicates import correct_status, is_valid_pricing, sign_flag

__all__ = [
    "canonical_name",
    "cents",
    "clean_email",
    "clean_part_number",
    "clean_phone",
    "clean_state",
    "correct_status",
    "digits_only",
    "epoch_micros",
    "exact_mean",
    "extract_integer",
    "is_full_timestamp_text",
    "is_iso_date_text",
    "is_plausible_age",
    "is_valid_email",
    "is_valid_pricing",
    "line_amount",
    "money_sum",
    "month_start",
    "month_start_timestamp",
    "normalize_category",
    "nullable_id",
    "parse_date",
    "round_half_away",
    "round_money",
    "sign_flag",
    "title_case",
    "to_date",
    "to_money",
    "to_temporal",
    "to_timestamp",
    "to_timestamp_lenient",
]
