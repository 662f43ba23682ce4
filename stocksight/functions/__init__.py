"""Column expressions used across the library."""

__all__ = [
    "AMOUNT_TYPE", "TOTAL_TYPE", "UNICODE_WHITESPACE",
    "coerce_timestamp", "day_key", "exact_difference", "fill_default",
    "id_to_string", "is_finite", "line_amount", "line_value", "month_key",
    "parse_price", "round_money", "strip_text", "total", "truncate_to_int",
]

from stocksight.functions.expressions import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    UNICODE_WHITESPACE,
    coerce_timestamp,
    day_key,
    exact_difference,
    fill_default,
    id_to_string,
    is_finite,
    line_amount,
    line_value,
    month_key,
    parse_price,
    round_money,
    strip_text,
    total,
    truncate_to_int,
)
