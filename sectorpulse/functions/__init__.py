"""Column-level functions: cell parsers, date handling, bands and rounding."""

from .cells import (
    BAND_ORDER,
    INDEX_SECTOR,
    PLAIN_NUMBER,
    band_order,
    blank_non_finite,
    cap_band,
    format_date,
    is_partial,
    is_plain_number,
    market_cap_value,
    name_date,
    number_or_null,
    number_or_zero,
    parse_date,
    round_half_even,
)

__all__ = [
    "BAND_ORDER",
    "INDEX_SECTOR",
    "PLAIN_NUMBER",
    "band_order",
    "blank_non_finite",
    "cap_band",
    "format_date",
    "is_partial",
    "is_plain_number",
    "market_cap_value",
    "name_date",
    "number_or_null",
    "number_or_zero",
    "parse_date",
    "round_half_even",
]
