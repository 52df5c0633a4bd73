"""Column expressions shared by the operators; all run inside Spark's generated code."""

from nightwatt.functions.text import (
    cut,
    is_lighting_tag,
    loose_equals,
    loose_key,
    trimmed_length,
    upper_key,
)
from nightwatt.functions.energy import rental_kwh, round_half_away, street_kwh
from nightwatt.functions.layout import account_number, as_text, iso_date

__all__ = [
    "cut", "is_lighting_tag", "loose_equals", "loose_key", "trimmed_length", "upper_key",
    "rental_kwh", "round_half_away", "street_kwh", "account_number", "as_text", "iso_date",
]
