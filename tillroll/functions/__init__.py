"""Column expressions shared by the operators.  All are built from Spark's
built-in functions, so they stay inside whole-stage code generation."""

from tillroll.functions.dates import parse_day_first, parse_iso, date_layout
from tillroll.functions.numbers import (
    whole_number, decimal_number, ratio_half_up, to_cents, round_half_up_decimal,
)
from tillroll.functions.text import title_case, pair_label

__all__ = [
    "parse_day_first", "parse_iso", "date_layout", "whole_number", "decimal_number",
    "ratio_half_up", "to_cents", "round_half_up_decimal", "title_case", "pair_label",
]
