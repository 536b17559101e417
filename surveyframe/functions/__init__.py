"""Column expressions shared by the operators.

All of them are built from Spark SQL built-ins, so they stay inside whole-stage
code generation and never call back into Python.
"""

from surveyframe.functions.columns import (
    MISSING_TOKENS,
    band,
    band_order,
    flag_in,
    half_even,
    null_missing_token,
    null_outside,
    parse_packed_date,
    to_code,
    to_number,
)

__all__ = [
    "MISSING_TOKENS",
    "band",
    "band_order",
    "flag_in",
    "half_even",
    "null_missing_token",
    "null_outside",
    "parse_packed_date",
    "to_code",
    "to_number",
]
