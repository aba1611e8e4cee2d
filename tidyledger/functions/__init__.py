"""Column expressions. All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from tidyledger.functions.dates import (
    parse_payment_time,
    register_sql_functions,
    round_to_ticks,
    serial_to_timestamp,
)
from tidyledger.functions.text import (
    DEFAULT_COLLATION,
    code_points,
    cut_text,
    name_key,
    trim_envelope,
    wrap_text,
)

__all__ = [
    "DEFAULT_COLLATION",
    "code_points",
    "cut_text",
    "name_key",
    "parse_payment_time",
    "register_sql_functions",
    "round_to_ticks",
    "serial_to_timestamp",
    "trim_envelope",
    "wrap_text",
]
