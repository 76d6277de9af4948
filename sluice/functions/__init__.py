"""Column expressions shared by the operators."""

from sluice.functions.names import norm_name, normalized_status, resolve_column
from sluice.functions.ordering import greatest_row, version_struct
from sluice.functions.timeutil import (
    shift_days,
    ts_literal,
    seconds_between,
)

__all__ = [
    "norm_name",
    "normalized_status",
    "resolve_column",
    "greatest_row",
    "version_struct",
    "shift_days",
    "ts_literal",
    "seconds_between",
]
