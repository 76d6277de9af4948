"""Parquet targets."""

from sluice.sinks.parquet import (
    append,
    check_drift,
    compact,
    drift_report,
    overwrite,
    read_back,
    read_with_drift,
    replace_partitions,
    write_counted,
)

__all__ = [
    "append",
    "check_drift",
    "compact",
    "drift_report",
    "overwrite",
    "read_back",
    "read_with_drift",
    "replace_partitions",
    "write_counted",
]
