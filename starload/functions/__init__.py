"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from starload.functions.columns import (
    calendar_parts,
    epoch_ms_to_timestamp,
    epoch_ms_utc_date,
    file_date,
    floor_seconds,
    guard_not_null,
    play_key,
    round_whole,
    strict_int,
    truncate_bytes,
)

__all__ = [
    "calendar_parts",
    "epoch_ms_to_timestamp",
    "epoch_ms_utc_date",
    "file_date",
    "floor_seconds",
    "guard_not_null",
    "play_key",
    "round_whole",
    "strict_int",
    "truncate_bytes",
]
