"""Column functions: safe typing, personal-data masks, time helpers."""

from tidemark.functions.casting import (
    epoch_seconds,
    parse_enqueued_time,
    safe_decimal,
    safe_int,
    safe_timestamp,
)
from tidemark.functions.masking import (
    MASK_OPERATIONS,
    hash_value,
    mask_column,
    mask_email,
    mask_generic,
    mask_phone,
    redact,
)
from tidemark.functions.timegrid import align_to_grid, interval_cutoff

__all__ = [
    "MASK_OPERATIONS",
    "align_to_grid",
    "epoch_seconds",
    "hash_value",
    "interval_cutoff",
    "mask_column",
    "mask_email",
    "mask_generic",
    "mask_phone",
    "parse_enqueued_time",
    "redact",
    "safe_decimal",
    "safe_int",
    "safe_timestamp",
]
