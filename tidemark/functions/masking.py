"""Personal-data masks applied to text columns before they reach silver.

These are irreversible display masks, not anonymisation: very short values
stay as they are and the hash is unsalted, so equal values stay joinable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five operations a masking policy may name (exact, upper case).
MASK_OPERATIONS = ("MASK_EMAIL", "MASK_PHONE", "HASH", "MASK_GENERIC", "REDACTED")

REDACTED_TEXT = "[REDACTED]"


def mask_email(c: Column) -> Column:
    """Star the text before the last '@' except its first and last character.

    With p the 1-based position of the last '@': when p >= 4 keep the first
    character, write p-3 stars and keep everything from position p-1 on;
    otherwise the value is unchanged ('ab@x.io', 'nobody').
    """
    at_from_end = F.locate("@", F.reverse(c))
    p = F.length(c) - at_from_end + 1
    masked = F.concat(F.substring(c, 1, 1), F.repeat(F.lit("*"), p - 3), c.substr(p - 1, F.length(c)))
    return F.when((at_from_end > 0) & (p >= 4), masked).otherwise(c)


def mask_phone(c: Column) -> Column:
    """Star every character but the first and last; shorter than 3 stays as is."""
    n = F.length(c)
    masked = F.concat(F.substring(c, 1, 1), F.repeat(F.lit("*"), n - 2), F.substring(c, -1, 1))
    return F.when(n >= 3, masked).otherwise(c)


def hash_value(c: Column) -> Column:
    """Lower-hex MD5 of the UTF-8 text."""
    return F.md5(c.cast("binary"))


def mask_generic(c: Column) -> Column:
    """Upper-case letters to X, lower-case to x, digits to n, the rest kept."""
    return F.mask(c, F.lit("X"), F.lit("x"), F.lit("n"), F.lit(None).cast("string"))


def redact(c: Column) -> Column:
    """The constant '[REDACTED]', NULL included."""
    return F.lit(REDACTED_TEXT)


_OPERATIONS: dict[str, Callable[[Column], Column]] = {
    "MASK_EMAIL": mask_email,
    "MASK_PHONE": mask_phone,
    "HASH": hash_value,
    "MASK_GENERIC": mask_generic,
    "REDACTED": redact,
}


def mask_column(c: Column, operation: str) -> Column:
    """Apply one of the five named operations to a text column."""
    try:
        return _OPERATIONS[operation](c)
    except KeyError:
        raise ValueError(f"unknown masking operation {operation!r}") from None
