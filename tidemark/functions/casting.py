r"""Safe typing of landed text: a value that does not parse becomes NULL.

Every function is a plain Spark expression (no Python UDF), so it stays inside
whole-stage code generation.  A pattern guard runs before ``try_cast`` so the
accepted text is stated here rather than left to cast leniency (for instance
``'1.5'`` is not an integer and ``'2024'`` is not a timestamp).  Patterns end
in ``\z`` because ``$`` would also match before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Plain or scientific decimal notation; '1.234,07' and 'N/A' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# ISO-8601 or space-separated date-time, optional fraction and zone.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
# Broker envelope time, e.g. '3/1/2024 12:03:31 AM'.
ENQUEUED_TIME_FORMAT = "M/d/yyyy h:mm:ss a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_int(c: Column | str, bits: int = 32) -> Column:
    """Trimmed text of an optional sign and digits within range, else NULL ('012' is 12)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int" if bits == 32 else "bigint"))


def safe_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Text to decimal(precision, scale), rounding half up; NULL on junk or overflow."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def safe_timestamp(c: Column | str) -> Column:
    """ISO-8601 or space-separated text to a UTC timestamp, fraction cut to microseconds."""
    text = F.trim(_col(c))
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_enqueued_time(c: Column | str) -> Column:
    """Envelope enqueue time ('M/d/yyyy h:mm:ss AM|PM', UTC) to a timestamp, else NULL."""
    return F.try_to_timestamp(_col(c), F.lit(ENQUEUED_TIME_FORMAT))


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds of a timestamp (fraction dropped)."""
    return F.unix_timestamp(_col(c))
