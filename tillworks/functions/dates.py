"""Date and ``timestamp_ntz`` helpers, independent of the session time zone and daylight saving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.numbers import as_column

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_iso(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (optional ``T``, up to six decimals); null if invalid."""
    text = as_column(text)
    # A plain cast also accepts short fields, padding and time zones. The regex rejects those but
    # is slow, so 19-byte strings take a fast path: appending ".0" makes the cast reject a zone or
    # padding, and with a four-digit year only full-width fields add up to 19 characters.
    use_fast_path = (
        (F.octet_length(text) == 19) & (text > "0001") & (F.instr(text, "-") == 5)
    )
    validated_text = F.when(use_fast_path, F.concat(text, F.lit(".0"))).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text
    )
    return validated_text.try_cast("timestamp_ntz")


def parse_format(text: Column | str, pattern: str) -> Column:
    """Parse a string that fully matches a Spark datetime pattern; return null otherwise.

    Spark's only null-on-error parser is time-zone-aware and would shift timestamps that fall in the
    session zone's DST gap. To avoid this, parse as UTC and add the elapsed time to the NTZ epoch.
    """
    utc_timestamp = F.try_to_timestamp(
        F.concat(as_column(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    since_epoch = F.unix_micros(utc_timestamp) * F.expr("INTERVAL '0.000001' SECOND")
    timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.when(F.year(timestamp).between(1, 9999), timestamp)


def parse_timestamp(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO timestamp, falling back to ``formats`` in order; return null if none match."""
    if not formats:
        return parse_iso(text)
    return F.coalesce(
        parse_iso(text), *(parse_format(text, pattern) for pattern in formats)
    )


def days_interval(days: int) -> Column:
    """Return an interval of ``days`` 24-hour periods."""
    return F.expr(f"INTERVAL '{int(days)}' DAY")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``; 23 hours across midnight gives 0."""
    return F.extract(F.lit("DAY"), as_column(end) - as_column(start)).cast("bigint")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(timestamp) * 12 + F.month(timestamp)
