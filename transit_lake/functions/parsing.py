"""Typing rules of the silver layer, written as Column expressions.

Every rule returns NULL for text it cannot read rather than failing, so the same plan gives
the same answer whether or not the session runs in ANSI mode. All rules are built-in
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first service date, two-digit day and month, four-digit year, nothing more.
DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# Clock time HH:mm on a 24-hour clock.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
# Optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal number with '.', optional outer spaces.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
# Unsigned run of digits.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def service_date_text(c: str | Column) -> Column:
    """Date text with every '-' made '/', so 05-03-2024 reads like 05/03/2024."""
    return F.translate(_col(c), "-", "/")


def parse_service_date(c: str | Column) -> Column:
    """Service date parsed strictly as dd/MM/yyyy after unifying separators; else NULL.

    ISO text (2024-03-05 -> 2024/03/05), unpadded parts and impossible days give NULL.
    """
    text = service_date_text(c)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "dd/MM/yyyy"))


def clock_minutes(c: str | Column) -> Column:
    """Minutes after midnight of an HH:mm clock text; NULL unless strictly HH:mm."""
    text = _col(c)
    hours = F.substring(text, 1, 2).try_cast("int")
    minutes = F.substring(text, 4, 2).try_cast("int")
    return F.when(text.rlike(CLOCK_PATTERN), hours * 60 + minutes)


def trip_timestamp(service_date: str | Column, clock: str | Column) -> Column:
    """Timestamp of a clock time on the service date, read as UTC wall-clock time.

    The arrival of a trip that ends after midnight keeps the service date, so it is earlier
    than the departure. Built from epoch seconds, so the session time zone does not matter.
    """
    day = _col(service_date)
    minutes = clock_minutes(clock)
    seconds = F.unix_date(day).cast("bigint") * 86400 + minutes.cast("bigint") * 60
    return F.timestamp_seconds(seconds)


def parse_counter(c: str | Column) -> Column:
    """Turnstile readings and rider counts: a signed digit run within 32-bit range, after
    trimming spaces; anything else (blank, '12.0', 'n/d', overflow) is NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(c: str | Column) -> Column:
    """Trip length: a decimal number with '.', outer spaces allowed; '14,5' and 'n/d' are NULL."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def day_type_code(c: str | Column) -> Column:
    """Day-type code as an integer: outer spaces removed, digit runs only ('08' and '8' are 8)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("int"))


def incident_code(c: str | Column) -> Column:
    """Incident or reason code compared loosely: outer spaces removed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def is_non_blank(c: str | Column) -> Column:
    """True when the text is not NULL and holds more than spaces."""
    text = _col(c)
    return text.isNotNull() & (F.trim(text) != "")
