"""Column functions that read typed values out of survey text.

Every survey answer lands as text.  These helpers are plain Spark column
expressions (regular expressions, ``try_cast`` and arithmetic), so they run
inside whole-stage code generation with no Python in the data path.

Regular expressions end with ``\\z`` rather than ``$``: in Java ``$`` also
matches before a final line break, and answers can end in one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation used wherever people, genders or groups compare "as a person
# would": Unicode root collation at primary strength, so case, accents and
# zero-width characters are ignored while other characters, including
# trailing spaces, still count.
PRIMARY_COLLATION = "UNICODE_CI_AI"

# Leading birth date: 4-digit year, 1-2 digit month and day, followed by the
# end of the text, a space or 'T'.
BIRTH_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:\z| |T)"
# A whole answer that is a plain number: optional minus, digits, optional
# fraction.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Leading numeric prefix after spaces, as a lenient decimal cast reads it.
DECIMAL_PREFIX_PATTERN = r"^ *([+-]?)([0-9]+)(?:\.([0-9]+))?"
# ISO-8601 instant that carries an explicit offset (or Z).
ISO_INSTANT_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
                       r"(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})\z")
# Bound a DECIMAL(10,0) clamps to.
DECIMAL10_BOUND = 9999999999


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """True for any text other than '' (whitespace counts as present)."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for null or ''."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def collated(c: Column | str) -> Column:
    """The text under the primary-strength collation (for keys and grouping)."""
    return F.collate(col_of(c), PRIMARY_COLLATION)


def birth_date(c: Column | str) -> Column:
    """Leading yyyy-M-d of the text as a date, null unless a real date."""
    c = col_of(c)
    y = F.regexp_extract(c, BIRTH_DATE_PATTERN, 1)
    m = F.regexp_extract(c, BIRTH_DATE_PATTERN, 2)
    d = F.regexp_extract(c, BIRTH_DATE_PATTERN, 3)
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(c.rlike(BIRTH_DATE_PATTERN), text.try_cast("date"))


def as_of_date(as_of: str | _dt.date) -> Column:
    return F.lit(str(as_of)).cast("date")


def age_years(birth: Column, as_of: str | _dt.date) -> Column:
    """Whole years as days divided by 365, floored (not calendar age)."""
    return F.floor(F.datediff(as_of_date(as_of), birth) / F.lit(365)).cast("int")


def is_number(c: Column | str) -> Column:
    """The whole text is -?digits(.digits)?"""
    return col_of(c).rlike(NUMBER_PATTERN)


def number(c: Column | str) -> Column:
    """The text as a double when it is a plain number, else null."""
    c = col_of(c)
    return F.when(is_number(c), c.try_cast("double"))


def decimal_prefix(c: Column | str) -> Column:
    """Lenient DECIMAL(10,0) reading of text.

    Skips leading spaces and reads the longest numeric prefix (sign, digits,
    optional fraction); rounds half away from zero; no prefix reads as 0;
    magnitudes beyond 9999999999 clamp to that bound.  Integer arithmetic
    only, so long digit runs never overflow.
    """
    c = col_of(c)
    sign = F.regexp_extract(c, DECIMAL_PREFIX_PATTERN, 1)
    whole = F.regexp_extract(c, DECIMAL_PREFIX_PATTERN, 2)
    frac = F.regexp_extract(c, DECIMAL_PREFIX_PATTERN, 3)
    digits = F.regexp_replace(whole, r"^0+", "")
    round_up = F.when(F.substring(frac, 1, 1) >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    magnitude = F.when(F.length(digits) > 10, F.lit(DECIMAL10_BOUND + 1)).otherwise(
        F.coalesce(F.when(digits != "", digits.cast("bigint")), F.lit(0)) + round_up)
    magnitude = F.least(magnitude, F.lit(DECIMAL10_BOUND))
    signed = F.when(sign == "-", -magnitude).otherwise(magnitude)
    return F.when(c.isNull(), F.lit(None)).otherwise(signed).cast("decimal(10,0)")


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset as a timestamp; null if unreadable."""
    c = col_of(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def leading_date(c: Column | str) -> Column:
    """Date written as the first 10 characters yyyy-MM-dd, null if not real."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                  F.substring(c, 1, 10).try_cast("date"))
