"""Month handling.

Months travel as ``YYYY-MM`` text.  Arithmetic uses a month index
(``12 * year + month``) instead of ``months_between``, which is fractional for
mid-month dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, a hyphen and a month 01-12; `\z` (not `$`) so a trailing
# line break does not pass.
VALID_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def is_valid_month(col: Column | str) -> Column:
    """True for a well-formed ``YYYY-MM`` month, false otherwise (null input -> false)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(VALID_MONTH_PATTERN), F.lit(False))


def month_of(date_col: Column | str) -> Column:
    """The ``YYYY-MM`` month of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def month_index(col: Column | str) -> Column:
    """``12 * year + month`` of a valid ``YYYY-MM`` string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.substr(1, 4).cast("bigint") * 12 + c.substr(6, 2).cast("bigint")


def month_text(index: Column) -> Column:
    """The ``YYYY-MM`` month of a month index (null for null)."""
    year, month = F.floor((index - 1) / 12), F.pmod(index - 1, F.lit(12)) + 1
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def date_month_index(col: Column | str) -> Column:
    """``12 * year + month`` of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c).cast("bigint") * 12 + F.month(c).cast("bigint")


def months_between_index(later_month: Column | str, earlier_date: Column | str) -> Column:
    """Calendar-month offset of a ``YYYY-MM`` month from the month of a date."""
    return month_index(later_month) - date_month_index(earlier_date)
