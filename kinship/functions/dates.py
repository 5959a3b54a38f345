"""Lenient birth dates and ages.

Birth dates are free text in month/day/year order, read leniently: one to four digits per part, spaces after a slash, any text
after the year, and days or months that overflow roll into the next month or
year (02/30/1971 is 2 March 1971, 00/00/1990 is 30 November 1989).  The year
is taken literally, so ``90`` is the year 90.

Age on a date compares the day of the year, not month and day, so around
leap years a birthday counts one day early or late; the rule is kept on
purpose so that ages agree with results computed earlier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional spaces/tabs, then M/D/Y with 1-4 digits each; spaces or tabs may
# follow a slash; the year must not be followed by a further digit.
BIRTH_DATE_PATTERN = r"^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})(?![0-9])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def birth_date_is_valid(raw: Column | str) -> Column:
    """True when the text carries a readable month/day/year; null input is False."""
    return F.coalesce(_col(raw).rlike(BIRTH_DATE_PATTERN), F.lit(False))


def lenient_birth_date(raw: Column | str) -> Column:
    """Date from month/day/year text with roll-over; null when unreadable."""
    raw = _col(raw)
    month = F.regexp_extract(raw, BIRTH_DATE_PATTERN, 1).try_cast("int")
    day = F.regexp_extract(raw, BIRTH_DATE_PATTERN, 2).try_cast("int")
    year = F.regexp_extract(raw, BIRTH_DATE_PATTERN, 3).try_cast("int")
    rolled = F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1)
    return F.when(birth_date_is_valid(raw), rolled)


def age_on(birth_date: Column | str, as_of: Column) -> Column:
    """Whole years from birth_date to as_of by the day-of-year rule; 0 when null."""
    b = _col(birth_date)
    years = F.year(as_of) - F.year(b) - (F.dayofyear(as_of) < F.dayofyear(b)).cast("int")
    return F.coalesce(years, F.lit(0)).cast("int")


def as_of_date(as_of=None) -> Column:
    """The date ages are computed on, as a column: a given date/ISO text, else today."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")
