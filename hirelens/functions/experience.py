"""Experience requirement parsing.

Experience is text such as ``3-5 Yrs of Exp`` or ``10+ Yrs of Exp``.  The
minimum years is the run of ASCII digits at the very start of the text;
text that does not start with a digit (``Any Yrs of Exp``, a leading
space) has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_DIGITS = r"^[0-9]+"
_RANGE_UPPER = r"^[0-9]+-([0-9]+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def min_years_text(years_exp: str | Column) -> Column:
    """Leading ASCII digits as a string; the empty string when there are none."""
    return F.regexp_extract(_col(years_exp), _LEADING_DIGITS, 0)


def digits_to_int(text: Column) -> Column:
    """An int from a digit string; null for the empty string or an out-of-range value."""
    return F.when(text != "", text.try_cast("int"))


def min_years(years_exp: str | Column) -> Column:
    """Minimum years as an int, null when the text does not start with a digit."""
    return digits_to_int(min_years_text(years_exp))


def max_years(years_exp: str | Column) -> Column:
    """Upper end of a leading ``a-b`` range as an int, null for ``a+`` or plain text."""
    return digits_to_int(F.regexp_extract(_col(years_exp), _RANGE_UPPER, 1))
