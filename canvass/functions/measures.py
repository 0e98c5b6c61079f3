"""Rating and ratio helpers used by the call reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The support scale runs from 1 to 10; answers are stored as text.
SCALE_VALUES = [str(i) for i in range(1, 11)]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_value(c) -> Column:
    """The answer as an integer 1-10; any other text (words, ' 7', '') is NULL."""
    c = _col(c)
    return F.when(c.isin(SCALE_VALUES), c.cast("int"))


def rating_in(c, low: int, high: int) -> Column:
    """True when the answer text is exactly one of the integers low..high."""
    return _col(c).isin([str(i) for i in range(low, high + 1)])


def safe_rate(num, den) -> Column:
    """Fractional division as a double; NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
