"""Column expressions shared by the loaders and the models.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A birth date as sent: year, then a month and a day of one or two digits.
BIRTH_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c, precision: int, scale: int = 2) -> Column:
    """A JSON number as ``decimal(precision, scale)``.

    The cast starts from the number's shortest decimal text and rounds half
    away from zero, so 1.005 becomes 1.01. A value that does not fit gives NULL.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def whole_int(c) -> Column:
    """A JSON number rounded half away from zero to an ``int`` (2.5 gives 3); NULL if out of range."""
    return _col(c).try_cast("decimal(38,0)").try_cast("int")


def checked_int(c) -> Column:
    """An integral value as ``int``; NULL when it is outside the int range."""
    return _col(c).try_cast("int")


def does_not_fit(source, converted: Column) -> Column:
    """True where a non-NULL value became NULL in conversion (it does not fit its column)."""
    return _col(source).isNotNull() & converted.isNull()


def birth_date(c) -> Column:
    """Parse ``yyyy-m-d`` text with one- or two-digit month and day; NULL when not a real date."""
    text = _col(c)
    return F.when(text.rlike(BIRTH_DATE_PATTERN), text.try_cast("date"))


def bad_birth_date(c) -> Column:
    """True for a non-NULL birth date text that is not a real ``yyyy-m-d`` date."""
    return _col(c).isNotNull() & birth_date(c).isNull()


def full_name(first, last) -> Column:
    """First name, one space, last name, with a NULL part read as empty text ('Bo ')."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def round_half_away_ratio(numerator, denominator, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places, exactly.

    ``numerator`` is a decimal with at most ``scale`` places (such as a sum of
    money values). Dividing in decimal arithmetic first would round to six places
    and then again to two, which is wrong for means such as 0.0049995; here the
    numerator is scaled to a whole number and divided exactly.
    NULL when the denominator is 0 or NULL.
    """
    units = (_col(numerator) * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = _col(denominator).cast("decimal(38,0)")
    twice = (F.abs(units) * F.lit(2) + n).cast("decimal(38,0)")
    divisor = (n * F.lit(2)).cast("decimal(38,0)")
    # Both sides are non-negative, so the floor is (a - a mod b) / b, an exact whole number.
    quotient = ((twice - twice % divisor) / divisor).cast("decimal(38,0)")
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, signed / F.lit(10 ** scale).cast("decimal(38,0)"))


def mean_half_away(c, scale: int = 2) -> Column:
    """Aggregate: the exact mean of the non-NULL values, rounded half away from zero."""
    return round_half_away_ratio(F.sum(c), F.count(c), scale)
