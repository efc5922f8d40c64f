"""Money and ratio expressions.

Money is held as ``decimal(18,2)`` and summed as ``decimal(20,2)`` or wider,
never as floating point, so totals are exact and rounding is reproducible.
Spark's ``round`` on decimals rounds half away from zero, which is the rule
every report in this library uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermill.functions.text import trimmed

MONEY = DecimalType(18, 2)
SUM_MONEY = DecimalType(20, 2)

# Digits with at most one decimal separator ("," or ".") and an optional
# leading minus: the only price text the loaders accept.
PRICE_TEXT_PATTERN = r"^-?[0-9]+([.,][0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(text: Column | str, scale: int = 2) -> Column:
    """Parse trimmed decimal text with a comma or dot separator.

    Returns ``decimal(18, scale)`` rounded half away from zero, or NULL when
    the text is not plain digits with at most one separator or does not fit.
    """
    t = trimmed(text)
    wide = F.regexp_replace(t, ",", ".").try_cast(DecimalType(38, 18))
    rounded = F.round(wide, scale).try_cast(DecimalType(18, scale))
    return F.when(t.rlike(PRICE_TEXT_PATTERN), rounded)


def ratio(num: Column | str, den: Column | str) -> Column:
    """Exact decimal quotient ``num / den``; NULL when ``den`` is 0 or NULL.

    Both sides are cast to ``decimal(26,4)`` (up to 1e22, four decimals), so
    Spark's decimal division keeps 12 fractional digits: exact halves stay
    exact and a later half-away-from-zero ``round`` gives the true result.
    Larger numbers are divided as doubles.
    """
    divide = lambda n, d: F.try_divide(n, F.when(d != 0, d))
    exact = divide(*[_col(c).try_cast(DecimalType(26, 4)) for c in (num, den)])
    return F.coalesce(exact, divide(_col(num).cast("double"), _col(den).cast("double")).try_cast(DecimalType(38, 12)))
