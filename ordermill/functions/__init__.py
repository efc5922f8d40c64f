"""Column-expression helpers shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation; nothing calls
Python per row.
"""

from ordermill.functions.dates import (
    day_first_date,
    month_start,
    packed_timestamp,
    russian_day_label,
    yyyymm,
)
from ordermill.functions.money import (
    MONEY,
    SUM_MONEY,
    parse_decimal_text,
    ratio,
)

__all__ = [
    "MONEY",
    "SUM_MONEY",
    "day_first_date",
    "month_start",
    "packed_timestamp",
    "parse_decimal_text",
    "ratio",
    "russian_day_label",
    "yyyymm",
]
