"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that count as white space: the space, tab to carriage return, and the separators of Unicode.
WHITE_SPACE = " \t\n\x0b\f\r\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


def trimmed(text: Column | str) -> Column:
    """``text`` without white space of any kind at either end (``trim`` alone removes spaces only)."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))
