"""SQL text for exact rounding in the DuckDB reference queries.

DuckDB divides decimals in floating point, so a reference query that rounds
a ratio half away from zero would disagree with Spark's exact decimal
arithmetic on ties such as ``2068.5``. These helpers build the rounding from
integer arithmetic on scaled ``HUGEINT`` values instead.
"""

from __future__ import annotations

import re

from ordermill.functions.text import WHITE_SPACE


def scaled_int(expr: str, scale: int) -> str:
    """``expr`` times ``10^scale`` as an exact ``HUGEINT`` (``expr`` must have at most ``scale`` decimals)."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,{scale})) * {10 ** scale}) AS HUGEINT)" if scale else \
        f"CAST({expr} AS HUGEINT)"


def half_up_ratio(num: str, den: str, scale: int, num_scale: int = 0, den_scale: int = 0) -> str:
    """``round(num / den, scale)`` half away from zero as ``DECIMAL(38, scale)``; NULL when ``den`` is 0."""
    n = f"({scaled_int(num, num_scale)} * {10 ** (den_scale + scale)})"
    d = f"({scaled_int(den, den_scale)} * {10 ** num_scale})"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    unit = f"CAST('{1 / 10 ** scale:.{scale}f}' AS DECIMAL(38,{scale}))" if scale else "1"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) * {unit} END)"


def trim_white_space(sql: str) -> str:
    """``sql`` with every ``trim(x)``, which removes spaces only, made to remove all white space."""
    return re.sub(r"\btrim\((\w+)\)", rf"trim(\1, '{WHITE_SPACE}')", sql)
