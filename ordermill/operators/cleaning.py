"""Row-level cleaning of raw order extracts.

Each step is a ``DataFrame -> DataFrame`` function. Steps that reject rows
can also label them with the rule that failed (``reject_rule``), so a job
can write the rejects to a quarantine table instead of losing them.

None of these steps holds an unbounded set of rows in one task: repeated rows
are dealt by their content before they are counted, per-user counts are found
with partial (map-side) aggregation, and the few rows to remove are matched
back with joins whose small side is bounded by a parameter or sized by
adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ordermill.functions.dates import day_first_date
from ordermill.functions.money import MONEY, parse_decimal_text
from ordermill.functions.text import trimmed
from ordermill.operators.sequences import dealt

ORDER_COLUMNS = ["id_o", "user_id", "price", "o_date"]
ZERO_DATE = "00.00.0000"


def _blank(c: Column) -> Column:
    return c.isNull() | (trimmed(c) == "")


def _first_failed(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is true, else NULL."""
    expr = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


# ---------------------------------------------------------------------------
# Text export (decimal-comma price, day-first date)
# ---------------------------------------------------------------------------
def dump_missing_field_rules(raw: DataFrame) -> list[tuple[str, Column]]:
    """Rules that find missing or sentinel fields in the text export."""
    price = trimmed(F.col("price"))
    return [
        ("null_id_o", F.col("id_o").isNull()),
        ("null_user_id", F.col("user_id").isNull()),
        ("blank_price", _blank(F.col("price"))),
        ("blank_o_date", _blank(F.col("o_date"))),
        ("sub_unit_price", price.startswith("0,")),
        ("zero_date", trimmed(F.col("o_date")) == ZERO_DATE),
    ]


def drop_invalid_orders(raw: DataFrame) -> DataFrame:
    """Remove export rows with missing fields, ``0,`` prices or blank dates.

    Kept rows are returned exactly as they came, repeats included; this runs
    before typing, on the raw text columns.
    """
    failed = _first_failed(dump_missing_field_rules(raw))
    return raw.where(failed.isNull()).select(*raw.columns)


def parse_orders(raw: DataFrame) -> DataFrame:
    """Type the text export: every row kept, bad values become NULL.

    Price text must be digits with at most one ``,`` or ``.`` separator and
    an optional leading minus; it becomes ``decimal(18,2)`` rounded half away
    from zero. Dates must be real ``d.M.yyyy`` dates.
    """
    return raw.select(
        F.col("id_o").cast(LongType()).alias("id_o"),
        F.col("user_id").cast(LongType()).alias("user_id"),
        parse_decimal_text("price").alias("price"),
        day_first_date("o_date").alias("o_date"),
    )


def classify_dump_rows(raw: DataFrame) -> DataFrame:
    """Type the text export and name the first rule each rejected row breaks.

    Adds typed ``price``/``o_date`` and ``reject_rule`` (NULL when the row
    is valid) while keeping the raw text as ``raw_price``/``raw_o_date``.
    """
    rules = dump_missing_field_rules(raw)
    typed = raw.select(
        F.col("id_o").cast(LongType()).alias("id_o"),
        F.col("user_id").cast(LongType()).alias("user_id"),
        F.col("price").alias("raw_price"),
        F.col("o_date").alias("raw_o_date"),
        parse_decimal_text("price").alias("price"),
        day_first_date("o_date").alias("o_date"),
        _first_failed(rules).alias("_missing"),
    )
    rule = (
        F.when(F.col("_missing").isNotNull(), F.col("_missing"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
        .when(F.col("o_date").isNull(), F.lit("bad_o_date"))
    )
    return typed.withColumn("reject_rule", rule).drop("_missing")


# ---------------------------------------------------------------------------
# Six-year extract (numeric price, day-first date)
# ---------------------------------------------------------------------------
def classify_archive_rows(raw: DataFrame, first_day: str = "2013-01-01",
                          last_day: str = "2018-12-31") -> DataFrame:
    """Type the six-year extract and name the first rule each rejected row breaks.

    Rejects NULL user or price, the zero date ``00.00.0000``, text that is not
    a real ``d.M.yyyy`` date, and dates outside ``[first_day, last_day]``.
    Price is rounded half away from zero to 2 dp.
    """
    o_date = day_first_date("o_date")
    typed = raw.select(
        "id_o", "user_id",
        F.col("price").alias("raw_price"),
        F.col("o_date").alias("raw_o_date"),
        F.round(F.col("price").try_cast("decimal(38,10)"), 2).try_cast(MONEY).alias("price"),
        o_date.alias("o_date"),
    )
    rules = [
        ("null_id_o", F.col("id_o").isNull()),
        ("null_user_id", F.col("user_id").isNull()),
        ("null_price", F.col("raw_price").isNull()),
        ("zero_date", trimmed(F.col("raw_o_date")) == ZERO_DATE),
        ("bad_o_date", F.col("o_date").isNull()),
        ("date_out_of_range", ~F.col("o_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))),
        ("bad_price", F.col("price").isNull()),
    ]
    return typed.withColumn("reject_rule", _first_failed(rules))


# ---------------------------------------------------------------------------
# Repeats and conflicting ids
# ---------------------------------------------------------------------------
def distinct_rows(rows: DataFrame, deal_by: list[str]) -> DataFrame:
    """One row per distinct content with its number of copies, ``n_copies``.

    Nearly all rows of an extract differ, so they are dealt by the columns ``deal_by`` before they are collapsed.
    """
    return dealt(rows, *deal_by).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def disputed_keys(distinct: DataFrame, key: str = "id_o") -> DataFrame:
    """Keys that have more than one of the ``distinct`` rows."""
    return dealt(distinct.select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)


def resolve_repeats(rows: DataFrame, key: str = "id_o", compare: list[str] | None = None,
                    disputed: DataFrame | None = None) -> DataFrame:
    """Collapse repeated rows and flag keys whose rows disagree.

    Returns one row per distinct content of the ``compare`` columns with
    ``n_copies`` and ``conflict`` (true when the key has more than one distinct
    content). Rows that carry ``n_copies`` are distinct already. ``disputed``
    may pass their ``disputed_keys`` as a written table: if it is small, the
    rows then meet it without a shuffle.
    """
    compare = compare or ORDER_COLUMNS
    distinct = rows if "n_copies" in rows.columns else distinct_rows(rows.select(*compare), compare)
    disputed = disputed if disputed is not None else disputed_keys(distinct, key)
    flags = disputed.select(F.col(key).alias("_key"), F.lit(True).alias("_disputed"))
    return distinct.join(flags, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        *compare, F.col("n_copies").cast("bigint"), F.coalesce("_disputed", F.lit(False)).alias("conflict"))


def filter_price_band(orders: DataFrame, lo: float, hi: float) -> DataFrame:
    """Keep orders with ``lo <= price <= hi``; rows with unknown price stay.

    A delete of out-of-band rows never matches a NULL price, so those rows
    are kept, as the source database would.
    """
    out = F.coalesce(~F.col("price").between(F.lit(lo), F.lit(hi)), F.lit(False))
    return orders.where(~out)


def drop_top_orders(orders: DataFrame, k: int = 1, tie_columns: list[str] | None = None) -> DataFrame:
    """Remove the ``k`` dearest rows; other rows are returned unchanged.

    Rows rank by price descending, then by ``tie_columns`` and all other
    columns ascending; each repeated row is a separate row. The top ``k`` is a
    distributed top-k (one bounded heap per partition). Rows equal to one of
    these at most ``k`` rows are counted, and as many as are left over return.
    """
    ties = list(dict.fromkeys([*(tie_columns or ["id_o", "o_date", "user_id"]), *orders.columns]))
    top = orders.where(F.col("price").isNotNull()).orderBy(F.col("price").desc(), *ties).limit(k)
    cut = F.broadcast(top.groupBy(F.struct(*orders.columns).alias("_top")).agg(F.count(F.lit(1)).alias("_cut")))
    same = F.struct(*orders.columns).eqNullSafe(F.col("_top"))
    copies = orders.join(cut, same).groupBy("_top", "_cut").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.col("_cut"))
    left = copies.select("_top", F.explode(F.sequence(F.lit(1), F.col("_n") - F.col("_cut")))).select("_top.*")
    return orders.join(cut, same, "left_anti").unionByName(left)


def drop_heavy_users(orders: DataFrame, max_orders: int = 2000, user_col: str = "user_id") -> DataFrame:
    """Remove every order of users with more than ``max_orders`` orders.

    Counts come from a partial aggregate; the heavy-user list is small by
    construction (at most rows / max_orders users), and adaptive execution
    broadcasts it when its measured size allows, else splits skewed
    partitions of the anti join.
    """
    heavy = (
        orders.groupBy(user_col).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > max_orders)
        .select(user_col)
    )
    return orders.join(heavy, user_col, "left_anti").select(*orders.columns)
