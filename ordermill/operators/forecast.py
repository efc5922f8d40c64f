"""Revenue forecasts: next-month run rate, year-end gap imputation, damped
annual growth, a linear trend, and the monthly buyer-mix statistics.

The per-target computations are vectorised over a list of target months:
orders collapse once to (user, month) rows and every target picks its own
window from those rows with an expression over the bounded target list, so
a backtest over many months scans the orders once instead of once per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import month_start
from ordermill.functions.money import MONEY, SUM_MONEY, ratio
from ordermill.operators.retention import user_months


def _d(s: str) -> Column:
    return F.lit(s).cast("date")


def _month(s: str) -> str:
    """``yyyy-MM`` or a date string to the month's first day as ``yyyy-MM-dd``."""
    return f"{s[:7]}-01"


def period_revenue(orders: DataFrame, range_start: str, range_end: str) -> DataFrame:
    """Revenue of orders dated in ``[range_start, range_end]`` (0 if none), one row."""
    agg = orders.where(F.col("o_date").between(_d(range_start), _d(range_end))).agg(F.sum("price").alias("r"))
    return agg.select(
        _d(range_start).alias("range_start"), _d(range_end).alias("range_end"),
        F.coalesce("r", F.lit(0)).cast(SUM_MONEY).alias("revenue"),
    )


# ---------------------------------------------------------------------------
# Next-month forecast
# ---------------------------------------------------------------------------
def _targets(targets: list[str]) -> Column:
    return F.array(*[_d(_month(t)) for t in sorted(set(targets))])


def light_buyers_for_targets(orders: DataFrame, targets: list[str], window_months: int = 13,
                             single_months: int = 6, pair_months: int = 7, pair_gap_days: int = 60) -> DataFrame:
    """Recent one- and two-order buyers for each target month.

    The window is the ``window_months`` months before the target. Users with
    fewer than 3 window orders are kept when they have one order on or after
    target minus ``single_months`` months, or two orders, the first on or
    after target minus ``pair_months`` months and under ``pair_gap_days``
    apart. Returns ``target, user_id, n_orders, price (mean), o_date (last)``.
    """
    months = sorted(_month(t) for t in targets)
    read = orders.where((F.col("o_date") >= F.add_months(_d(months[0]), -window_months)) & (F.col("o_date") < _d(months[-1])))
    return _light_from_user_months(user_months(read), targets, window_months, single_months,
                                   pair_months, pair_gap_days)


def _light_from_user_months(um: DataFrame, targets: list[str], window_months: int = 13, single_months: int = 6,
                            pair_months: int = 7, pair_gap_days: int = 60) -> DataFrame:
    tg = _targets(targets)
    in_window = F.filter(tg, lambda t: (F.col("month") >= F.add_months(t, -window_months)) & (F.col("month") < t))
    per_target = um.select("user_id", "n", "revenue", "first_date", "last_date", F.explode(in_window).alias("target"))
    agg = per_target.groupBy("target", "user_id").agg(
        F.sum("n").alias("n_orders"), F.sum("revenue").alias("s"),
        F.min("first_date").alias("first"), F.max("last_date").alias("last"),
    )
    keep = (
        ((F.col("n_orders") == 1) & (F.col("first") >= F.add_months("target", -single_months)))
        | ((F.col("n_orders") == 2) & (F.col("first") >= F.add_months("target", -pair_months))
           & (F.datediff("last", "first") < pair_gap_days))
    )
    return agg.where(keep).select(
        "target", F.col("user_id").cast("bigint"), F.col("n_orders").cast("int"),
        F.round(ratio("s", "n_orders"), 3).cast("decimal(18,3)").alias("price"),
        F.col("last").alias("o_date"),
    )


def active_light_buyers(orders: DataFrame, target: str) -> DataFrame:
    """Light buyers likely to buy again in ``target`` (``yyyy-MM``)."""
    return light_buyers_for_targets(orders, [target]).drop("target")


def light_buyer_run_rate(light: DataFrame, month: str, days: int = 30) -> DataFrame:
    """Mean daily revenue of light buyers in ``month`` (days with rows only) and that times ``days``."""
    m = _d(_month(month))
    daily = light.where(month_start("o_date") == m).groupBy("o_date").agg(F.sum("price").alias("s"))
    agg = daily.agg(F.sum("s").alias("s"), F.count(F.lit(1)).alias("n_days"))
    light_daily = F.coalesce(F.round(ratio("s", "n_days"), 2), F.lit(0))
    return agg.select(
        m.alias("month"), light_daily.cast(SUM_MONEY).alias("light_daily"),
        (light_daily * days).cast(SUM_MONEY).alias("light"),
    )


def frequent_buyer_revenue(orders: DataFrame, month: str, min_orders: int = 3) -> DataFrame:
    """Revenue in ``month`` of users with at least ``min_orders`` orders in it."""
    m = _d(_month(month))
    per_user = (
        orders.where((F.col("o_date") >= m) & (F.col("o_date") < F.add_months(m, 1))).groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"))
        .where(F.col("n") >= min_orders)
    )
    agg = per_user.agg(F.count(F.lit(1)).alias("n_users"), F.sum("s").alias("revenue"))
    return agg.select(
        m.alias("month"), F.col("n_users").cast("bigint"),
        F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY).alias("revenue"),
    )


def forecast_months(orders: DataFrame | None, targets: list[str], days: int = 30, min_orders: int = 3,
                    facts: DataFrame | None = None) -> DataFrame:
    """Next-month forecast for each target month, compared with its actual.

    ``light`` is the run rate of the target's light buyers in the month
    before it; ``frequent`` the revenue of buyers with ``min_orders``+
    orders within that month; ``share`` the mean new-buyer revenue share of
    the months 13 and 12 before the target, over 100. ``forecast =
    round((light + frequent) * (1 + share), 2)``; ``pct`` compares it with
    the target month's revenue. ``facts`` may pass precomputed
    ``user_months`` rows, read once by all branches, instead of ``orders``.
    """
    um = facts if facts is not None else user_months(orders)
    spark = um.sparkSession
    tlist = sorted({_month(t) for t in targets})
    tg = spark.createDataFrame([(t,) for t in tlist], "t string").select(F.col("t").cast("date").alias("target"))

    light = _light_from_user_months(um, tlist)
    light_daily_sums = (
        light.where(month_start("o_date") == F.add_months("target", -1))
        .groupBy("target", "o_date").agg(F.sum("price").alias("s"))
        .groupBy("target").agg(F.sum("s").alias("s"), F.count(F.lit(1)).alias("n_days"))
        .select("target", F.round(ratio("s", "n_days"), 2).alias("light_daily"))
    )
    per_month = um.groupBy("month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(F.col("n") >= min_orders, F.col("revenue"))).alias("frequent"),
        F.sum(F.when(F.col("month") == F.col("first_month"), F.col("revenue")).otherwise(0)).alias("new_revenue"),
    )
    shares = per_month.select(
        "month", F.round(ratio(F.col("new_revenue") * 100, "revenue"), 0).cast("int").alias("new_share_pct")
    )
    s13 = shares.select(F.add_months("month", 13).alias("target"), F.col("new_share_pct").alias("p13"))
    s12 = shares.select(F.add_months("month", 12).alias("target"), F.col("new_share_pct").alias("p12"))
    prev = per_month.select(F.add_months("month", 1).alias("target"), F.col("frequent"))
    actual = per_month.select(F.col("month").alias("target"), F.col("revenue").alias("actual"))

    j = (
        F.broadcast(tg).join(light_daily_sums, "target", "left")
        .join(prev, "target", "left").join(actual, "target", "left")
        .join(s13, "target", "left").join(s12, "target", "left")
    )
    light_col = F.coalesce(F.col("light_daily"), F.lit(0)) * days
    frequent_col = F.coalesce(F.col("frequent"), F.lit(0))
    share = ((F.col("p13") + F.col("p12")).cast("decimal(12,4)") / 200).cast("decimal(10,4)")
    forecast = F.round((light_col + frequent_col) * (1 + share), 2)
    actual_col = F.coalesce(F.col("actual"), F.lit(0))
    return j.select(
        "target",
        light_col.cast(SUM_MONEY).alias("light"),
        frequent_col.cast(SUM_MONEY).alias("frequent"),
        share.alias("share"),
        forecast.cast(SUM_MONEY).alias("forecast"),
        actual_col.cast(SUM_MONEY).alias("actual"),
        F.round(ratio(forecast * 100, actual_col), 2).cast("decimal(10,2)").alias("pct"),
    )


def next_month_forecast(orders: DataFrame | None, target: str, days: int = 30, min_orders: int = 3,
                        facts: DataFrame | None = None) -> DataFrame:
    """Forecast of one target month (``yyyy-MM``), one row."""
    return forecast_months(orders, [target], days, min_orders, facts)


def forecast_backtest(orders: DataFrame | None, first_target: str, last_target: str,
                      days: int = 30, min_orders: int = 3, facts: DataFrame | None = None) -> DataFrame:
    """The next-month forecast for every month from ``first_target`` to ``last_target``."""
    y0, m0 = int(first_target[:4]), int(first_target[5:7])
    y1, m1 = int(last_target[:4]), int(last_target[5:7])
    targets = []
    y, m = y0, m0
    while (y, m) <= (y1, m1):
        targets.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return forecast_months(orders, targets, days, min_orders, facts).select("target", "forecast", "actual", "pct")


# ---------------------------------------------------------------------------
# Year-end gap and damped annual growth
# ---------------------------------------------------------------------------
def impute_period(orders: DataFrame, start_md: str = "12-28", end_md: str = "12-31", year: int = 2018) -> DataFrame:
    """Estimate a missing date range from the same range in the three years before.

    ``a, b, c`` are the range's revenue one, two and three years earlier;
    ``g1 = round((a/b - 1) * 100)``, ``g0 = round((b/c - 1) * 100)`` and
    ``estimate = round(a * (1 + g1 * (1 - round(g1/g0, 2)) / 100))``, NULL
    when ``b``, ``c`` or ``g0`` is 0. One conditional aggregate reads the
    three ranges in a single pass.
    """
    def rng(y: int) -> Column:
        return F.col("o_date").between(_d(f"{y}-{start_md}"), _d(f"{y}-{end_md}"))

    a_y, b_y, c_y = year - 1, year - 2, year - 3
    agg = orders.where(rng(a_y) | rng(b_y) | rng(c_y)).agg(
        F.sum(F.when(rng(a_y), F.col("price"))).alias("a"),
        F.sum(F.when(rng(b_y), F.col("price"))).alias("b"),
        F.sum(F.when(rng(c_y), F.col("price"))).alias("c"),
    )
    a, b, c = (F.coalesce(F.col(x), F.lit(0)).cast(SUM_MONEY) for x in "abc")
    g1 = F.round((ratio(a, b) - 1) * 100, 0).cast("int")
    g0 = F.round((ratio(b, c) - 1) * 100, 0).cast("int")
    step = agg.select(a.alias("a"), b.alias("b"), c.alias("c"), g1.alias("g1"), g0.alias("g0"))
    damp = 1 - F.round(ratio("g1", "g0"), 2)
    estimate = F.round(F.col("a") * (1 + F.col("g1") * damp / 100), 0)
    return step.select(
        _d(f"{year}-{start_md}").alias("range_start"), _d(f"{year}-{end_md}").alias("range_end"),
        "a", "b", "c", "g1", "g0",
        F.when((F.col("b") != 0) & (F.col("c") != 0) & (F.col("g0") != 0), estimate).cast("bigint").alias("estimate"),
    )


def with_imputed_period(orders: DataFrame, imputed: DataFrame, range_start: str, range_end: str,
                        id_o: int = 0, user_id: int = 0) -> DataFrame:
    """Orders outside ``[range_start, range_end]`` plus the estimate of ``impute_period`` as one order.

    The range is a plain date filter that reaches the scan; the estimate is
    appended dated ``range_end`` when it exists.
    """
    kept = orders.where(~F.col("o_date").between(_d(range_start), _d(range_end)))
    added = imputed.where(F.col("estimate").isNotNull()).select(
        F.lit(id_o).cast("bigint").alias("id_o"), F.lit(user_id).cast("bigint").alias("user_id"),
        F.col("estimate").cast(MONEY).alias("price"), _d(range_end).alias("o_date"),
    )
    return kept.select("id_o", "user_id", "price", "o_date").unionByName(added)


def annual_forecast(orders: DataFrame, base_year: int = 2018) -> DataFrame:
    """Forecast each month of ``base_year + 1`` by damped growth over three base years.

    ``a, b, c`` are the month's revenue (rounded to whole units) in the base
    year and the two before. ``g1 = round((a/b - 1) * 100, 2)``,
    ``g0 = round((b/c - 1) * 100, 2)``, ``forecast = round(a - round(a/b - 1, 4)
    * round((g1/g0 - 1) * 100, 2) / 100 * a)``. NULL when a year is missing or
    a divisor is 0.
    """
    years = [base_year, base_year - 1, base_year - 2]
    monthly = (
        orders.where(F.col("o_date").between(F.lit(f"{base_year - 2}-01-01").cast("date"), F.lit(f"{base_year}-12-31").cast("date")))
        .groupBy(F.year("o_date").alias("y"), F.month("o_date").alias("m"))
        .agg(F.round(F.sum("price"), 0).cast("bigint").alias("rev"))
    )
    piv = monthly.groupBy("m").pivot("y", years).agg(F.first("rev"))
    spark = orders.sparkSession
    months = spark.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
    j = F.broadcast(months).join(piv, "m", "left").select(
        "m", F.col(str(years[0])).alias("a"), F.col(str(years[1])).alias("b"), F.col(str(years[2])).alias("c")
    )
    ok = (F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("c").isNotNull()
          & (F.col("a") != 0) & (F.col("b") != 0) & (F.col("c") != 0))
    g1 = F.round((ratio("a", "b") - 1) * 100, 2)
    g0 = F.round((ratio("b", "c") - 1) * 100, 2)
    step = j.select("m", "a", "b", "c", F.when(ok, g1).alias("g1"), F.when(ok, g0).alias("g0"))
    growth = F.round(ratio("a", "b") - 1, 4)
    damp = F.round((ratio("g1", "g0") - 1) * 100, 2)
    # In whole hundred-millionths, because a decimal product of these factors would lose its last digits.
    scaled = (growth * 10_000).cast("decimal(14,0)") * (damp * 100).cast("decimal(14,0)")
    exact = F.col("a").cast("decimal(18,0)") * (F.lit(10**8).cast("decimal(10,0)") - scaled)
    forecast = F.when(F.col("g0") != 0, F.round(exact, -8) / F.lit(10**8).cast("decimal(10,0)"))
    out = step.select("m", "a", "b", "c", forecast.cast("bigint").alias("forecast"))
    return out.select(
        F.make_date(F.lit(base_year + 1), F.col("m").cast("int"), F.lit(1)).alias("month"),
        F.col("a").cast("bigint"), F.col("b").cast("bigint"), F.col("c").cast("bigint"), "forecast",
        F.round((ratio("forecast", "a") - 1) * 100, 2).cast("decimal(10,2)").alias("pct_vs_base"),
    )


def linear_trend_forecast(orders: DataFrame, horizon: int = 12) -> DataFrame:
    """Least-squares line through monthly revenue (empty months as 0), extended ``horizon`` months.

    The fit runs over one row per month, a set bounded by the calendar.
    """
    monthly = orders.groupBy(month_start("o_date").alias("month")).agg(F.sum("price").alias("y"))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    spine = span.select("first", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    series = spine.join(monthly, "month", "left").select(
        F.months_between("month", "first").cast("int").alias("x"),
        F.coalesce("y", F.lit(0)).cast("double").alias("y"),
    )
    fit = series.agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                     F.max("x").alias("last_x"))
    ahead = fit.crossJoin(span).select(
        "slope", "intercept", "last_x", "last",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"),
    )
    return ahead.select(
        F.add_months("last", F.col("k")).alias("month"),
        (F.col("last_x") + F.col("k")).cast("int").alias("x"),
        (F.col("intercept") + F.col("slope") * (F.col("last_x") + F.col("k"))).cast("double").alias("predicted"),
    )


# ---------------------------------------------------------------------------
# Buyer mix
# ---------------------------------------------------------------------------
def monthly_buyer_mix(orders: DataFrame | None, start: str = "2016-01", months: int = 36, facts: DataFrame | None = None) -> DataFrame:
    """All, new and old orders and revenue per month of a fixed run, with changes and shares.

    New orders are those of a user's first month over the full history
    (first months are found before the cut to the report range). Every month
    of the run appears, empty ones with zeros, so the month-on-month change
    and the quarter index never skip a month. ``facts`` may pass precomputed
    ``user_months`` rows instead of ``orders``.
    """
    um = facts if facts is not None else user_months(orders)
    first = _d(_month(start))
    last = F.add_months(first, months - 1)
    in_run = um.where(F.col("month").between(first, last))
    is_new = F.col("month") == F.col("first_month")
    agg = in_run.groupBy("month").agg(
        F.sum("n").alias("all_orders"), F.sum("revenue").alias("all_revenue"),
        F.sum(F.when(is_new, F.col("n")).otherwise(0)).alias("new_orders"),
        F.sum(F.when(is_new, F.col("revenue")).otherwise(0)).alias("new_revenue"),
    )
    spark = um.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    ).withColumn("idx", F.months_between("month", first).cast("int"))
    full = F.broadcast(spine).join(agg, "month", "left").fillna(0, ["all_orders", "new_orders"])
    full = full.select(
        "month", "idx",
        F.col("all_orders").cast("bigint"), F.coalesce("all_revenue", F.lit(0)).cast(SUM_MONEY).alias("all_revenue"),
        F.col("new_orders").cast("bigint"), F.coalesce("new_revenue", F.lit(0)).cast(SUM_MONEY).alias("new_revenue"),
    )
    w = Window.orderBy("month")

    def pct(a: Column, b: Column) -> Column:
        return F.round(ratio(a * 100, b), 2).cast("decimal(10,2)")

    return full.select(
        "month", "all_orders", "all_revenue", "new_orders", "new_revenue",
        (F.col("all_orders") - F.col("new_orders")).cast("bigint").alias("old_orders"),
        (F.col("all_revenue") - F.col("new_revenue")).cast(SUM_MONEY).alias("old_revenue"),
        F.round((ratio("all_orders", F.lag("all_orders").over(w)) - 1) * 100, 2).cast("decimal(10,2)").alias("orders_chg_pct"),
        F.round((ratio("all_revenue", F.lag("all_revenue").over(w)) - 1) * 100, 2).cast("decimal(10,2)").alias("revenue_chg_pct"),
        pct(F.col("new_orders"), F.col("all_orders")).alias("new_order_share_pct"),
        pct(F.col("new_revenue"), F.col("all_revenue")).alias("new_revenue_share_pct"),
        (F.floor(F.col("idx") / 3) + 1).cast("int").alias("quarter"),
    )


def quarterly_new_share(mix: DataFrame) -> DataFrame:
    """Mean of the quarter's monthly (rounded) new-buyer shares, NULL months skipped."""
    agg = mix.groupBy("quarter").agg(
        F.sum("new_revenue_share_pct").alias("sr"), F.count("new_revenue_share_pct").alias("nr"),
        F.sum("new_order_share_pct").alias("so"), F.count("new_order_share_pct").alias("no"),
    )
    return agg.select(
        F.col("quarter").cast("int"),
        F.round(ratio("sr", "nr"), 2).cast("decimal(10,2)").alias("mean_new_revenue_share_pct"),
        F.round(ratio("so", "no"), 2).cast("decimal(10,2)").alias("mean_new_order_share_pct"),
    )
