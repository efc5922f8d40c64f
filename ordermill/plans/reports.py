"""Jobs over the order tables, each taking ``(spark, base_dir)``.

``base_dir`` holds the raw extracts (``<table>.parquet``). Each job loads the
clean table it needs (reusing a committed load of the same input), runs the
``ordermill.operators`` functions, writes what the job publishes, and returns
its result as a DataFrame. Parameters default to the values the shop's
analysts use; every function below also accepts them as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.exact_sql import trim_white_space
from ordermill.functions.dates import russian_day_label
from ordermill.functions.exact_sql import half_up_ratio as _hr
from ordermill.operators import cleaning, clusters, forecast, kpi, odd_days, propensity, retention, segments
from ordermill.operators.corrections import correction_log
from ordermill.operators.sequences import materialize
from ordermill.plans.analysis import analysis_user_days, analysis_user_months, build_analysis_orders, clean_user_days
from ordermill.plans.order_loads import CLEAN_ARCHIVE_SQL, CLEAN_DUMP_SQL, clean_archive, clean_dump, input_fingerprint
from ordermill.sources.store import TableStore
from ordermill.sources.tables import read_table, table_path

SNAPSHOTS = ["2016-12-31", "2017-01-31", "2017-02-28", "2017-03-31", "2017-04-30", "2017-05-31"]


def _dump(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_dump(spark, base_dir).clean


def _archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_archive(spark, base_dir).clean


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    store = TableStore(spark)
    return store.publish_and_read(df, name)


# ---------------------------------------------------------------------------
# Typing and cleaning steps of the text export
# ---------------------------------------------------------------------------
def parse_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export row typed; untypable price or date text becomes NULL."""
    return cleaning.parse_orders(read_table(spark, base_dir, "order_dump"))


def drop_invalid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows without missing fields, ``0,`` prices or zero dates, untyped."""
    return cleaning.drop_invalid_orders(read_table(spark, base_dir, "order_dump"))


def filter_price_band(spark: SparkSession, base_dir: str, lo: float = 100, hi: float = 150_000) -> DataFrame:
    """Typed export rows inside the price band; unknown prices stay."""
    return cleaning.filter_price_band(parse_orders(spark, base_dir), lo, hi)


def drop_top_orders(spark: SparkSession, base_dir: str, k: int = 1) -> DataFrame:
    """Typed export rows with a known price, without the ``k`` dearest."""
    typed = parse_orders(spark, base_dir).where(F.col("price").isNotNull())
    return cleaning.drop_top_orders(typed, k)


def drop_heavy_users(spark: SparkSession, base_dir: str, max_orders: int = 2000) -> DataFrame:
    """Clean export orders without users above ``max_orders`` orders."""
    return cleaning.drop_heavy_users(_dump(spark, base_dir), max_orders)


def future_dated_orders(spark: SparkSession, base_dir: str, cutoff: str = "2019-08-22") -> DataFrame:
    """Typed export orders dated on or after the extract date, repeats collapsed."""
    typed = parse_orders(spark, base_dir)
    return typed.where(F.col("o_date") >= F.lit(cutoff).cast("date")).distinct()


def row_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the raw export and of the clean table built from it."""
    raw = read_table(spark, base_dir, "order_dump")
    before = raw.agg(F.count(F.lit(1)).alias("rows_before"), F.count_distinct("id_o").alias("distinct_ids_before"))
    after = _dump(spark, base_dir).agg(F.count(F.lit(1)).alias("rows_after"))
    j = before.crossJoin(after)
    return j.select(
        F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
        (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("removed"),
        F.col("distinct_ids_before").cast("bigint"),
    )


# ---------------------------------------------------------------------------
# KPIs of the clean export
# ---------------------------------------------------------------------------
def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.order_totals(_dump(spark, base_dir))


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue and mean check of the clean export; also exported as CSV."""
    out = kpi.monthly_revenue(_dump(spark, base_dir)).orderBy("year", "month")
    TableStore(spark).export_csv(out, "monthly_revenue")
    return out


def daily_revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.daily_revenue_by_year(_dump(spark, base_dir))


def average_check_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.average_check_by_year(_dump(spark, base_dir))


def orders_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.orders_per_user(_dump(spark, base_dir))


def top_users(spark: SparkSession, base_dir: str, k: int = 1) -> DataFrame:
    return kpi.top_users(_dump(spark, base_dir), k)


def churned_users(spark: SparkSession, base_dir: str, year: int = 2016) -> DataFrame:
    return kpi.churned_users(_dump(spark, base_dir), year)


def daily_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per day of the clean export, least busy first, with a Russian day label."""
    daily = _dump(spark, base_dir).groupBy("o_date").agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"))
    return daily.select("o_date", russian_day_label("o_date").alias("label"), "n_orders").orderBy("n_orders", "o_date")


def order_date_lists(spark: SparkSession, base_dir: str, lo: int = 2, hi: int = 10) -> DataFrame:
    return retention.order_date_lists(None, lo, hi, clean_user_days(spark, base_dir))


def second_order_gap(spark: SparkSession, base_dir: str, lo: int = 2, hi: int = 49) -> DataFrame:
    """First-to-second order gap per repeat buyer; the gap table is written."""
    return _publish(spark, retention.second_order_gap(None, lo, hi, clean_user_days(spark, base_dir)), "second_order_gap")


def second_order_gap_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.second_order_gap_stats(retention.second_order_gap(None, days=clean_user_days(spark, base_dir)))


def second_purchase_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.second_purchase_curve(retention.second_order_gap(None, days=clean_user_days(spark, base_dir)))


# ---------------------------------------------------------------------------
# The clean archive
# ---------------------------------------------------------------------------
def apply_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The resolved correction log; the archive load merges it by ``id_o``.

    Fixes whose order exists nowhere in the archive are written to their own
    report table.
    """
    log = correction_log(read_table(spark, base_dir, "price_fixes"), read_table(spark, base_dir, "order_archive"))
    store = TableStore(spark)
    store.publish(log.where(~F.col("matched")), "unmatched_price_fixes")
    clean_archive(spark, base_dir, store)
    return log


def price_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extremes and counts of suspicious archive prices, zero-date rows excluded."""
    raw = read_table(spark, base_dir, "order_archive")
    rows = raw.where(F.coalesce(F.col("o_date") != "00.00.0000", F.lit(True)))
    p = F.col("price")
    return rows.agg(
        F.min(p).alias("min_price"), F.max(p).alias("max_price"),
        F.count_if(p.isNull()).alias("n_null"), F.count_if(p == 0).alias("n_zero"),
        F.count_if(p < 0).alias("n_negative"), F.count_if((p > 0) & (p < 50)).alias("n_under_50"),
        F.count_if(p > 1_000_000).alias("n_over_1m"),
    ).select(
        F.col("min_price").cast("double"), F.col("max_price").cast("double"),
        *[F.col(c).cast("bigint") for c in ["n_null", "n_zero", "n_negative", "n_under_50", "n_over_1m"]],
    )


def period_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years, months and days of the clean archive that hold orders, with counts.

    Days are counted once; months and years roll up from the day counts.
    """
    days = _archive(spark, base_dir).groupBy("o_date").agg(F.count(F.lit(1)).alias("n"))
    by_day = days.select(F.lit("day").alias("grain"), F.col("o_date").alias("period"), "n")
    by_month = days.groupBy(F.trunc("o_date", "month").alias("period")).agg(F.sum("n").alias("n")) \
        .select(F.lit("month").alias("grain"), "period", "n")
    by_year = days.groupBy(F.trunc("o_date", "year").alias("period")).agg(F.sum("n").alias("n")) \
        .select(F.lit("year").alias("grain"), "period", "n")
    return by_year.unionByName(by_month).unionByName(by_day).select(
        "grain", "period", F.col("n").cast("bigint").alias("n_orders")
    )


def missing_days(spark: SparkSession, base_dir: str, first_day: str = "2013-01-01",
                 last_day: str = "2018-12-31") -> DataFrame:
    """Calendar days in the archive's span without a clean order."""
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("o_date")
    )
    present = _archive(spark, base_dir).select("o_date").distinct()
    return spine.join(present, "o_date", "left_anti")


def sample_per_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest order by ``(o_date, id_o)`` per month, per day of month and per date.

    The earliest order of each date comes from one hash aggregate (``min(id_o)``
    per date) and a join back on ``(o_date, id_o)`` whose small side has one
    row per calendar day; months and days of month then pick from those
    daily rows only.
    """
    orders = _archive(spark, base_dir)
    first_ids = orders.groupBy("o_date").agg(F.min("id_o").alias("id_o"))
    daily = orders.join(first_ids, ["o_date", "id_o"]).select("id_o", "user_id", "price", "o_date")
    key = F.struct("o_date", "id_o", "user_id", "price")

    def pick(grain: str, period) -> DataFrame:
        g = daily.groupBy(period.alias("period")).agg(F.min(key).alias("r"))
        return g.select(F.lit(grain).alias("grain"), "period", "r.id_o", "r.user_id", "r.price", "r.o_date")

    return (
        pick("month", F.date_format("o_date", "yyyy-MM"))
        .unionByName(pick("day_of_month", F.dayofmonth("o_date").cast("string")))
        .unionByName(pick("date", F.date_format("o_date", "yyyy-MM-dd")))
    )


def user_history(spark: SparkSession, base_dir: str, user_id: int = 2987) -> DataFrame:
    orders = _archive(spark, base_dir).where(F.col("user_id") == user_id)
    return orders.select("id_o", "price", "o_date").orderBy(F.col("o_date").desc(), F.col("id_o").desc())


def monthly_vs_annual(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.monthly_vs_annual(_archive(spark, base_dir))


def yearly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.yearly_growth(_archive(spark, base_dir))


def seasonality_index(spark: SparkSession, base_dir: str, first_year: int = 2013, last_year: int = 2017) -> DataFrame:
    return kpi.seasonality_index(_archive(spark, base_dir), first_year, last_year)


# ---------------------------------------------------------------------------
# Analysis orders: repeat purchase, cohorts, segments
# ---------------------------------------------------------------------------
def returning_orders(spark: SparkSession, base_dir: str, start: str = "2017-05-01", end: str = "2017-05-31") -> DataFrame:
    return retention.returning_orders(build_analysis_orders(spark, base_dir), start, end)


def new_buyer_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.new_buyer_share(None, facts=analysis_user_months(spark, base_dir))


def customer_profile(spark: SparkSession, base_dir: str, as_of: str = "2017-12-31") -> DataFrame:
    """Per-buyer profile of the analysis orders; the profile table is written."""
    return _publish(spark, segments.customer_profile(None, as_of, analysis_user_days(spark, base_dir)), "customer_profile")


def purchase_propensity(spark: SparkSession, base_dir: str, cutoff: str = "2017-10-01", months: int = 3) -> DataFrame:
    """Probability that each buyer known at ``cutoff`` orders in the ``months`` from it, and whether they did."""
    return propensity.purchase_propensity(build_analysis_orders(spark, base_dir), cutoff, months)


def buyer_clusters(spark: SparkSession, base_dir: str, k: int = 5, as_of: str = "2017-12-31") -> DataFrame:
    """Natural segments of buyers; each one's size and means are written."""
    members, means = clusters.buyer_clusters(segments.customer_profile(None, as_of, analysis_user_days(spark, base_dir)), k)
    TableStore(spark).publish(means, "buyer_cluster_means")
    return members


def cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by cohort and order month; the matrix is exported as CSV."""
    out = retention.cohort_revenue(None, facts=analysis_user_months(spark, base_dir))
    TableStore(spark).export_csv(out.orderBy("cohort", "order_month"), "cohort_revenue")
    return out


def cohort_coefficients(spark: SparkSession, base_dir: str, months: int = 12) -> DataFrame:
    return retention.cohort_coefficients(retention.cohort_revenue(None, facts=analysis_user_months(spark, base_dir)), months)


def cohort_coefficients_by_orders(spark: SparkSession, base_dir: str, months: int = 12) -> DataFrame:
    """Cohort coefficients on order counts, which tell repeat buying apart from growing baskets."""
    cohorts = retention.cohort_revenue(None, facts=analysis_user_months(spark, base_dir))
    return retention.cohort_coefficients(cohorts, months, "n_orders")


def cohort_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.cohort_active_users(None, facts=analysis_user_months(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str, as_of: str = "2017-12-31") -> DataFrame:
    return segments.rfm_scores(None, as_of, days=analysis_user_days(spark, base_dir))


def rfm_report(spark: SparkSession, base_dir: str, as_of: str = "2017-12-31") -> DataFrame:
    """RFM report: reconciled with the base (a mismatch stops the job) and exported as CSV."""
    orders = build_analysis_orders(spark, base_dir)
    scores = _publish(spark, rfm_scores(spark, base_dir, as_of), "rfm_scores")
    check = segments.rfm_reconciliation(orders, scores).first()
    if not (check["users_match"] and check["revenue_match"]):
        raise ValueError(f"RFM segments do not add up to the base: {check.asDict()}")
    report = segments.rfm_report(scores)
    TableStore(spark).export_csv(report, "rfm_report")
    return report


def rfm_reconciliation(spark: SparkSession, base_dir: str, as_of: str = "2017-12-31") -> DataFrame:
    orders = build_analysis_orders(spark, base_dir)
    return segments.rfm_reconciliation(orders, rfm_scores(spark, base_dir, as_of))


def lifecycle_segments(spark: SparkSession, base_dir: str, as_of_dates: list[str] | None = None) -> DataFrame:
    return segments.lifecycle_segments(build_analysis_orders(spark, base_dir), as_of_dates or SNAPSHOTS)


def lifecycle_counts(spark: SparkSession, base_dir: str, as_of_dates: list[str] | None = None) -> DataFrame:
    dates = as_of_dates or SNAPSHOTS
    return segments.lifecycle_counts(lifecycle_segments(spark, base_dir, dates), dates)


def lifecycle_reconciliation(spark: SparkSession, base_dir: str, as_of_dates: list[str] | None = None) -> DataFrame:
    dates = as_of_dates or SNAPSHOTS
    orders = build_analysis_orders(spark, base_dir)
    return segments.lifecycle_reconciliation(orders, segments.lifecycle_segments(orders, dates), dates)


def lifecycle_trend(spark: SparkSession, base_dir: str, as_of_dates: list[str] | None = None) -> DataFrame:
    """Segment sizes per snapshot side by side; exported as CSV."""
    dates = as_of_dates or SNAPSHOTS
    out = segments.lifecycle_trend(lifecycle_counts(spark, base_dir, dates), dates)
    TableStore(spark).export_csv(out.orderBy("category"), "lifecycle_trend")
    return out


def lifecycle_revenue(spark: SparkSession, base_dir: str, as_of_dates: list[str] | None = None) -> DataFrame:
    """Buyers and their revenue to date per lifecycle segment at each snapshot."""
    return segments.lifecycle_revenue(build_analysis_orders(spark, base_dir), as_of_dates or SNAPSHOTS)


def lifecycle_transitions(spark: SparkSession, base_dir: str, as_of_dates: list[str] | None = None) -> DataFrame:
    dates = as_of_dates or SNAPSHOTS
    return segments.lifecycle_transitions(lifecycle_segments(spark, base_dir, dates), dates)


def month_ends(first: str, last: str) -> list[str]:
    """Month-end dates from the month of ``first`` to the month of ``last`` (``yyyy-MM``)."""
    import calendar

    y, m = int(first[:4]), int(first[5:7])
    y1, m1 = int(last[:4]), int(last[5:7])
    out = []
    while (y, m) <= (y1, m1):
        out.append(f"{y:04d}-{m:02d}-{calendar.monthrange(y, m)[1]:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def lifecycle_month_end_history(spark: SparkSession, base_dir: str, first: str = "2016-01",
                                last: str = "2017-12") -> DataFrame:
    """Segment counts at every month end of the analysis period, in one pass."""
    dates = month_ends(first, last)
    return lifecycle_counts(spark, base_dir, dates)


def lifecycle_report(spark: SparkSession, base_dir: str, as_of_dates: list[str] | None = None) -> DataFrame:
    """The monthly lifecycle job: segments, counts, reconciliation and trend, all written.

    Segments of all snapshots come from one plan; per-snapshot segment tables
    are written partitioned by ``as_of``. Every input has a counts table of
    its own, replaced per snapshot (dynamic partition overwrite), so re-running
    a snapshot replaces its rows instead of adding to them.
    """
    dates = as_of_dates or SNAPSHOTS
    orders = build_analysis_orders(spark, base_dir)
    store = TableStore(spark)
    seg_path = store.publish(segments.lifecycle_segments(orders, dates), "lifecycle_segments", partition_by=["as_of"])
    segs = store.read_path(seg_path)
    counts = segments.lifecycle_counts(segs, dates)
    fingerprint = input_fingerprint(spark, [table_path(base_dir, "order_dump")], {"job": "lifecycle_counts"})
    counts_path = store.path("lifecycle_counts_by_snapshot", fingerprint)
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(counts_path)
    recon = segments.lifecycle_reconciliation(orders, segs, dates)
    bad = recon.where((F.col("base_users") != F.col("segment_users"))
                      | (F.col("base_revenue") != F.col("segment_revenue"))).count()
    store.publish(recon, "lifecycle_reconciliation")
    if bad:
        raise ValueError(f"lifecycle segments do not add up to the base at {bad} snapshot(s)")
    store.export_csv(segments.lifecycle_trend(counts, dates).orderBy("category"), "lifecycle_trend")
    return store.read_path(counts_path).select("as_of", "category", "users").where(
        F.col("as_of").isin(*[F.lit(d).cast("date") for d in dates])
    )


# ---------------------------------------------------------------------------
# Forecasts
# ---------------------------------------------------------------------------
def period_revenue(spark: SparkSession, base_dir: str, range_start: str = "2017-05-01",
                   range_end: str = "2017-05-31") -> DataFrame:
    return forecast.period_revenue(build_analysis_orders(spark, base_dir), range_start, range_end)


def active_light_buyers(spark: SparkSession, base_dir: str, target: str = "2017-05") -> DataFrame:
    """Light buyers for the target month; the light-buyer table is written."""
    return _publish(spark, forecast.active_light_buyers(build_analysis_orders(spark, base_dir), target),
                    "light_buyers")


def light_buyer_run_rate(spark: SparkSession, base_dir: str, target: str = "2017-05", days: int = 30) -> DataFrame:
    light = forecast.active_light_buyers(build_analysis_orders(spark, base_dir), target)
    prev = _prev_month(target)
    return forecast.light_buyer_run_rate(light, prev, days)


def _prev_month(target: str) -> str:
    y, m = int(target[:4]), int(target[5:7])
    y, m = (y - 1, 12) if m == 1 else (y, m - 1)
    return f"{y:04d}-{m:02d}"


def frequent_buyer_revenue(spark: SparkSession, base_dir: str, month: str = "2017-04", min_orders: int = 3) -> DataFrame:
    return forecast.frequent_buyer_revenue(build_analysis_orders(spark, base_dir), month, min_orders)


def next_month_forecast(spark: SparkSession, base_dir: str, target: str = "2017-05") -> DataFrame:
    """Forecast of the target month; the light-buyer table and the forecast row are written."""
    orders = build_analysis_orders(spark, base_dir)
    store = TableStore(spark)
    store.publish(forecast.active_light_buyers(orders, target), "light_buyers")
    facts = analysis_user_months(spark, base_dir)
    return _publish(spark, forecast.next_month_forecast(None, target, facts=facts), "next_month_forecast")


def forecast_backtest(spark: SparkSession, base_dir: str, first_target: str = "2017-02",
                      last_target: str = "2017-12") -> DataFrame:
    return forecast.forecast_backtest(None, first_target, last_target, facts=analysis_user_months(spark, base_dir))


def _filled_archive(spark: SparkSession, base_dir: str, year: int = 2018) -> tuple[DataFrame, DataFrame, str]:
    """Estimate of the archive's missing year-end days (written once), the archive filled with it, and the version of both.

    The filled archive is a plan over the clean one, so that date filters still reach its scan.
    """
    load, store = clean_archive(spark, base_dir), TableStore(spark)
    version = f"{load.clean_path.rsplit('/', 1)[1]}-{year}"
    est = store.publish_and_read(forecast.impute_period(load.clean, "12-28", "12-31", year), "year_end_estimate", version)
    filled = forecast.with_imputed_period(load.clean, est, f"{year}-12-28", f"{year}-12-31")
    return est, filled, version


def _archive_user_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, month) facts of the filled archive, written once."""
    _, filled, version = _filled_archive(spark, base_dir)
    return TableStore(spark).publish_and_read(retention.user_months(filled), "archive_user_months", version)


def impute_period(spark: SparkSession, base_dir: str, year: int = 2018) -> DataFrame:
    """Estimate of the archive's missing year-end days; the filled archive is written, once per clean archive and year."""
    est, filled, version = _filled_archive(spark, base_dir, year)
    TableStore(spark).publish(filled, "archive_filled", version)
    return est


def monthly_correction_factors(spark: SparkSession, base_dir: str, first: str = "2013-01-01", last: str = "2018-12-31") -> DataFrame:
    """Factor by which missing and broken days distort each month; these days are written with their expected revenue."""
    days = materialize(odd_days.day_revenue(_archive(spark, base_dir), first, last))
    TableStore(spark).publish(days.where("odd").drop("odd"), "odd_revenue_days")
    return odd_days.monthly_correction_factors(days)


def annual_forecast(spark: SparkSession, base_dir: str, base_year: int = 2018) -> DataFrame:
    """Damped-growth forecast for the year after ``base_year``, after filling the year-end gap."""
    return _publish(spark, forecast.annual_forecast(_filled_archive(spark, base_dir, base_year)[1], base_year),
                    "annual_forecast")


def linear_trend_forecast(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    return forecast.linear_trend_forecast(_archive(spark, base_dir), horizon)


def monthly_buyer_mix(spark: SparkSession, base_dir: str, start: str = "2016-01", months: int = 36) -> DataFrame:
    """Buyer-mix statistics of 36 months; the statistics table is written."""
    return _publish(spark, forecast.monthly_buyer_mix(None, start, months, _archive_user_months(spark, base_dir)),
                    "monthly_buyer_mix")


def quarterly_new_share(spark: SparkSession, base_dir: str, start: str = "2016-01", months: int = 36) -> DataFrame:
    return forecast.quarterly_new_share(forecast.monthly_buyer_mix(None, start, months, _archive_user_months(spark, base_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw extracts registered as views under their names).
# Each statement restates a job's result independently of the Spark code;
# the tests compare the two.
# ---------------------------------------------------------------------------

_MONTHS_RU = "['январь','февраль','март','апрель','май','июнь','июль','август','сентябрь','октябрь','ноябрь','декабрь']"

TYPED_DUMP_SQL = trim_white_space(r"""
SELECT id_o, user_id,
  CASE WHEN regexp_full_match(trim(price), '-?[0-9]+([.,][0-9]+)?')
       THEN TRY_CAST(round(TRY_CAST(replace(trim(price), ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END AS price,
  CASE WHEN regexp_full_match(trim(o_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
       THEN CAST(try_strptime(trim(o_date), '%d.%m.%Y') AS DATE) END AS o_date
FROM order_dump
""")

ANALYSIS_ORDERS_SQL = f"""
WITH clean AS ({CLEAN_DUMP_SQL}), b AS (SELECT * FROM clean WHERE price BETWEEN 100 AND 150000)
SELECT * FROM b WHERE user_id NOT IN (SELECT user_id FROM b GROUP BY user_id HAVING count(*) > 2000)
"""


def _dump_sql(body: str) -> str:
    return f"WITH clean AS ({CLEAN_DUMP_SQL}) {body}"


def _archive_sql(body: str) -> str:
    return f"WITH clean AS ({CLEAN_ARCHIVE_SQL}) {body}"


def _analysis_sql(body: str) -> str:
    return f"WITH clean AS ({ANALYSIS_ORDERS_SQL}) {body}"


PARSE_ORDERS_SQL = TYPED_DUMP_SQL

DROP_INVALID_ORDERS_SQL = trim_white_space("""
SELECT * FROM order_dump
WHERE id_o IS NOT NULL AND user_id IS NOT NULL
  AND coalesce(trim(price), '') <> '' AND coalesce(trim(o_date), '') <> ''
  AND NOT starts_with(trim(price), '0,') AND trim(o_date) <> '00.00.0000'
""")

FILTER_PRICE_BAND_SQL = f"SELECT * FROM ({TYPED_DUMP_SQL}) WHERE price IS NULL OR price BETWEEN 100 AND 150000"

FUTURE_DATED_ORDERS_SQL = f"SELECT DISTINCT * FROM ({TYPED_DUMP_SQL}) WHERE o_date >= DATE '2019-08-22'"

DROP_TOP_ORDERS_SQL = f"""
SELECT id_o, user_id, price, o_date FROM (
  SELECT *, row_number() OVER (ORDER BY price DESC, id_o, o_date, user_id) AS rn
  FROM ({TYPED_DUMP_SQL}) WHERE price IS NOT NULL
) WHERE rn > 1
"""

LOAD_ORDER_DUMP_SQL = CLEAN_DUMP_SQL
LOAD_ORDER_ARCHIVE_SQL = CLEAN_ARCHIVE_SQL
BUILD_ANALYSIS_ORDERS_SQL = ANALYSIS_ORDERS_SQL

ROW_COUNT_CHECK_SQL = _dump_sql("""
SELECT (SELECT count(*) FROM order_dump) AS rows_before, (SELECT count(*) FROM clean) AS rows_after,
       (SELECT count(*) FROM order_dump) - (SELECT count(*) FROM clean) AS removed,
       (SELECT count(DISTINCT id_o) FROM order_dump) AS distinct_ids_before
""")

DROP_HEAVY_USERS_SQL = _dump_sql(
    "SELECT * FROM clean WHERE user_id NOT IN (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 2000)"
)

ORDER_TOTALS_SQL = _dump_sql(f"""
SELECT count(*) AS n_orders, count(DISTINCT user_id) AS n_users,
       {_hr('count(*)', 'count(DISTINCT user_id)', 2)} AS orders_per_user, sum(price) AS revenue
FROM clean
""")

MONTHLY_REVENUE_SQL = _dump_sql(f"""
SELECT year(o_date) AS year, month(o_date) AS month, count(*) AS n_orders,
       CAST(round(sum(price), 0) AS BIGINT) AS revenue,
       CAST({_hr('sum(price)', 'count(*)', 0, num_scale=2)} AS BIGINT) AS mean_check
FROM clean GROUP BY 1, 2
""")

DAILY_REVENUE_BY_YEAR_SQL = _dump_sql(f"""
SELECT year(o_date) AS year, count(DISTINCT o_date) AS n_days,
       CAST({_hr('sum(price)', 'count(DISTINCT o_date)', 0, num_scale=2)} AS BIGINT) AS daily_revenue
FROM clean GROUP BY 1
""")

AVERAGE_CHECK_BY_YEAR_SQL = _dump_sql(f"""
SELECT year(o_date) AS year, count(DISTINCT id_o) AS n_orders,
       CAST({_hr('sum(price)', 'count(DISTINCT id_o)', 0, num_scale=2)} AS BIGINT) AS average_check
FROM clean GROUP BY 1
""")

ORDERS_PER_USER_SQL = _dump_sql("SELECT user_id, count(*) AS n_orders FROM clean GROUP BY 1")

TOP_USERS_SQL = _dump_sql(
    "SELECT 1 AS place, user_id, count(*) AS n_orders FROM clean GROUP BY user_id ORDER BY n_orders DESC, user_id LIMIT 1"
)

CHURNED_USERS_SQL = _dump_sql(f"""
, f AS (SELECT user_id, max(CASE WHEN year(o_date) = 2016 THEN 1 ELSE 0 END) AS y,
                        max(CASE WHEN year(o_date) = 2017 THEN 1 ELSE 0 END) AS y1 FROM clean GROUP BY 1),
  a AS (SELECT sum(CASE WHEN y = 1 AND y1 = 0 THEN 1 ELSE 0 END) AS n_churned, count(*) AS n_users FROM f)
SELECT 2016 AS year, n_churned, n_users, CAST({_hr('n_churned * 100', 'n_users', 0)} AS BIGINT) AS pct FROM a
""".replace("\n, f AS", "SELECT * FROM (WITH f AS", 1) + ")")

DAILY_ORDER_COUNTS_SQL = _dump_sql(f"""
SELECT o_date, CAST(day(o_date) AS VARCHAR) || ', ' || list_extract({_MONTHS_RU}, month(o_date)) || ', '
       || CAST(year(o_date) AS VARCHAR) || ' год' AS label, count(*) AS n_orders
FROM clean GROUP BY o_date
""")

ORDER_DATE_LISTS_SQL = _dump_sql("""
SELECT user_id, count(*) AS n_orders, string_agg(strftime(o_date, '%Y-%m-%d'), ', ' ORDER BY o_date) AS dates
FROM clean GROUP BY user_id HAVING count(*) BETWEEN 2 AND 10
""")

_GAPS = """
SELECT user_id, CAST(max(CASE WHEN rn = 2 THEN o_date END) - max(CASE WHEN rn = 1 THEN o_date END) AS INTEGER)
       AS difference_of_days
FROM (SELECT user_id, o_date, row_number() OVER (PARTITION BY user_id ORDER BY o_date) AS rn,
             count(*) OVER (PARTITION BY user_id) AS n FROM clean)
WHERE n BETWEEN 2 AND 49 GROUP BY user_id
"""

SECOND_ORDER_GAP_SQL = _dump_sql(_GAPS)

SECOND_ORDER_GAP_STATS_SQL = _dump_sql(f"""
SELECT count(*) AS n_users, min(difference_of_days) AS min_days, max(difference_of_days) AS max_days,
       {_hr('sum(difference_of_days)', 'count(*)', 2)} AS mean_days
FROM ({_GAPS})
""")

SECOND_PURCHASE_CURVE_SQL = _dump_sql(f"""
SELECT gap_days, n_users, n_users / sum(n_users) OVER () AS share,
       sum(n_users) OVER (ORDER BY gap_days) / sum(n_users) OVER () AS cum_share
FROM (SELECT difference_of_days AS gap_days, count(*) AS n_users FROM ({_GAPS}) GROUP BY 1)
""")

PRICE_PROFILE_SQL = """
SELECT min(price) AS min_price, max(price) AS max_price, count(*) FILTER (WHERE price IS NULL) AS n_null,
       count(*) FILTER (WHERE price = 0) AS n_zero, count(*) FILTER (WHERE price < 0) AS n_negative,
       count(*) FILTER (WHERE price > 0 AND price < 50) AS n_under_50,
       count(*) FILTER (WHERE price > 1000000) AS n_over_1m
FROM order_archive WHERE o_date IS NULL OR o_date <> '00.00.0000'
"""

PERIOD_COVERAGE_SQL = _archive_sql("""
SELECT 'year' AS grain, date_trunc('year', o_date) AS period, count(*) AS n_orders FROM clean GROUP BY 2
UNION ALL SELECT 'month', date_trunc('month', o_date), count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'day', o_date, count(*) FROM clean GROUP BY 2
""")

MISSING_DAYS_SQL = _archive_sql("""
SELECT CAST(d AS DATE) AS o_date FROM range(DATE '2013-01-01', DATE '2019-01-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT o_date FROM clean)
""")

SAMPLE_PER_PERIOD_SQL = _archive_sql("""
, r AS (SELECT *, strftime(o_date, '%Y-%m') AS m, CAST(day(o_date) AS VARCHAR) AS dm,
               strftime(o_date, '%Y-%m-%d') AS d FROM clean)
SELECT 'month' AS grain, m AS period, arg_min(id_o, (o_date, id_o)) AS id_o, arg_min(user_id, (o_date, id_o)) AS user_id,
       arg_min(price, (o_date, id_o)) AS price, min(o_date) AS o_date FROM r GROUP BY m
UNION ALL SELECT 'day_of_month', dm, arg_min(id_o, (o_date, id_o)), arg_min(user_id, (o_date, id_o)),
       arg_min(price, (o_date, id_o)), min(o_date) FROM r GROUP BY dm
UNION ALL SELECT 'date', d, arg_min(id_o, (o_date, id_o)), arg_min(user_id, (o_date, id_o)),
       arg_min(price, (o_date, id_o)), min(o_date) FROM r GROUP BY d
""".replace("\n, r AS", "SELECT * FROM (WITH r AS", 1) + ")")

USER_HISTORY_SQL = _archive_sql("SELECT id_o, price, o_date FROM clean WHERE user_id = 2987")

MONTHLY_VS_ANNUAL_SQL = _archive_sql(f"""
SELECT year, month, revenue,
       {_hr('sum(revenue) OVER (PARTITION BY year)', 'count(*) OVER (PARTITION BY year)', 2, num_scale=2)}
       AS year_mean_month
FROM (SELECT year(o_date) AS year, month(o_date) AS month, sum(price) AS revenue FROM clean GROUP BY 1, 2)
""")

YEARLY_GROWTH_SQL = _archive_sql(f"""
SELECT c.year, c.r AS revenue,
       {_hr('c.r', 'c.d', 2, num_scale=2)} AS daily_revenue,
       {_hr('c.r', 'c.n', 2, num_scale=2)} AS average_check,
       {_hr('(c.r - p.r) * 100', 'p.r', 2, num_scale=2, den_scale=2)} AS revenue_pct,
       {_hr('(c.r * p.d - p.r * c.d) * 100', 'p.r * c.d', 2, num_scale=2, den_scale=2)} AS daily_revenue_pct,
       {_hr('(c.r * p.n - p.r * c.n) * 100', 'p.r * c.n', 2, num_scale=2, den_scale=2)} AS average_check_pct
FROM (SELECT year(o_date) AS year, sum(price) AS r, count(DISTINCT o_date) AS d, count(*) AS n FROM clean GROUP BY 1) c
LEFT JOIN (SELECT year(o_date) AS year, sum(price) AS r, count(DISTINCT o_date) AS d, count(*) AS n
           FROM clean GROUP BY 1) p ON p.year = c.year - 1
""")

SEASONALITY_INDEX_SQL = _archive_sql("""
SELECT month, avg(CAST(rev AS DOUBLE) * 12 / CAST(sum(rev) OVER (PARTITION BY year) AS DOUBLE)) AS coefficient
FROM (
  SELECT y.year, m.month, coalesce(s.rev, 0) AS rev
  FROM range(2013, 2018) y(year) CROSS JOIN range(1, 13) m(month)
  LEFT JOIN (SELECT year(o_date) AS year, month(o_date) AS month, sum(price) AS rev FROM clean GROUP BY 1, 2) s
    ON s.year = y.year AND s.month = m.month
) GROUP BY month
""".replace("avg(CAST(rev AS DOUBLE) * 12 / CAST(sum(rev) OVER (PARTITION BY year) AS DOUBLE)) AS coefficient\nFROM (",
            "avg(r) AS coefficient FROM (SELECT month, CAST(rev AS DOUBLE) * 12 / CAST(sum(rev) OVER (PARTITION BY year) AS DOUBLE) AS r FROM (", 1)
  .replace(") GROUP BY month", ")) GROUP BY month", 1))

RETURNING_ORDERS_SQL = _analysis_sql("""
SELECT * FROM clean WHERE o_date BETWEEN DATE '2017-05-01' AND DATE '2017-05-31'
  AND user_id IN (SELECT user_id FROM clean WHERE o_date < DATE '2017-05-01')
""")

_NEW_SHARE = f"""
SELECT month, new_orders, new_revenue, old_orders, old_revenue,
       CAST({_hr('new_revenue * 100', 'new_revenue + old_revenue', 0, num_scale=2, den_scale=2)} AS INTEGER) AS new_share_pct
FROM (
  SELECT date_trunc('month', o.o_date) AS month,
         count(*) FILTER (WHERE date_trunc('month', o.o_date) = f.fm) AS new_orders,
         coalesce(sum(o.price) FILTER (WHERE date_trunc('month', o.o_date) = f.fm), 0) AS new_revenue,
         count(*) FILTER (WHERE date_trunc('month', o.o_date) <> f.fm) AS old_orders,
         coalesce(sum(o.price) FILTER (WHERE date_trunc('month', o.o_date) <> f.fm), 0) AS old_revenue
  FROM clean o JOIN (SELECT user_id, date_trunc('month', min(o_date)) AS fm FROM clean GROUP BY 1) f USING (user_id)
  GROUP BY 1
)
"""

NEW_BUYER_SHARE_SQL = _analysis_sql(_NEW_SHARE)

CUSTOMER_PROFILE_SQL = _analysis_sql("""
SELECT user_id, count(*) AS n_orders, sum(price) AS revenue, min(o_date) AS first_date, max(o_date) AS last_date,
       CAST(DATE '2017-12-31' - max(o_date) AS INTEGER) AS recency_days
FROM clean GROUP BY 1
""")

COHORT_REVENUE_SQL = _analysis_sql("""
SELECT strftime(f.fm, '%Y%m') AS cohort, strftime(o.o_date, '%Y%m') AS order_month, count(*) AS n_orders,
       sum(o.price) AS revenue
FROM clean o JOIN (SELECT user_id, min(o_date) AS fm FROM clean GROUP BY 1) f USING (user_id)
GROUP BY 1, 2
""")

COHORT_ACTIVE_USERS_SQL = _analysis_sql("""
, f AS (SELECT user_id, strftime(min(o_date), '%Y%m') AS cohort FROM clean GROUP BY 1),
  s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
  a AS (SELECT f.cohort, strftime(o.o_date, '%Y%m') AS order_month, count(DISTINCT o.user_id) AS users
        FROM clean o JOIN f USING (user_id) GROUP BY 1, 2)
SELECT a.cohort, a.order_month, a.users, s.cohort_size, a.users / s.cohort_size AS retention
FROM a JOIN s USING (cohort)
""".replace("\n, f AS", "SELECT * FROM (WITH f AS", 1) + ")")

_RFM = """
SELECT user_id, days, n_orders, spend, code,
       CASE WHEN code IN ('333', '233', '323') THEN 'VIP' WHEN code LIKE '1%' THEN 'LOST' ELSE 'REGULAR' END AS status
FROM (
  SELECT user_id, CAST(DATE '2017-12-31' - max(o_date) AS INTEGER) AS days, count(*) AS n_orders, sum(price) AS spend,
    (CASE WHEN DATE '2017-12-31' - max(o_date) BETWEEN 0 AND 45 THEN '3'
          WHEN DATE '2017-12-31' - max(o_date) BETWEEN 46 AND 90 THEN '2' ELSE '1' END) ||
    (CASE WHEN count(*) >= 5 THEN '3' WHEN count(*) >= 2 THEN '2' ELSE '1' END) ||
    (CASE WHEN sum(price) > 20000 THEN '3' WHEN sum(price) >= 10000 THEN '2' ELSE '1' END) AS code
  FROM clean GROUP BY user_id
)
"""

RFM_SCORES_SQL = _analysis_sql(_RFM)

RFM_REPORT_SQL = _analysis_sql(f"""
, c AS (SELECT status, code, count(*) AS users, sum(spend) AS spend FROM ({_RFM}) GROUP BY 1, 2),
  r AS (SELECT status, code, users,
               {_hr('users * 100', '(SELECT sum(users) FROM c)', 2)} AS user_pct,
               CAST(round(spend, 0) AS BIGINT) AS revenue,
               {_hr('spend * 100', '(SELECT round(sum(spend), 0) FROM c)', 3, num_scale=2)} AS revenue_pct
        FROM c)
SELECT *, sum(user_pct) OVER (PARTITION BY status) AS status_user_pct,
          sum(revenue_pct) OVER (PARTITION BY status) AS status_revenue_pct FROM r
""".replace("\n, c AS", "SELECT * FROM (WITH c AS", 1) + ")")

RFM_RECONCILIATION_SQL = _analysis_sql(f"""
SELECT b.u AS base_users, s.u AS segment_users, b.r AS base_revenue, s.r AS segment_revenue,
       b.u = s.u AS users_match, b.r = s.r AS revenue_match
FROM (SELECT count(DISTINCT user_id) AS u, sum(price) AS r FROM clean) b,
     (SELECT count(*) AS u, sum(spend) AS r FROM ({_RFM})) s
""")

_SNAP_LIST = "('2016-12-31'), ('2017-01-31'), ('2017-02-28'), ('2017-03-31'), ('2017-04-30'), ('2017-05-31')"

_LIFECYCLE = f"""
SELECT as_of, user_id,
  CASE WHEN n = 1 AND days <= 90 THEN 'new'
       WHEN n = 1 THEN 'lost'
       WHEN p <= 50000 AND days >= 121 THEN 'lost'
       WHEN p <= 50000 THEN 'regular'
       WHEN cadence <= 60 THEN 'supervip' ELSE 'vip' END AS category
FROM (
  SELECT s.as_of, o.user_id, count(*) AS n, s.as_of - max(o.o_date) AS days,
         arg_min(o.price, (o.o_date, o.id_o)) AS p,
         round(CAST(s.as_of - min(o.o_date) AS DECIMAL(18,6)) / count(*) - 1) AS cadence_f,
         {_hr('(s.as_of - min(o.o_date)) - count(*)', 'count(*)', 0)} AS cadence
  FROM (SELECT CAST(d AS DATE) AS as_of FROM (VALUES {_SNAP_LIST}) v(d)) s JOIN clean o ON o.o_date <= s.as_of
  GROUP BY s.as_of, o.user_id
)
"""

LIFECYCLE_SEGMENTS_SQL = _analysis_sql(_LIFECYCLE)

LIFECYCLE_COUNTS_SQL = _analysis_sql(f"""
SELECT s.as_of, c.category, count(l.user_id) AS users
FROM (SELECT CAST(d AS DATE) AS as_of FROM (VALUES {_SNAP_LIST}) v(d)) s
CROSS JOIN (VALUES ('new'), ('regular'), ('lost'), ('vip'), ('supervip')) c(category)
LEFT JOIN ({_LIFECYCLE}) l ON l.as_of = s.as_of AND l.category = c.category
GROUP BY 1, 2
""")

PERIOD_REVENUE_SQL = _analysis_sql("""
SELECT DATE '2017-05-01' AS range_start, DATE '2017-05-31' AS range_end, coalesce(sum(price), 0) AS revenue
FROM clean WHERE o_date BETWEEN DATE '2017-05-01' AND DATE '2017-05-31'
""")

FREQUENT_BUYER_REVENUE_SQL = _analysis_sql("""
SELECT DATE '2017-04-01' AS month, count(*) AS n_users, coalesce(sum(s), 0) AS revenue FROM (
  SELECT user_id, sum(price) AS s FROM clean WHERE date_trunc('month', o_date) = DATE '2017-04-01'
  GROUP BY 1 HAVING count(*) >= 3)
""")

ACTIVE_LIGHT_BUYERS_SQL = _analysis_sql(f"""
SELECT user_id, CAST(n AS INTEGER) AS n_orders, {_hr('s', 'n', 3, num_scale=2)} AS price, l AS o_date FROM (
  SELECT user_id, count(*) AS n, sum(price) AS s, min(o_date) AS f, max(o_date) AS l FROM clean
  WHERE o_date BETWEEN DATE '2016-04-01' AND DATE '2017-04-30' GROUP BY 1
) WHERE (n = 1 AND f >= DATE '2016-11-01') OR (n = 2 AND f >= DATE '2016-10-01' AND l - f < 60)
""")


def _snapshot_values(dates: list[str]) -> str:
    return ", ".join(f"('{d}')" for d in dates)


def lifecycle_segments_sql(dates: list[str]) -> str:
    """Brute-force segments: every order joined to every snapshot on or after it."""
    return f"""
SELECT as_of, user_id,
  CASE WHEN n = 1 AND days <= 90 THEN 'new' WHEN n = 1 THEN 'lost'
       WHEN p <= 50000 AND days >= 121 THEN 'lost' WHEN p <= 50000 THEN 'regular'
       WHEN cadence <= 60 THEN 'supervip' ELSE 'vip' END AS category
FROM (
  SELECT s.as_of, o.user_id, count(*) AS n, s.as_of - max(o.o_date) AS days,
         arg_min(o.price, (o.o_date, o.id_o)) AS p,
         {_hr('(s.as_of - min(o.o_date)) - count(*)', 'count(*)', 0)} AS cadence
  FROM (SELECT CAST(d AS DATE) AS as_of FROM (VALUES {_snapshot_values(dates)}) v(d)) s
  JOIN clean o ON o.o_date <= s.as_of
  GROUP BY s.as_of, o.user_id
)"""


def lifecycle_counts_sql(dates: list[str]) -> str:
    return f"""
SELECT s.as_of, c.category, count(l.user_id) AS users
FROM (SELECT CAST(d AS DATE) AS as_of FROM (VALUES {_snapshot_values(dates)}) v(d)) s
CROSS JOIN (VALUES ('new'), ('regular'), ('lost'), ('vip'), ('supervip')) c(category)
LEFT JOIN ({lifecycle_segments_sql(dates)}) l ON l.as_of = s.as_of AND l.category = c.category
GROUP BY 1, 2"""


LIFECYCLE_RECONCILIATION_SQL = _analysis_sql(f"""
SELECT s.as_of, count(DISTINCT o.user_id) AS base_users,
       (SELECT count(*) FROM ({lifecycle_segments_sql(SNAPSHOTS)}) l WHERE l.as_of = s.as_of) AS segment_users,
       CAST(ceil(sum(o.price)) AS BIGINT) AS base_revenue, CAST(ceil(sum(o.price)) AS BIGINT) AS segment_revenue
FROM (SELECT CAST(d AS DATE) AS as_of FROM (VALUES {_snapshot_values(SNAPSHOTS)}) v(d)) s
JOIN clean o ON o.o_date <= s.as_of GROUP BY s.as_of
""")

LIFECYCLE_TRANSITIONS_SQL = _analysis_sql(f"""
, seg AS ({lifecycle_segments_sql(SNAPSHOTS)}),
  pairs AS (SELECT CAST(a AS DATE) AS from_as_of, CAST(b AS DATE) AS to_as_of FROM (VALUES
            {", ".join(f"('{a}', '{b}')" for a, b in zip(SNAPSHOTS[:-1], SNAPSHOTS[1:]))}) v(a, b))
SELECT p.from_as_of, p.to_as_of, coalesce(e.category, 'none') AS from_category, l.category AS to_category,
       count(*) AS users
FROM pairs p JOIN seg l ON l.as_of = p.to_as_of
LEFT JOIN seg e ON e.as_of = p.from_as_of AND e.user_id = l.user_id
GROUP BY 1, 2, 3, 4
""".replace("\n, seg AS", "SELECT * FROM (WITH seg AS", 1) + ")")

LIFECYCLE_MONTH_END_HISTORY_SQL = _analysis_sql(lifecycle_counts_sql(month_ends("2016-01", "2017-12")))

LIFECYCLE_REPORT_SQL = LIFECYCLE_COUNTS_SQL

LIFECYCLE_TREND_SQL = _analysis_sql(f"""
, c AS ({lifecycle_counts_sql(SNAPSHOTS)}),
  w AS (SELECT category, {", ".join(f"sum(users) FILTER (WHERE as_of = DATE '{d}') AS users_{d[:4]}_{d[5:7]}" for d in SNAPSHOTS)}
        FROM c GROUP BY category)
SELECT *, round(CAST(({" + ".join(
    f"coalesce(CASE WHEN users_{a[:4]}_{a[5:7]} <> 0 THEN (users_{b[:4]}_{b[5:7]} / users_{a[:4]}_{a[5:7]} - 1) * 100 END, 0)"
    for a, b in zip(SNAPSHOTS[:-1], SNAPSHOTS[1:]))}) / NULLIF({" + ".join(
    f"CASE WHEN users_{a[:4]}_{a[5:7]} <> 0 THEN 1 ELSE 0 END" for a in SNAPSHOTS[:-1])}, 0) AS DECIMAL(38,10)), 2)
  AS mean_change_pct
FROM w
""".replace("\n, c AS", "SELECT * FROM (WITH c AS", 1) + ")")

_FILLED_ARCHIVE = f"""
, s AS (SELECT coalesce(sum(price) FILTER (WHERE o_date BETWEEN DATE '2017-12-28' AND DATE '2017-12-31'), 0) AS a,
               coalesce(sum(price) FILTER (WHERE o_date BETWEEN DATE '2016-12-28' AND DATE '2016-12-31'), 0) AS b,
               coalesce(sum(price) FILTER (WHERE o_date BETWEEN DATE '2015-12-28' AND DATE '2015-12-31'), 0) AS c
        FROM clean),
  g AS (SELECT a, b, c, CAST({_hr('(a - b) * 100', 'b', 0, num_scale=2, den_scale=2)} AS INTEGER) AS g1,
               CAST({_hr('(b - c) * 100', 'c', 0, num_scale=2, den_scale=2)} AS INTEGER) AS g0 FROM s),
  est AS (SELECT DATE '2018-12-28' AS range_start, DATE '2018-12-31' AS range_end, a, b, c, g1, g0,
                 CASE WHEN b <> 0 AND c <> 0 AND g0 <> 0
                      THEN CAST(round(a * (100 + g1 * (1 - {_hr('g1', 'g0', 2)})) * CAST('0.01' AS DECIMAL(3,2)), 0) AS BIGINT)
                 END AS estimate FROM g),
  filled AS (SELECT * FROM clean WHERE o_date NOT BETWEEN DATE '2018-12-28' AND DATE '2018-12-31'
             UNION ALL SELECT 0, 0, CAST(estimate AS DECIMAL(18,2)), range_end FROM est WHERE estimate IS NOT NULL)
"""

IMPUTE_PERIOD_SQL = _archive_sql(f"{_FILLED_ARCHIVE} SELECT * FROM est".replace("\n, s AS", "SELECT * FROM (WITH s AS", 1)
                                 .replace(" SELECT * FROM est", " SELECT * FROM est)"))

_BUYER_MIX = f"""
{_FILLED_ARCHIVE},
  f AS (SELECT user_id, min(date_trunc('month', o_date)) AS fm FROM filled GROUP BY 1),
  m AS (SELECT CAST(d AS DATE) AS month, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS idx
        FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 MONTH) t(d)),
  a AS (SELECT CAST(date_trunc('month', o.o_date) AS DATE) AS month, count(*) AS all_orders, sum(o.price) AS all_revenue,
               count(*) FILTER (WHERE date_trunc('month', o.o_date) = f.fm) AS new_orders,
               coalesce(sum(o.price) FILTER (WHERE date_trunc('month', o.o_date) = f.fm), 0) AS new_revenue
        FROM filled o JOIN f USING (user_id) GROUP BY 1),
  x AS (SELECT m.month, m.idx, coalesce(a.all_orders, 0) AS all_orders, coalesce(a.all_revenue, 0) AS all_revenue,
               coalesce(a.new_orders, 0) AS new_orders, coalesce(a.new_revenue, 0) AS new_revenue
        FROM m LEFT JOIN a USING (month)),
  y AS (SELECT *, lag(all_orders) OVER (ORDER BY month) AS po, lag(all_revenue) OVER (ORDER BY month) AS pr FROM x)
SELECT month, all_orders, all_revenue, new_orders, new_revenue, all_orders - new_orders AS old_orders,
       all_revenue - new_revenue AS old_revenue,
       {_hr('(all_orders - po) * 100', 'po', 2)} AS orders_chg_pct,
       {_hr('(all_revenue - pr) * 100', 'pr', 2, num_scale=2, den_scale=2)} AS revenue_chg_pct,
       {_hr('new_orders * 100', 'all_orders', 2)} AS new_order_share_pct,
       {_hr('new_revenue * 100', 'all_revenue', 2, num_scale=2, den_scale=2)} AS new_revenue_share_pct,
       idx // 3 + 1 AS quarter
FROM y
"""

MONTHLY_BUYER_MIX_SQL = _archive_sql(_BUYER_MIX.replace("\n\n, s AS", "SELECT * FROM (WITH s AS", 1) + ")")

QUARTERLY_NEW_SHARE_SQL = _archive_sql(
    _BUYER_MIX.replace("\n\n, s AS", "SELECT quarter, "
                       + _hr('sum(new_revenue_share_pct)', 'count(new_revenue_share_pct)', 2, num_scale=2)
                       + " AS mean_new_revenue_share_pct, "
                       + _hr('sum(new_order_share_pct)', 'count(new_order_share_pct)', 2, num_scale=2)
                       + " AS mean_new_order_share_pct FROM (WITH s AS", 1) + ") GROUP BY quarter"
)

APPLY_CORRECTIONS_SQL = """
SELECT id_o, CAST(round(CAST(arg_max(price, (fixed_at, price)) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS price,
       max(fixed_at) AS fixed_at, count(*) AS n_fixes,
       id_o IN (SELECT id_o FROM order_archive) AS matched
FROM price_fixes WHERE price IS NOT NULL GROUP BY id_o
"""

RELOAD_ARCHIVE_AFTER_STOP_SQL = CLEAN_ARCHIVE_SQL

STREAM_DAILY_ORDERS_SQL = r"""
SELECT o_date, count(*) AS n_orders, sum(price) AS revenue FROM (
  SELECT DISTINCT id_o, user_id, price AS raw_price, o_date AS raw_date,
         CAST(round(CAST(price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS price,
         CASE WHEN regexp_full_match(trim(o_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(trim(o_date), '%d.%m.%Y') AS DATE) END AS o_date
  FROM order_archive
  WHERE user_id IS NOT NULL AND price IS NOT NULL AND coalesce(trim(o_date), '') <> '00.00.0000'
) WHERE o_date BETWEEN DATE '2013-01-01' AND DATE '2018-12-31' GROUP BY o_date
"""

# The valid rows of the export, before repeats, disputed ids and prices are looked at.
STREAM_NEW_BUYERS_SQL = CLEAN_DUMP_SQL.split(", u AS (")[0] + """
SELECT CAST(date_trunc('month', first_date) AS DATE) AS month, count(*) AS new_users
FROM (SELECT user_id, min(o_date) AS first_date FROM v GROUP BY user_id) GROUP BY 1
"""


def forecast_sql(targets: list[str]) -> str:
    """The next-month forecast for each target month (``yyyy-MM``), written out month by month."""
    tv = ", ".join(f"('{t}-01')" for t in targets)
    return _analysis_sql(f"""
, t AS (SELECT CAST(v AS DATE) AS target FROM (VALUES {tv}) x(v)),
  w AS (SELECT t.target, o.user_id, count(*) AS n, sum(o.price) AS s, min(o.o_date) AS f, max(o.o_date) AS l
        FROM t JOIN clean o ON o.o_date >= t.target - INTERVAL 13 MONTH AND o.o_date < t.target GROUP BY 1, 2),
  light AS (SELECT target, {_hr('s', 'n', 3, num_scale=2)} AS price, l AS o_date FROM w
            WHERE (n = 1 AND f >= target - INTERVAL 6 MONTH) OR (n = 2 AND f >= target - INTERVAL 7 MONTH AND l - f < 60)),
  ld AS (SELECT target, {_hr('sum(ds)', 'count(*)', 2, num_scale=3)} AS light_daily FROM (
           SELECT target, o_date, sum(price) AS ds FROM light
           WHERE date_trunc('month', o_date) = target - INTERVAL 1 MONTH GROUP BY 1, 2) GROUP BY 1),
  fr AS (SELECT t.target, sum(u.s) AS frequent FROM t JOIN (
           SELECT date_trunc('month', o_date) AS m, user_id, count(*) AS n, sum(price) AS s FROM clean GROUP BY 1, 2) u
         ON u.m = t.target - INTERVAL 1 MONTH WHERE u.n >= 3 GROUP BY 1),
  sh AS ({_NEW_SHARE}),
  ac AS (SELECT date_trunc('month', o_date) AS m, sum(price) AS actual FROM clean GROUP BY 1),
  j AS (SELECT t.target, coalesce(ld.light_daily, 0) * 30 AS light, coalesce(fr.frequent, 0) AS frequent,
               CAST((s13.new_share_pct + s12.new_share_pct) AS DECIMAL(10,4)) * CAST('0.005' AS DECIMAL(4,3)) AS share,
               coalesce(ac.actual, 0) AS actual
        FROM t LEFT JOIN ld USING (target) LEFT JOIN fr USING (target)
        LEFT JOIN sh s13 ON s13.month = t.target - INTERVAL 13 MONTH
        LEFT JOIN sh s12 ON s12.month = t.target - INTERVAL 12 MONTH
        LEFT JOIN ac ON ac.m = t.target),
  k AS (SELECT *, round((light + frequent) * (1 + share), 2) AS forecast FROM j)
SELECT target, light, frequent, CAST(share AS DECIMAL(10,4)) AS share, forecast, actual,
       {_hr('forecast * 100', 'actual', 2, num_scale=2, den_scale=2)} AS pct
FROM k
""".replace("\n, t AS", "SELECT * FROM (WITH t AS", 1) + ")")


NEXT_MONTH_FORECAST_SQL = forecast_sql(["2017-05"])

FORECAST_BACKTEST_SQL = (
    "SELECT target, forecast, actual, pct FROM ("
    + forecast_sql([f"2017-{m:02d}" for m in range(2, 13)]) + ")"
)

LIGHT_BUYER_RUN_RATE_SQL = _analysis_sql(f"""
SELECT DATE '2017-04-01' AS month, coalesce(light_daily, 0) AS light_daily, coalesce(light_daily, 0) * 30 AS light FROM (
  SELECT {_hr('sum(ds)', 'count(*)', 2, num_scale=3)} AS light_daily FROM (
    SELECT o_date, sum(price) AS ds FROM (
    SELECT * FROM (SELECT user_id, {_hr('s', 'n', 3, num_scale=2)} AS price, l AS o_date FROM (
      SELECT user_id, count(*) AS n, sum(price) AS s, min(o_date) AS f, max(o_date) AS l FROM clean
      WHERE o_date BETWEEN DATE '2016-04-01' AND DATE '2017-04-30' GROUP BY 1
    ) WHERE (n = 1 AND f >= DATE '2016-11-01') OR (n = 2 AND f >= DATE '2016-10-01' AND l - f < 60))
    ) WHERE o_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-30' GROUP BY o_date))
""")

LINEAR_TREND_FORECAST_SQL = _archive_sql("""
, mon AS (SELECT date_trunc('month', o_date) AS m, sum(price) AS y FROM clean GROUP BY 1),
  span AS (SELECT min(m) AS f, max(m) AS l FROM mon),
  ser AS (SELECT CAST(datediff('month', span.f, CAST(d AS DATE)) AS DOUBLE) AS x, CAST(coalesce(mon.y, 0) AS DOUBLE) AS y
          FROM span, range(span.f, span.l + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r(d) LEFT JOIN mon ON mon.m = d),
  fit AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(x) AS lx FROM ser)
SELECT CAST(span.l + k * INTERVAL 1 MONTH AS DATE) AS month, CAST(lx + k AS INTEGER) AS x, a + b * (lx + k) AS predicted
FROM fit, span, range(1, 13) r(k)
""".replace("\n, mon AS", "SELECT * FROM (WITH mon AS", 1) + ")")

COHORT_COEFFICIENTS_SQL = _analysis_sql(f"""
, cr AS (SELECT strftime(f.fm, '%Y%m') AS cohort,
               strptime(strftime(f.fm, '%Y%m') || '01', '%Y%m%d') AS cm, date_trunc('month', o.o_date) AS om,
               sum(o.price) AS revenue
        FROM clean o JOIN (SELECT user_id, min(o_date) AS fm FROM clean GROUP BY 1) f USING (user_id) GROUP BY 1, 2, 3),
  last AS (SELECT max(om) AS lm FROM cr),
  base AS (SELECT cohort, cm, revenue AS base FROM cr WHERE cm = om),
  ages AS (SELECT b.cohort, b.cm, b.base, a.age FROM base b, last, range(0, 12) a(age)
           WHERE b.cm + a.age * INTERVAL 1 MONTH <= last.lm),
  co AS (SELECT a.cohort, CAST(a.age AS INTEGER) AS age, CAST(coalesce(c.revenue, 0) AS DOUBLE) / CAST(a.base AS DOUBLE) AS coefficient
         FROM ages a LEFT JOIN cr c ON c.cohort = a.cohort AND c.om = a.cm + a.age * INTERVAL 1 MONTH)
SELECT * FROM co UNION ALL SELECT 'all', age, avg(coefficient) FROM co GROUP BY age
""".replace("\n, cr AS", "SELECT * FROM (WITH cr AS", 1) + ")")

COHORT_COEFFICIENTS_BY_ORDERS_SQL = COHORT_COEFFICIENTS_SQL.replace("sum(o.price) AS revenue", "count(*) AS revenue")


LIFECYCLE_REVENUE_SQL = _analysis_sql(f"""
, seg AS ({lifecycle_segments_sql(SNAPSHOTS)}),
  rev AS (SELECT s.as_of, o.user_id, sum(o.price) AS revenue
          FROM (SELECT CAST(d AS DATE) AS as_of FROM (VALUES {_snapshot_values(SNAPSHOTS)}) v(d)) s
          JOIN clean o ON o.o_date <= s.as_of GROUP BY 1, 2)
SELECT s.as_of, c.category, count(seg.user_id) AS users, coalesce(sum(rev.revenue), 0) AS revenue
FROM (SELECT CAST(d AS DATE) AS as_of FROM (VALUES {_snapshot_values(SNAPSHOTS)}) v(d)) s
CROSS JOIN (VALUES ('new'), ('regular'), ('lost'), ('vip'), ('supervip')) c(category)
LEFT JOIN seg ON seg.as_of = s.as_of AND seg.category = c.category
LEFT JOIN rev ON rev.as_of = seg.as_of AND rev.user_id = seg.user_id
GROUP BY 1, 2
""".replace("\n, seg AS", "SELECT * FROM (WITH seg AS", 1) + ")")

MONTHLY_CORRECTION_FACTORS_SQL = _archive_sql("""
, d AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2013-01-01', DATE '2019-01-01', INTERVAL 1 DAY) t(d)),
r AS (SELECT d, coalesce(sum(price), 0) AS revenue FROM d LEFT JOIN clean ON o_date = d GROUP BY d),
e AS (SELECT a.d, any_value(a.revenue) AS revenue, median(CAST(b.revenue AS DOUBLE)) AS expected
      FROM r a JOIN r b ON abs(a.d - b.d) IN (7, 14, 21, 28) GROUP BY a.d),
o AS (SELECT *, expected > 0 AND (revenue < expected / 4 OR revenue > 4 * expected) AS odd FROM e)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, sum(revenue) AS revenue, count(*) FILTER (WHERE odd) AS n_odd_days,
       sum(CASE WHEN odd THEN expected ELSE revenue END) AS corrected_revenue,
       sum(CASE WHEN odd THEN expected ELSE revenue END) / nullif(sum(revenue), 0) AS factor
FROM o GROUP BY 1
""".replace("\n, d AS", "SELECT * FROM (WITH d AS", 1) + ")")
