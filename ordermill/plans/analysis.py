"""The analysis order table: clean export orders inside a sane price band,
without accounts whose order count is implausible for a person.

It feeds the forecast, RFM, cohort and lifecycle jobs, so it is written once
per input (named by the input's fingerprint) and re-read by each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.cleaning import ORDER_COLUMNS, drop_heavy_users, filter_price_band
from ordermill.operators.retention import user_days, user_months_of_days
from ordermill.plans.order_loads import by_date, clean_dump
from ordermill.sources.store import TableStore


def analysis_orders_from(clean: DataFrame, lo: float = 100, hi: float = 150_000, max_orders: int = 2000) -> DataFrame:
    """Keep prices in ``[lo, hi]``, then drop users with more than ``max_orders`` kept orders."""
    banded = filter_price_band(clean, lo, hi).where("price IS NOT NULL")
    return drop_heavy_users(banded, max_orders).select(*ORDER_COLUMNS)


def _analysis_version(spark: SparkSession, base_dir: str, store: TableStore) -> tuple[str, str]:
    load = clean_dump(spark, base_dir, store)
    version = load.clean_path.rstrip("/").rsplit("/", 1)[1] + "-a2"
    target = store.path("analysis_orders", version)
    if store.committed(target) and store.current_version("analysis_orders") == version:
        return target, version
    path = store.publish(by_date(analysis_orders_from(load.clean)), "analysis_orders", version)
    return path, version


def build_analysis_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the analysis order table for the export under ``base_dir`` and return it."""
    store = TableStore(spark)
    path, _ = _analysis_version(spark, base_dir, store)
    return store.read_path(path)


def clean_user_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, day) facts of the clean export orders, written once in buckets by user.

    Jobs that group or order by user start from these rows without a shuffle, and an account with a large share of all
    orders has one row a day in its bucket.
    """
    load = clean_dump(spark, base_dir)
    return TableStore(spark).bucketed(user_days(load.clean), "clean_user_days", load.clean_path.rsplit("/", 1)[1], "user_id")


def analysis_user_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, day) facts of the analysis orders, written once in buckets by user."""
    store = TableStore(spark)
    path, version = _analysis_version(spark, base_dir, store)
    return store.bucketed(user_days(store.read_path(path)), "analysis_user_days", version, "user_id")


def analysis_user_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, month) facts of the analysis orders, from which the cohort, new-buyer and forecast jobs start."""
    store = TableStore(spark)
    version = _analysis_version(spark, base_dir, store)[1]
    return store.bucketed(user_months_of_days(analysis_user_days(spark, base_dir)), "analysis_user_months", version, "user_id")
