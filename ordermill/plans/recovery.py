"""Restarting the archive load after it stopped partway.

The load commits its work in stages: the classified raw rows, the resolved
distinct rows with their outcome, then the clean table, the quarantine and
the step counts. Each stage is a table
version named by the fingerprint of the inputs and parameters, and a version
counts as committed only once Spark's job commit has written its
``_SUCCESS`` marker. A restarted run on the same inputs therefore skips the
stages whose versions are committed, redoes an interrupted stage from
scratch into the same folder (Spark's overwrite clears a half-written
attempt), and finally switches the table pointer with an atomic rename, so
readers never see a partial table and no row is written twice or left over
from an earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.order_loads import StopRequested, clean_archive
from ordermill.sources.store import TableStore

STAGES = ["order_archive_staged", "order_archive_resolved", "order_archive_clean", "order_archive_quarantine"]


def reload_archive(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                   stop_after: list[str] | None = None) -> DataFrame:
    """Run the archive load, stopping after each named stage in turn, and resume until it completes.

    ``stop_after`` simulates interruptions (each entry stops one attempt); a
    real restart is simply calling the load again.
    """
    store = store or TableStore(spark)
    for stage in stop_after or []:
        try:
            clean_archive(spark, base_dir, store, stop_after=stage)
        except StopRequested:
            pass
    return clean_archive(spark, base_dir, store).clean


def reload_archive_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean archive after a load that stopped after each stage and was resumed."""
    return reload_archive(spark, base_dir, stop_after=list(STAGES))
