"""The archive load stopped after each stage and resumed equals one uninterrupted run."""

from __future__ import annotations

import os

from helpers import assert_same_rows, rows_of
from ordermill.plans.order_loads import clean_archive
from ordermill.plans.recovery import STAGES, reload_archive
from ordermill.sources.store import TableStore


def test_resume_after_each_stage(spark, sf001, scratch):
    once = clean_archive(spark, sf001, TableStore(spark, os.path.join(scratch, "a")))
    store = TableStore(spark, os.path.join(scratch, "b"))
    resumed = reload_archive(spark, sf001, store, stop_after=list(STAGES))
    assert_same_rows(rows_of(resumed.collect(), resumed.columns), rows_of(once.clean.collect(), once.clean.columns), "clean")
    again = clean_archive(spark, sf001, store)
    assert_same_rows(rows_of(again.quarantine.collect(), again.quarantine.columns),
                     rows_of(once.quarantine.collect(), once.quarantine.columns), "quarantine")
    assert [v for v in store.versions("order_archive_clean")] == [os.path.basename(once.clean_path)]
    assert resumed.count() == resumed.select("id_o").distinct().count()
