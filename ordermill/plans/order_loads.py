"""Load jobs that turn raw order extracts into clean order tables.

Each job stages the classified raw rows once (repeated rows collapsed), derives the clean table, the quarantine table (every
rejected row with the rule it broke and its copy count) and the per-step
row counts from that stage, and publishes them with an atomic pointer
switch. Versions are named by a fingerprint of the input files and the
parameters, so re-running a job on the same input reuses the committed
result instead of recomputing it, and a job that stopped partway resumes
from the last stage it committed.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermill.functions.exact_sql import trim_white_space
from ordermill.sources.code import code_version
from ordermill.operators.cleaning import (
    ORDER_COLUMNS,
    classify_archive_rows,
    classify_dump_rows,
    disputed_keys,
    distinct_rows,
    resolve_repeats,
)
from ordermill.operators.corrections import resolve_price_fixes
from ordermill.sources.store import TableStore, file_states
from ordermill.sources.tables import SCHEMAS, read_order_csv, read_table, table_path

QUARANTINE_COLUMNS = ["id_o", "user_id", "raw_price", "raw_o_date", "price", "o_date", "n_copies", "reject_rule"]


def input_fingerprint(spark: SparkSession, paths: list[str], params: dict) -> str:
    """Short hash of the input files (path, size, modification time), the parameters and the library's code."""
    files = sorted(f"{path}:{state}" for path, state in file_states(spark, paths).items())
    payload = json.dumps({"files": files, "params": params, "code": code_version()}, sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


@dataclass
class LoadResult:
    clean: DataFrame
    quarantine: DataFrame
    step_counts: DataFrame
    clean_path: str


class StopRequested(RuntimeError):
    """Raised by a job when asked to stop after a given stage (used to test restarts)."""


def _stage(store: TableStore, df: DataFrame, name: str, version: str, stop_after: str | None) -> DataFrame:
    path = store.publish(df, name, version)
    if stop_after == name:
        raise StopRequested(name)
    return store.read_path(path)


def _distinct_classified(classified: DataFrame) -> DataFrame:
    """Classified rows with their number of copies. Only rejected rows keep their raw text; the typed columns say all about the others."""
    rejected = F.col("reject_rule").isNotNull()
    slim = classified.withColumns({c: F.when(rejected, F.col(c)) for c in ("raw_price", "raw_o_date")})
    return distinct_rows(slim, [*ORDER_COLUMNS, "raw_o_date"])


def _resolve(store: TableStore, staged: DataFrame, name: str, version: str) -> DataFrame:
    """The valid staged rows, flagged where an id has several; these few ids are written first."""
    valid = staged.where(F.col("reject_rule").isNull()).select(*ORDER_COLUMNS, "n_copies")
    return resolve_repeats(valid, disputed=store.publish_and_read(disputed_keys(valid), name, version))


def by_date(orders: DataFrame) -> DataFrame:
    """Lay order rows out by date: each file covers a narrow, sorted date range, and a busy day may fill several.

    The date-range filters of the analytics jobs then skip files and row
    groups through Parquet min/max statistics, without adding a partition
    column to the table.
    """
    return orders.repartitionByRange("o_date", "id_o").sortWithinPartitions("o_date", "id_o")


def _quarantine_rows(df: DataFrame, rule: str | None = None) -> DataFrame:
    out = df
    if rule is not None:
        out = out.withColumn("reject_rule", F.lit(rule))
    for c in QUARANTINE_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.select(
        F.col("id_o").cast("bigint"), F.col("user_id").cast("bigint"),
        F.col("raw_price").cast("string"), F.col("raw_o_date").cast("string"),
        F.col("price").cast("decimal(18,2)"), F.col("o_date").cast("date"),
        F.col("n_copies").cast("bigint"), F.col("reject_rule").cast("string"),
    )


MISSING_FIELD_RULES = ["null_id_o", "null_user_id", "blank_price", "blank_o_date", "sub_unit_price", "zero_date"]


def _committed_outputs(store: TableStore, prefix: str, fingerprint: str) -> LoadResult | None:
    """The outputs of an earlier run on the same input, when all three were committed."""
    paths = [store.path(f"{prefix}_{part}", fingerprint) for part in ("clean", "quarantine", "step_counts")]
    if not all(store.committed(p) for p in paths):
        return None
    clean, quarantine, counts = (store.read_path(p) for p in paths)
    return LoadResult(clean, quarantine, counts, paths[0])


def _publish_outputs(spark: SparkSession, store: TableStore, prefix: str, fingerprint: str,
                     staged: DataFrame, resolved: DataFrame, steps: list[tuple[str, object]],
                     stop_after: str | None) -> LoadResult:
    """Write clean rows, quarantine and step counts from the two committed stages.

    ``resolved`` holds one row per distinct typed row with its ``outcome``
    (``kept`` or the rule that removed it). All three outputs are filters or
    single aggregates over written tables, so no stage is computed twice.
    """
    clean_path = store.publish(by_date(resolved.where(F.col("outcome") == "kept").select(*ORDER_COLUMNS)),
                               f"{prefix}_clean", fingerprint)
    if stop_after == f"{prefix}_clean":
        raise StopRequested(f"{prefix}_clean")
    quarantine = _quarantine_rows(staged.where(F.col("reject_rule").isNotNull())).unionByName(
        _quarantine_rows(resolved.where(F.col("outcome") != "kept").withColumnRenamed("outcome", "reject_rule"))
    )
    q_path = store.publish(quarantine, f"{prefix}_quarantine", fingerprint)
    if stop_after == f"{prefix}_quarantine":
        raise StopRequested(f"{prefix}_quarantine")
    staged_counts = staged.agg(*[F.sum(F.when(cond, F.col("n_copies")).otherwise(0)).alias(name)
                                 for name, cond in steps if not name.startswith("~")])
    resolved_counts = resolved.agg(*[F.count_if(cond).alias(name[1:]) for name, cond in steps if name.startswith("~")])
    names = [n.lstrip("~") for n, _ in steps]
    wide = staged_counts.crossJoin(resolved_counts)
    stack = "stack({n}, {body}) as (step, step_name, rows_after)".format(
        n=len(names), body=", ".join(f"{i}, '{n}', cast({n} as bigint)" for i, n in enumerate(names))
    )
    c_path = store.publish(wide.selectExpr(stack), f"{prefix}_step_counts", fingerprint)
    return LoadResult(store.read_path(clean_path), store.read_path(q_path), store.read_path(c_path),
                      clean_path)


def load_order_dump_job(spark: SparkSession, raw: DataFrame, store: TableStore, fingerprint: str,
                        min_price: float = 50, drop_dearest: int = 1,
                        stop_after: str | None = None) -> LoadResult:
    """Validate, type, de-duplicate and trim the two-year text export.

    Steps: (1) reject missing fields, ``0,`` prices, blank or zero dates;
    (2) reject untypable price or date text; (3) count repeated rows once
    and reject ids whose rows disagree; (4) keep price >= ``min_price``;
    (5) remove the ``drop_dearest`` dearest orders (ties: smaller id).
    """
    done = None if stop_after else _committed_outputs(store, "order_dump", fingerprint)
    if done is not None:
        return done
    classified = classify_dump_rows(raw)
    staged = _stage(
        store,
        _distinct_classified(classified),
        "order_dump_staged", fingerprint, stop_after,
    )
    resolved = _resolve(store, staged, "order_dump_disputed_ids", fingerprint)
    outcome = (
        F.when(F.col("conflict"), "conflicting_id")
        .when(F.col("price") < F.lit(min_price), "price_below_min")
        .otherwise("kept")
    )
    resolved_t = _stage(store, resolved.withColumn("outcome", outcome), "order_dump_resolved", fingerprint, stop_after)
    kept = F.col("outcome") == "kept"
    dearest = resolved_t.where(kept).orderBy(F.col("price").desc(), F.col("id_o")).limit(drop_dearest)
    dearest_ids = [r.id_o for r in dearest.select("id_o").collect()]  # at most drop_dearest
    resolved_t = resolved_t.withColumn("outcome", F.when(kept & F.col("id_o").isin(dearest_ids), "dearest_order").otherwise(F.col("outcome")))
    rule = F.col("reject_rule")
    steps = [
        ("raw_rows", F.lit(True)),
        ("fields_present", rule.isNull() | ~rule.isin(*MISSING_FIELD_RULES)),
        ("typed", rule.isNull()),
        ("~distinct_rows", F.lit(True)),
        ("~unique_ids", ~F.col("conflict")),
        ("~price_band", F.col("outcome").isin("kept", "dearest_order")),
        ("~without_dearest", F.col("outcome") == "kept"),
    ]
    return _publish_outputs(spark, store, "order_dump", fingerprint, staged, resolved_t, steps, stop_after)


def load_order_archive_job(spark: SparkSession, raw: DataFrame, fixes: DataFrame, store: TableStore,
                           fingerprint: str, first_day: str = "2013-01-01", last_day: str = "2018-12-31",
                           lo: float = 50, hi: float = 1_000_000,
                           stop_after: str | None = None) -> LoadResult:
    """Validate, type, de-duplicate, correct and band the six-year extract.

    Steps: (1) reject NULL user or price, zero dates, unreal dates and dates
    outside the extract's span; (2) count repeated rows once and reject ids
    whose rows disagree; (3) replace prices from the correction log (latest
    fix wins) before (4) keeping prices in ``[lo, hi]``.
    """
    done = None if stop_after else _committed_outputs(store, "order_archive", fingerprint)
    if done is not None:
        return done
    classified = classify_archive_rows(raw, first_day, last_day)
    staged = _stage(
        store,
        _distinct_classified(classified),
        "order_archive_staged", fingerprint, stop_after,
    )
    resolved = _resolve(store, staged, "order_archive_disputed_ids", fingerprint)
    fixed = (
        resolved.join(resolve_price_fixes(fixes).select("id_o", F.col("price").alias("_fix")), "id_o", "left")
        .withColumn("price", F.when(~F.col("conflict"), F.coalesce(F.col("_fix"), F.col("price")))
                    .otherwise(F.col("price")))
        .drop("_fix")
    )
    outcome = (
        F.when(F.col("conflict"), "conflicting_id")
        .when(~F.col("price").between(F.lit(lo), F.lit(hi)), "price_out_of_band")
        .otherwise("kept")
    )
    resolved_t = _stage(store, fixed.withColumn("outcome", outcome), "order_archive_resolved", fingerprint, stop_after)
    steps = [
        ("raw_rows", F.lit(True)),
        ("valid_rows", F.col("reject_rule").isNull()),
        ("~unique_ids", ~F.col("conflict")),
        ("~price_band", F.col("outcome") == "kept"),
    ]
    return _publish_outputs(spark, store, "order_archive", fingerprint, staged, resolved_t, steps, stop_after)


# ---------------------------------------------------------------------------
# Entry points taking (spark, base_dir): the clean tables every analytics
# job starts from. They reuse a committed run on the same input.
# ---------------------------------------------------------------------------
def clean_dump(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> LoadResult:
    store = store or TableStore(spark)
    params = {"job": "order_dump", "min_price": 50, "drop_dearest": 1, "v": 3}
    fp = input_fingerprint(spark, [table_path(base_dir, "order_dump")], params)
    return load_order_dump_job(spark, read_table(spark, base_dir, "order_dump"), store, fp)


def clean_archive(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                  stop_after: str | None = None) -> LoadResult:
    store = store or TableStore(spark)
    params = {"job": "order_archive", "lo": 50, "hi": 1_000_000, "v": 3}
    fp = input_fingerprint(spark, [table_path(base_dir, "order_archive"), table_path(base_dir, "price_fixes")], params)
    return load_order_archive_job(
        spark, read_table(spark, base_dir, "order_archive"), read_table(spark, base_dir, "price_fixes"),
        store, fp, stop_after=stop_after,
    )


def load_order_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean two-year export orders, one row per order (written and re-read)."""
    return clean_dump(spark, base_dir).clean


def load_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Clean orders from the CSV files of the two-year export at ``path``, by the rules of ``load_order_dump``.

    Lines that don't fit the declared columns go to the table ``order_csv_unreadable``.
    """
    store = TableStore(spark)
    fingerprint = input_fingerprint(spark, [path], {"job": "order_csv", "min_price": 50, "drop_dearest": 1})
    columns = SCHEMAS["order_dump"].names
    lines = read_order_csv(spark, path, StructType([*SCHEMAS["order_dump"], StructField("unreadable", StringType())]))
    lines = store.publish_and_read(lines, "order_csv_lines", fingerprint)
    bad = lines.where(F.col("unreadable").isNotNull()).select("unreadable", F.lit("unreadable_line").alias("reject_rule"))
    store.publish(bad, "order_csv_unreadable", fingerprint)
    return load_order_dump_job(spark, lines.where(F.col("unreadable").isNull()).select(*columns), store, fingerprint).clean


def load_order_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean six-year archive orders, one row per order (written and re-read)."""
    return clean_archive(spark, base_dir).clean


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw extracts registered as views under their names)
# used by the tests to check the loads independently of Spark.
# ---------------------------------------------------------------------------
CLEAN_DUMP_SQL = trim_white_space(r"""
WITH s AS (
  SELECT id_o, user_id, trim(price) AS tp, trim(o_date) AS td FROM order_dump
  WHERE id_o IS NOT NULL AND user_id IS NOT NULL
    AND coalesce(trim(price), '') <> '' AND coalesce(trim(o_date), '') <> ''
    AND NOT starts_with(trim(price), '0,') AND trim(o_date) <> '00.00.0000'
), t AS (
  SELECT id_o, user_id,
    CASE WHEN regexp_full_match(tp, '-?[0-9]+([.,][0-9]+)?')
         THEN TRY_CAST(round(TRY_CAST(replace(tp, ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END AS price,
    CASE WHEN regexp_full_match(td, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
         THEN CAST(try_strptime(td, '%d.%m.%Y') AS DATE) END AS o_date
  FROM s
), v AS (
  SELECT DISTINCT id_o, user_id, price, o_date FROM t WHERE price IS NOT NULL AND o_date IS NOT NULL
), u AS (
  SELECT * FROM v WHERE id_o IN (SELECT id_o FROM v GROUP BY id_o HAVING count(*) = 1)
), b AS (SELECT * FROM u WHERE price >= 50)
SELECT id_o, user_id, price, o_date FROM b
WHERE id_o NOT IN (SELECT id_o FROM b ORDER BY price DESC, id_o LIMIT 1)
""")

CLEAN_ARCHIVE_SQL = trim_white_space(r"""
WITH t AS (
  SELECT id_o, user_id, price AS raw_price, o_date AS raw_date,
    CASE WHEN regexp_full_match(trim(o_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
         THEN CAST(try_strptime(trim(o_date), '%d.%m.%Y') AS DATE) END AS d
  FROM order_archive
), v AS (
  SELECT DISTINCT id_o, user_id, CAST(round(CAST(raw_price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS price,
         d AS o_date
  FROM t
  WHERE id_o IS NOT NULL AND user_id IS NOT NULL AND raw_price IS NOT NULL
    AND coalesce(trim(raw_date), '') <> '00.00.0000'
    AND d BETWEEN DATE '2013-01-01' AND DATE '2018-12-31'
), u AS (
  SELECT * FROM v WHERE id_o IN (SELECT id_o FROM v GROUP BY id_o HAVING count(*) = 1)
), f AS (
  SELECT id_o, CAST(round(CAST(price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS fp FROM (
    SELECT id_o, price, row_number() OVER (PARTITION BY id_o ORDER BY fixed_at DESC, price DESC) AS rn
    FROM price_fixes WHERE price IS NOT NULL
  ) WHERE rn = 1
), c AS (
  SELECT u.id_o, u.user_id, coalesce(f.fp, u.price) AS price, u.o_date FROM u LEFT JOIN f USING (id_o)
)
SELECT id_o, user_id, price, o_date FROM c WHERE price BETWEEN 50 AND 1000000
""")
