"""Card jobs over ``card_holders`` and ``card_payments``, each taking ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.exact_sql import half_up_ratio
from ordermill.operators import transactions as tx
from ordermill.plans.order_loads import input_fingerprint
from ordermill.sources.store import TableStore
from ordermill.sources.tables import read_table, table_path


def load_payments(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode and check payments; write the payment table and the quarantine.

    Returns ``(accepted, quarantine)`` read back from the written tables. The
    version is the inputs' fingerprint, so a finished load is reused.
    """
    store = store or TableStore(spark)
    fp = input_fingerprint(
        spark, [table_path(base_dir, "card_payments"), table_path(base_dir, "card_holders")], {"job": "payments", "v": 1}
    )
    classified = tx.classify_payments(read_table(spark, base_dir, "card_payments"),
                                      read_table(spark, base_dir, "card_holders"))
    staged = store.publish_and_read(classified, "card_payments_classified", fp)
    ok = staged.where(F.col("reject_rule").isNull()).select("id_transaction", "id_client", "paid_at", "transaction_sum")
    bad = staged.where(F.col("reject_rule").isNotNull()).drop("paid_at")
    accepted = store.publish_and_read(ok, "card_payments_accepted", fp)
    quarantine = store.publish_and_read(bad, "card_payments_quarantine", fp)
    return accepted, quarantine


def decode_payment_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return tx.decode_payment_times(read_table(spark, base_dir, "card_payments"))


def load_card_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted payments with decoded timestamps (rejects go to the quarantine table)."""
    return load_payments(spark, base_dir)[0]


def client_transaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return tx.client_transaction_summary(read_table(spark, base_dir, "card_holders"), load_payments(spark, base_dir)[0])


def limit_utilisation(spark: SparkSession, base_dir: str, pct: float = 70) -> DataFrame:
    return tx.limit_utilisation(read_table(spark, base_dir, "card_holders"), load_payments(spark, base_dir)[0], pct)


def card_limit_report(spark: SparkSession, base_dir: str, pct: float = 70) -> DataFrame:
    """Holder summary with an over-limit flag; the summary is written and the over-limit list exported."""
    store = TableStore(spark)
    holders = read_table(spark, base_dir, "card_holders")
    accepted, _ = load_payments(spark, base_dir, store)
    over = tx.limit_utilisation(holders, accepted, pct)
    summary = tx.client_transaction_summary(holders, accepted).join(
        over.select("id_client", F.lit(True).alias("_over")), "id_client", "left"
    ).withColumn("over_limit", F.coalesce("_over", F.lit(False))).drop("_over")
    out = store.publish_and_read(summary, "card_holder_summary")
    store.export_csv(over.orderBy("id_client"), "over_limit_holders", one_file=False)
    return out


def card_payment_refunds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each holder's monthly spending and the share of it that refunds reversed."""
    return tx.monthly_refunds(load_payments(spark, base_dir)[0])


def double_charges(spark: SparkSession, base_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Payments probably charged more than once; the surplus payments are written with the one each repeats."""
    charged, surplus = tx.repeated_charges(load_payments(spark, base_dir)[0], gap_minutes)
    TableStore(spark).publish(surplus, "surplus_payments")
    return charged


def change_holder_ids(spark: SparkSession, base_dir: str, changes: DataFrame) -> DataFrame:
    """Give card holders new ids (``changes``: ``id_client``, ``new_id``) and carry them to their payments.

    Writes both tables after the changes and the outcome of each change;
    returns every payment's id with its client before and after.
    """
    store = TableStore(spark)
    holders, payments = read_table(spark, base_dir, "card_holders"), read_table(spark, base_dir, "card_payments")
    outcomes = store.publish_and_read(tx.key_change_outcomes(holders, payments, changes), "holder_id_changes")
    store.publish(tx.change_client_ids(holders, outcomes).drop("old_id_client"), "card_holders")
    after = store.publish_and_read(tx.change_client_ids(payments, outcomes), "card_payments")
    return after.select("id_transaction", "id_client", "old_id_client")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw extracts registered as views under their names).
# ---------------------------------------------------------------------------
_PAID_AT = """
CASE WHEN transaction_time BETWEEN 0 AND 2359 AND transaction_date BETWEEN 10000101 AND 99991231
     THEN try_strptime(CAST(transaction_date AS VARCHAR) || lpad(CAST(transaction_time AS VARCHAR), 4, '0'), '%Y%m%d%H%M')
END"""

DECODE_PAYMENT_TIMES_SQL = f"""
SELECT id_transaction, paid_at,
       CASE WHEN paid_at IS NOT NULL THEN lpad(CAST(transaction_time AS VARCHAR), 4, '0') END AS time_text
FROM (SELECT *, {_PAID_AT} AS paid_at FROM card_payments)
"""

LOAD_CARD_PAYMENTS_SQL = f"""
SELECT id_transaction, id_client, paid_at, transaction_sum
FROM (SELECT *, {_PAID_AT} AS paid_at FROM card_payments)
WHERE paid_at IS NOT NULL AND id_client IN (SELECT id_client FROM card_holders)
"""

CLIENT_TRANSACTION_SUMMARY_SQL = f"""
SELECT h.id_client, h.limit_sum, coalesce(p.n_tx, 0) AS n_tx, p.total_sum,
       CAST({half_up_ratio('p.total_sum', 'p.n_sums', 0)} AS BIGINT) AS mean_sum, p.first_at
FROM card_holders h LEFT JOIN (
  SELECT id_client, count(*) AS n_tx, sum(transaction_sum) AS total_sum, count(transaction_sum) AS n_sums,
         min(paid_at) AS first_at
  FROM ({LOAD_CARD_PAYMENTS_SQL}) GROUP BY 1
) p USING (id_client)
"""

LIMIT_UTILISATION_SQL = f"""
SELECT * FROM (
  SELECT h.id_client, h.limit_sum, p.total_sum,
         CASE WHEN h.limit_sum > 0 THEN CAST({half_up_ratio('p.total_sum * 100', 'h.limit_sum', 0)} AS BIGINT) END
           AS used_pct
  FROM card_holders h JOIN (SELECT id_client, sum(transaction_sum) AS total_sum FROM ({LOAD_CARD_PAYMENTS_SQL}) GROUP BY 1) p
  USING (id_client)
) WHERE used_pct > 70
"""

CARD_LIMIT_REPORT_SQL = f"""
SELECT s.*, s.id_client IN (SELECT id_client FROM ({LIMIT_UTILISATION_SQL})) AS over_limit
FROM ({CLIENT_TRANSACTION_SUMMARY_SQL}) s
"""

CARD_PAYMENT_REFUNDS_SQL = f"""
SELECT *, spent - refunded AS net_spent, CASE WHEN spent > 0 THEN refunded / spent END AS refund_share FROM (
  SELECT id_client, CAST(date_trunc('month', paid_at) AS DATE) AS month,
         coalesce(sum(transaction_sum) FILTER (WHERE transaction_sum > 0), 0) AS spent,
         coalesce(-sum(transaction_sum) FILTER (WHERE transaction_sum < 0), 0) AS refunded
  FROM ({LOAD_CARD_PAYMENTS_SQL}) GROUP BY 1, 2
)
"""

DOUBLE_CHARGES_SQL = f"""
WITH p AS (SELECT * FROM ({LOAD_CARD_PAYMENTS_SQL}) WHERE transaction_sum > 0),
o AS (SELECT *, coalesce(lag(paid_at) OVER w >= paid_at - INTERVAL 5 MINUTE, false) AS again FROM p
      WINDOW w AS (PARTITION BY id_client, transaction_sum ORDER BY paid_at, id_transaction)),
r AS (SELECT *, count(*) FILTER (WHERE NOT again) OVER (PARTITION BY id_client, transaction_sum ORDER BY paid_at, id_transaction) AS run FROM o)
SELECT arg_min(id_transaction, (paid_at, id_transaction)) AS id_transaction, id_client, transaction_sum, min(paid_at) AS first_paid_at,
       max(paid_at) AS last_paid_at, count(*) AS n_payments, transaction_sum * (count(*) - 1) AS overcharged
FROM r GROUP BY id_client, transaction_sum, run HAVING count(*) > 1
"""
