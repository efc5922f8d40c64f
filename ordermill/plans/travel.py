"""Constraint audits and table jobs of the travel-agency extract, each taking ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.exact_sql import trim_white_space
from ordermill.operators import clients, quality
from ordermill.operators.sequences import materialize
from ordermill.plans.order_loads import input_fingerprint
from ordermill.sources.store import TableStore
from ordermill.sources.tables import TABLE_NAMES, read_table, table_path

TRAVEL_TABLES = ["travellers", "hotels", "tickets", "ticket_statuses"]


def _tables(spark: SparkSession, base_dir: str, names: list[str] = TRAVEL_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-column key check of every raw extract."""
    return quality.key_uniqueness(_tables(spark, base_dir, TABLE_NAMES))


def missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.missing_values(read_table(spark, base_dir, "order_dump"), read_table(spark, base_dir, "order_archive"))


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.key_violations(_tables(spark, base_dir))


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_rows(_tables(spark, base_dir))


def pattern_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.pattern_violations(read_table(spark, base_dir, "travellers"))


def domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.domain_violations(_tables(spark, base_dir))


def traveller_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.traveller_dedup(read_table(spark, base_dir, "travellers"))


def cascade_changes(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """Delete every hotel whose id is a multiple of ``every``; write hotels and tickets after it."""
    t = _tables(spark, base_dir)
    deleted = t["hotels"].where(F.col("id") % every == 0).select("id")
    outcome, hotels_after, tickets_after = quality.cascade_changes(t["hotels"], t["tickets"], t["ticket_statuses"], deleted)
    store = TableStore(spark)
    out = store.publish_and_read(outcome, "hotel_deletions")
    store.publish(hotels_after, "hotels")
    store.publish(tickets_after, "tickets")
    return out


def fill_defaults(spark: SparkSession, base_dir: str, now: str = "2020-12-31 00:00:00") -> DataFrame:
    return quality.fill_defaults(read_table(spark, base_dir, "tickets"), now)


def correct_travellers(spark: SparkSession, base_dir: str, now: str = "2020-12-31 00:00:00") -> DataFrame:
    """Write the travellers table with tidy names and e-mails; return what was corrected."""
    after = TableStore(spark).publish_and_read(quality.correct_travellers(read_table(spark, base_dir, "travellers"), now), "travellers")
    return after.select("id", "firstname", "lastname", "email", "updated_at", "changed")


def travel_schema_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit summary of every declared rule; violating rows are quarantined per table.

    Each row is tagged once with the rules it breaks. The rows with a tag are written, and the summary counts their tags.
    """
    tables = _tables(spark, base_dir)
    store = TableStore(spark)
    bad = {name: store.publish_and_read(quality.tag_rows(name, rows, tables).where(F.size("broken_rules") > 0), f"{name}_quarantine")
           for name, rows in tables.items()}
    return store.publish_and_read(quality.audit_summary(bad), "travel_audit_summary")


def accepted_bookings(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> dict[str, DataFrame]:
    """Write the rows of each travel table that keep every rule and refer only to such rows, and return them.

    Repeated rows count once. Tables are judged parents first, so a rejected traveller or hotel rejects its tickets, and
    these their status rows. Rejected rows are written with every rule they break to ``rejected_<table>``. Tables that an
    earlier run wrote for the same input are read as they are.
    """
    store = store or TableStore(spark)
    version = input_fingerprint(spark, [table_path(base_dir, t) for t in TRAVEL_TABLES], {"job": "travel_bookings"})
    accepted: dict[str, DataFrame] = {}
    for name, raw in _tables(spark, base_dir).items():
        path = store.path(f"accepted_{name}", version)
        if not store.committed(path):
            tagged = materialize(quality.tag_rows(name, materialize(raw.distinct()), accepted))
            store.publish(tagged.where(F.size("broken_rules") > 0), f"rejected_{name}", version)
            store.publish(tagged.where(F.size("broken_rules") == 0).drop("broken_rules"), f"accepted_{name}", version)
        accepted[name] = store.read_path(path)
    return accepted


def load_travel_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the four travel tables as one consistent set; returns the accepted tickets."""
    tickets = accepted_bookings(spark, base_dir)["tickets"]
    return tickets.select("id", "client_id", "hotel", "ticket_issue_date", "date_and_time_of_flight", "price", "payment_methods")


def channel_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients, tickets, cancellations and revenue of each acquisition channel, from the accepted bookings."""
    t = accepted_bookings(spark, base_dir)
    return clients.channel_sales(t["travellers"], t["tickets"], t["ticket_statuses"])


def merge_travellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Travellers registered under several ids, merged; the tickets are written with the surviving ids."""
    t = _tables(spark, base_dir, ["travellers", "tickets"])
    merged = materialize(clients.merged_ids(t["travellers"]))
    TableStore(spark).publish(clients.with_surviving_ids(t["tickets"], merged, "client_id"), "tickets_of_merged_clients")
    tickets = t["tickets"].groupBy(F.col("client_id").alias("id")).agg(F.count(F.lit(1)).alias("n_tickets"))
    return merged.join(tickets, "id", "left").select("id", "surviving_id", "n_ids", F.coalesce("n_tickets", F.lit(0)).cast("bigint").alias("n_tickets"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw extracts registered as views under their names).
# ---------------------------------------------------------------------------
KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS n_rows, count(*) FILTER (WHERE {k} IS NULL) AS n_null, "
    f"count(DISTINCT {k}) AS n_distinct, count(*) = count(DISTINCT {k}) AND count(*) FILTER (WHERE {k} IS NULL) = 0 "
    f"AS is_unique FROM {t}"
    for t, k in [("order_archive", "id_o"), ("order_dump", "id_o"), ("price_fixes", "id_o"), ("basket_lines", "id_b"),
                 ("attributes", "id_prop"), ("attr_values", "id_pv"), ("card_holders", "id_client"),
                 ("card_payments", "id_transaction"), ("travellers", "id"), ("hotels", "id"), ("tickets", "id"),
                 ("ticket_statuses", "id_ticket")]
)

MISSING_VALUES_SQL = trim_white_space("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"{blank} AS n_blank, {sentinel} AS n_sentinel FROM {t}"
    for t, c, blank, sentinel in [
        ("order_dump", "id_o", "0", "0"), ("order_dump", "user_id", "0", "0"),
        ("order_dump", "price", "count(*) FILTER (WHERE trim(price) = '')",
         "count(*) FILTER (WHERE starts_with(trim(price), '0,'))"),
        ("order_dump", "o_date", "count(*) FILTER (WHERE trim(o_date) = '')",
         "count(*) FILTER (WHERE o_date = '00.00.0000')"),
        ("order_archive", "id_o", "0", "0"), ("order_archive", "user_id", "0", "0"),
        ("order_archive", "price", "0", "count(*) FILTER (WHERE price = 0)"),
        ("order_archive", "o_date", "count(*) FILTER (WHERE trim(o_date) = '')",
         "count(*) FILTER (WHERE o_date = '00.00.0000')"),
    ]
))

KEY_VIOLATIONS_SQL = """
SELECT 'travellers' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS n_rows
FROM travellers GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'hotels', 'id', CAST(id AS VARCHAR), count(*) FROM hotels GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'tickets', 'id', CAST(id AS VARCHAR), count(*) FROM tickets GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'travellers', 'phone', CAST(phone AS VARCHAR), count(*) FROM travellers WHERE phone IS NOT NULL
  GROUP BY phone HAVING count(*) > 1
UNION ALL SELECT 'travellers', 'email', lower(email), count(*) FROM travellers WHERE email IS NOT NULL
  GROUP BY lower(email) HAVING count(*) > 1
"""

ORPHAN_ROWS_SQL = """
SELECT 'tickets' AS table_name, 'client_id' AS column_name, 'travellers' AS parent, count(*) AS n_orphan_rows,
       count(DISTINCT client_id) AS n_orphan_keys
FROM tickets WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM travellers WHERE id IS NOT NULL)
UNION ALL SELECT 'tickets', 'hotel', 'hotels', count(*), count(DISTINCT hotel) FROM tickets
  WHERE hotel IS NOT NULL AND hotel NOT IN (SELECT id FROM hotels WHERE id IS NOT NULL)
UNION ALL SELECT 'ticket_statuses', 'id_ticket', 'tickets', count(*), count(DISTINCT id_ticket) FROM ticket_statuses
  WHERE id_ticket IS NOT NULL AND id_ticket NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
"""

PATTERN_VIOLATIONS_SQL = r"""
SELECT DISTINCT id, 'phone' AS column_name, CAST(phone AS VARCHAR) AS value FROM travellers
WHERE phone IS NOT NULL AND NOT regexp_full_match(CAST(phone AS VARCHAR), '[0-9]{11}')
UNION
SELECT DISTINCT id, 'email', email FROM travellers
WHERE email IS NOT NULL AND NOT regexp_full_match(email,
  '(?:[A-Za-z0-9](?:[A-Za-z0-9.-]{0,30}[A-Za-z0-9])?|[А-Яа-яЁё0-9](?:[А-Яа-яЁё0-9.-]{0,30}[А-Яа-яЁё0-9])?)@(?:[A-Za-z-]+\.)+[A-Za-z]{2,}')
"""

_DOMAIN_RULES = (
    [(t, c, "not_null", f"{c} IS NULL") for t, cs in quality.NOT_NULL.items() for c in cs]
    + [(t, c, "enum", f"{c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)})")
       for (t, c), vals in quality.ENUMS.items()]
    + [(t, c, "length", f"length({c}) > {n}") for (t, c), n in quality.MAX_LENGTH.items()]
    + [(t, c, "unsigned", f"{c} < 0") for t, cs in quality.UNSIGNED.items() for c in cs]
)

DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, count(*) FILTER (WHERE {cond}) AS n_violations "
    f"FROM {t}"
    for t, c, r, cond in _DOMAIN_RULES
)

TRAVELLER_DEDUP_SQL = """
SELECT id, sum(copies) AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting,
       CASE WHEN count(*) = 1 THEN any_value(firstname) END AS firstname,
       CASE WHEN count(*) = 1 THEN any_value(phone) END AS phone,
       CASE WHEN count(*) = 1 THEN any_value(email) END AS email
FROM (SELECT *, count(*) AS copies FROM travellers GROUP BY ALL) GROUP BY id
"""

FILL_DEFAULTS_SQL = """
SELECT id, row_number() OVER (ORDER BY id) AS seq,
       coalesce(ticket_issue_date, TIMESTAMP '2020-12-31 00:00:00') AS ticket_issue_date,
       is_there_a_transplant, bonus_program, ticket_issue_date IS NULL AS defaulted
FROM tickets
"""

CASCADE_CHANGES_SQL = """
WITH listed AS (SELECT DISTINCT id AS hotel_id FROM hotels WHERE id % 50 = 0),
t AS (SELECT t.id, t.hotel, (SELECT count(*) FROM ticket_statuses s WHERE s.id_ticket = t.id) AS n_status
      FROM tickets t WHERE t.hotel IN (SELECT hotel_id FROM listed))
SELECT l.hotel_id, CASE WHEN coalesce(sum(t.n_status), 0) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       count(t.id) AS n_tickets, coalesce(sum(t.n_status), 0) AS n_blocking_rows
FROM listed l LEFT JOIN t ON t.hotel = l.hotel_id GROUP BY l.hotel_id
"""

CORRECT_TRAVELLERS_SQL = """
SELECT id, f AS firstname, l AS lastname, e AS email,
       CASE WHEN changed THEN TIMESTAMP '2020-12-31 00:00:00' ELSE updated_at END AS updated_at, changed
FROM (SELECT *, f IS DISTINCT FROM firstname OR l IS DISTINCT FROM lastname OR e IS DISTINCT FROM email AS changed
      FROM (SELECT *, trim(firstname, ' ') AS f, trim(lastname, ' ') AS l, lower(trim(email, ' ')) AS e FROM travellers))
"""

_RULE_CONDITIONS = {
    table: [(f"{r}:{c}", cond) for t, c, r, cond in _DOMAIN_RULES if t == table] for table in TRAVEL_TABLES
}


def _good_rows(table: str, keys: list[str], extra: list[str]) -> str:
    rules = " AND ".join(f"NOT coalesce({cond}, false)" for cond in [c for _, c in _RULE_CONDITIONS[table]] + extra)
    unique = " AND ".join(f"({k} IS NULL OR count(*) OVER (PARTITION BY {k}) = 1)" for k in keys) or "true"
    return f"SELECT * FROM (SELECT *, {unique} AS alone FROM (SELECT DISTINCT * FROM {table})) WHERE alone AND {rules}"


ACCEPTED_BOOKINGS = f"""
WITH travellers_ok AS ({_good_rows("travellers", ["id", "phone", "lower(email)"], [
    "NOT regexp_full_match(CAST(phone AS VARCHAR), '[0-9]{11}')",
    "email IN (SELECT value FROM (" + PATTERN_VIOLATIONS_SQL + ") WHERE column_name = 'email')"])}),
hotels_ok AS ({_good_rows("hotels", ["id"], [])}),
tickets_ok AS (SELECT * FROM ({_good_rows("tickets", ["id"], [])})
  WHERE client_id IN (SELECT id FROM travellers_ok) AND hotel IN (SELECT id FROM hotels_ok)),
statuses_ok AS (SELECT * FROM ({_good_rows("ticket_statuses", [], [])}) WHERE id_ticket IN (SELECT id FROM tickets_ok))
"""

LOAD_TRAVEL_BOOKINGS_SQL = ACCEPTED_BOOKINGS + """
SELECT id, client_id, hotel, ticket_issue_date, date_and_time_of_flight, price, payment_methods FROM tickets_ok
"""

CHANNEL_SALES_SQL = ACCEPTED_BOOKINGS + """
, t AS (SELECT *, id IN (SELECT id_ticket FROM statuses_ok WHERE status = 'отменён') AS cancelled FROM tickets_ok)
SELECT c.user_acquisition_channel AS channel, count(DISTINCT c.id) AS n_travellers,
       count(DISTINCT c.id) FILTER (WHERE NOT t.cancelled) AS n_buyers, count(t.id) AS n_tickets,
       count(t.id) FILTER (WHERE t.cancelled) AS n_cancelled, coalesce(sum(t.price) FILTER (WHERE NOT t.cancelled), 0) AS revenue
FROM travellers_ok c LEFT JOIN t ON t.client_id = c.id GROUP BY 1
"""

MERGE_TRAVELLERS_SQL = """
WITH RECURSIVE contact AS (
  SELECT DISTINCT id, 'p' || phone AS value FROM travellers WHERE phone IS NOT NULL
  UNION SELECT DISTINCT id, 'e' || lower(trim(email)) FROM travellers WHERE trim(email) <> ''),
reached AS (
  SELECT DISTINCT id, id AS other FROM travellers
  UNION SELECT r.id, b.id FROM reached r JOIN contact a ON a.id = r.other JOIN contact b ON b.value = a.value)
SELECT id, min(other) AS surviving_id, count(*) AS n_ids,
       (SELECT count(*) FROM tickets t WHERE t.client_id = reached.id) AS n_tickets
FROM reached GROUP BY id
"""
