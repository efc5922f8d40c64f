"""Constraint audits of tables that arrive without their database's checks.

Keys, foreign keys, patterns and domain rules that a database would enforce
on each write become bulk checks driven by rule lists. Each check is a
partial aggregate or a join; no check gathers a table into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import trimmed
from ordermill.operators.sequences import sequence_numbers


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Declared rules of the travel-agency schema
# ---------------------------------------------------------------------------
@dataclass(frozen=True)
class KeyRule:
    table: str
    column: str
    primary: bool
    case_insensitive: bool = False


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str = "id"


TRAVEL_KEYS = [
    KeyRule("travellers", "id", True),
    KeyRule("hotels", "id", True),
    KeyRule("tickets", "id", True),
    KeyRule("travellers", "phone", False),
    KeyRule("travellers", "email", False, case_insensitive=True),
]

TRAVEL_FOREIGN_KEYS = [
    ForeignKey("tickets", "client_id", "travellers"),
    ForeignKey("tickets", "hotel", "hotels"),
    ForeignKey("ticket_statuses", "id_ticket", "tickets"),
]

# Columns declared NOT NULL, per table.
NOT_NULL = {
    "travellers": ["firstname", "phone"],
    "hotels": ["food_type", "room_types"],
    "tickets": ["date_and_time_of_flight", "client_id", "id_countries", "id_airport_name", "hotel", "price",
                "payment_methods"],
    "ticket_statuses": ["id_ticket"],
}

# Enumerated columns and their allowed values (exact, case-sensitive).
ENUMS = {
    ("hotels", "hotel_category"): ["not category", "*", "**", "***", "****", "*****"],
    ("tickets", "need_for_a_visa"): ["yes", "no"],
    ("ticket_statuses", "status"): ["новый", "в работе", "завершён", "отменён"],
}

# Maximum character lengths of text columns.
MAX_LENGTH = {
    ("travellers", "firstname"): 100,
    ("travellers", "lastname"): 100,
    ("travellers", "email"): 100,
    ("hotels", "name"): 300,
}

# Columns declared UNSIGNED.
UNSIGNED = {
    "travellers": ["phone"],
    "hotels": ["food_type", "room_types"],
    "tickets": ["client_id", "hotel", "payment_methods"],
}

# Phone: exactly 11 decimal digits.
PHONE_PATTERN = r"^[0-9]{11}\z"
# E-mail: a local part of Latin letters and digits or of Cyrillic letters and
# digits (1-32 characters, "-" and "." allowed inside but not at either end),
# "@", one or more labels of Latin letters or "-" each followed by ".", and a
# final label of at least two Latin letters.
EMAIL_PATTERN = (
    r"^(?:[A-Za-z0-9](?:[A-Za-z0-9.-]{0,30}[A-Za-z0-9])?"
    r"|[А-Яа-яЁё0-9](?:[А-Яа-яЁё0-9.-]{0,30}[А-Яа-яЁё0-9])?)"
    r"@(?:[A-Za-z-]+\.)+[A-Za-z]{2,}\z"
)
PATTERNS = {("travellers", "phone"): PHONE_PATTERN, ("travellers", "email"): EMAIL_PATTERN}


def key_value(rule: KeyRule) -> Column:
    v = F.col(rule.column).cast("string")
    return F.lower(v) if rule.case_insensitive else v


def key_violations(tables: dict[str, DataFrame], rules: list[KeyRule] = TRAVEL_KEYS) -> DataFrame:
    """Repeated key values (and NULL rows for primary keys), with their row counts.

    All key rules of one table are checked in one pass: each row yields one
    ``(rule, key_value)`` pair per rule, and a single aggregate counts them,
    so a table is scanned and shuffled once however many keys it declares.
    """
    by_table: dict[str, list[KeyRule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    frames = []
    for table, rs in by_table.items():
        pairs = F.array(*[F.struct(F.lit(i).alias("rule"), key_value(r).alias("key_value")) for i, r in enumerate(rs)])
        keyed = tables[table].select(F.explode(pairs).alias("k")).select("k.rule", "k.key_value")
        counts = keyed.groupBy("rule", "key_value").agg(F.count(F.lit(1)).alias("n_rows"))
        primary = [i for i, r in enumerate(rs) if r.primary]
        bad = F.col("key_value").isNotNull() & (F.col("n_rows") > 1)
        if primary:
            bad = bad | (F.col("key_value").isNull() & F.col("rule").isin(*primary))
        column_name = F.lit(None).cast("string")
        for i, r in enumerate(rs):
            column_name = F.when(F.col("rule") == i, F.lit(r.column)).otherwise(column_name)
        frames.append(counts.where(bad).select(
            F.lit(table).alias("table_name"), column_name.alias("column_name"),
            "key_value", F.col("n_rows").cast("bigint"),
        ))
    return _union(frames)


def orphan_rows(tables: dict[str, DataFrame], fks: list[ForeignKey] = TRAVEL_FOREIGN_KEYS) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent, per foreign key."""
    frames = []
    for fk in fks:
        # Rows per key first, so a skewed key reaches the anti join as one row.
        child = (
            tables[fk.table].where(F.col(fk.column).isNotNull())
            .groupBy(F.col(fk.column).alias("k")).agg(F.count(F.lit(1)).alias("_rows"))
        )
        parent = tables[fk.parent].select(F.col(fk.parent_column).alias("k")).distinct()
        orphans = child.join(parent, "k", "left_anti")
        frames.append(orphans.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_orphan_rows"), F.count(F.lit(1)).alias("n_orphan_keys")
        ).select(
            F.lit(fk.table).alias("table_name"), F.lit(fk.column).alias("column_name"),
            F.lit(fk.parent).alias("parent"),
            F.col("n_orphan_rows").cast("bigint"), F.col("n_orphan_keys").cast("bigint"),
        ))
    return _union(frames)


def row_rules(table: str) -> list[tuple[str, str, Column]]:
    """Rules that one row of ``table`` can break alone: column, rule, and whether a row breaks it (NULL counts as no)."""
    col = F.col
    rules = [(c, "not_null", col(c).isNull()) for c in NOT_NULL.get(table, [])]
    rules += [(c, "enum", ~col(c).isin(*allowed)) for (t, c), allowed in ENUMS.items() if t == table]
    rules += [(c, "length", F.char_length(col(c)) > n) for (t, c), n in MAX_LENGTH.items() if t == table]
    rules += [(c, "unsigned", col(c) < 0) for c in UNSIGNED.get(table, [])]
    rules += [(c, "pattern", ~col(c).cast("string").rlike(pattern)) for (t, c), pattern in PATTERNS.items() if t == table]
    return [(c, rule, F.coalesce(broken, F.lit(False))) for c, rule, broken in rules]


def pattern_violations(travellers: DataFrame) -> DataFrame:
    """Distinct ``(id, column, value)`` of traveller phones and e-mails that break their pattern."""
    broken = [F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
              for c, rule, bad in row_rules("travellers") if rule == "pattern"]
    failures = travellers.select("id", F.explode(F.array_compact(F.array(*broken))).alias("f"))
    return failures.select("id", "f.column_name", "f.value").distinct()


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, enumeration, length and unsigned rule breaks per column (0 included).

    One conditional aggregate per table counts all of its rules in a single pass.
    """
    frames = []
    for t, df in tables.items():
        rs = [r for r in row_rules(t) if r[1] != "pattern"]
        agg = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rs)])
        stack = "stack({n}, {body}) as (table_name, column_name, rule, n_violations)".format(
            n=len(rs), body=", ".join(f"'{t}', '{c}', '{r}', cast(r{i} as bigint)" for i, (c, r, _) in enumerate(rs))
        )
        frames.append(agg.selectExpr(stack))
    return _union(frames)


def tag_rows(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of ``table`` with ``broken_rules``: every declared rule that each breaks, as ``rule:column``.

    Repeated key values are judged over all of ``rows``; a foreign key must name a row of its table in ``parents``. A
    value is looked up as one row of its key's counts or parents, however many rows share it.
    """
    broken = [F.when(bad, F.lit(f"{rule}:{c}")) for c, rule, bad in row_rules(table)]
    keys = [r for r in TRAVEL_KEYS if r.table == table]
    repeated = key_violations({table: rows}, keys).where("key_value is not null") if keys else None
    tagged = rows.select(F.struct("*").alias("row"), *[key_value(r).alias(f"key_{i}") for i, r in enumerate(keys)],
                         F.array_compact(F.array(*broken)).alias("broken_rules"))
    found = []
    for i, rule in enumerate(keys):
        values = repeated.where(F.col("column_name") == rule.column).select(F.col("key_value").alias(f"key_{i}"), F.lit(True).alias(f"bad_{i}"))
        tagged = tagged.join(values, f"key_{i}", "left")
        bad = F.col(f"bad_{i}") | F.col(f"key_{i}").isNull() if rule.primary else F.col(f"bad_{i}")
        found.append(F.when(bad, F.lit(f"{'primary_key' if rule.primary else 'unique'}:{rule.column}")))
    for fk in (fk for fk in TRAVEL_FOREIGN_KEYS if fk.table == table):
        key, known = F.col(f"row.{fk.column}"), f"known_{fk.column}"
        ids = parents[fk.parent].select(F.col(fk.parent_column).alias(f"id_{fk.column}")).distinct().withColumn(known, F.lit(True))
        tagged = tagged.join(ids, key == F.col(f"id_{fk.column}"), "left")
        found.append(F.when(key.isNotNull() & F.col(known).isNull(), F.lit(f"foreign_key:{fk.column}")))
    return tagged.select("row.*", F.concat("broken_rules", F.array_compact(F.array(*found))).alias("broken_rules"))


def declared_rules(table: str) -> list[tuple[str, str, str]]:
    """``(table, column, rule)`` of every rule of the schema that ``table`` has."""
    keys = [(r.column, "primary_key" if r.primary else "unique") for r in TRAVEL_KEYS if r.table == table]
    foreign = [(fk.column, "foreign_key") for fk in TRAVEL_FOREIGN_KEYS if fk.table == table]
    return [(table, c, rule) for c, rule in keys + foreign + [(c, rule) for c, rule, _ in row_rules(table)]]


def audit_summary(bad_rows: dict[str, DataFrame]) -> DataFrame:
    """Rows that break each declared rule, 0 included, from each table's tagged rows."""
    tagged = _union([df.select(F.lit(t).alias("table_name"), F.explode("broken_rules").alias("broken")) for t, df in bad_rows.items()])
    counts = tagged.groupBy("table_name", "broken").agg(F.count(F.lit(1)).alias("n"))
    rules = [r for t in bad_rows for r in declared_rules(t)]
    declared = counts.sparkSession.createDataFrame(rules, "table_name string, column_name string, rule string")
    declared = declared.withColumn("broken", F.concat("rule", F.lit(":"), "column_name"))
    return F.broadcast(declared).join(counts, ["table_name", "broken"], "left").select(
        "table_name", "column_name", "rule", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_bad_rows"))


def traveller_dedup(travellers: DataFrame) -> DataFrame:
    """One row per traveller id; ids whose copies disagree are flagged and their fields blanked.

    Exact copies collapse in a partial aggregate over all columns first, so
    an id re-exported many times costs one row per distinct version.
    """
    cols = travellers.columns
    versions = travellers.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.first("firstname").alias("firstname"),
        F.first("phone").alias("phone"),
        F.first("email").alias("email"),
    )
    single = F.col("n_versions") == 1
    return per_id.select(
        "id", F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"),
        (~single).alias("conflicting"),
        F.when(single, F.col("firstname")).alias("firstname"),
        F.when(single, F.col("phone")).alias("phone"),
        F.when(single, F.col("email")).alias("email"),
    )


# ---------------------------------------------------------------------------
# Cascading deletes and insert defaults
# ---------------------------------------------------------------------------
def cascade_changes(hotels: DataFrame, tickets: DataFrame, statuses: DataFrame, deleted: DataFrame):
    """Carry hotel deletions to tickets (cascading key) and find those blocked by status rows.

    ``deleted`` lists hotel ids to delete. A ticket with any status row
    blocks its deletion (that key does not cascade), and a blocked ticket
    blocks its hotel's deletion. Returns ``(outcome, hotels_after, tickets_after)``.
    """
    listed = deleted.select(F.col("id").alias("hotel")).distinct()
    their_tickets = tickets.select(F.col("id").alias("id_ticket"), "hotel").join(listed, "hotel")
    status_counts = statuses.groupBy("id_ticket").agg(F.count(F.lit(1)).alias("n_status"))
    t = their_tickets.join(status_counts, "id_ticket", "left")
    per_hotel = t.groupBy("hotel").agg(
        F.count(F.lit(1)).alias("n_tickets"), F.sum(F.coalesce("n_status", F.lit(0))).alias("n_blocking_rows")
    )
    outcome = listed.join(per_hotel, "hotel", "left").select(
        F.col("hotel").alias("hotel_id"),
        F.when(F.coalesce("n_blocking_rows", F.lit(0)) > 0, "blocked").otherwise("deleted").alias("outcome"),
        F.coalesce("n_tickets", F.lit(0)).cast("bigint").alias("n_tickets"),
        F.coalesce("n_blocking_rows", F.lit(0)).cast("bigint").alias("n_blocking_rows"),
    )
    gone = outcome.where(F.col("outcome") == "deleted").select("hotel_id")
    hotels_after = hotels.join(gone, hotels["id"] == gone["hotel_id"], "left_anti")
    tickets_after = tickets.join(gone, tickets["hotel"] == gone["hotel_id"], "left_anti")
    return outcome, hotels_after, tickets_after


def fill_defaults(tickets: DataFrame, now: str) -> DataFrame:
    """Insert defaults of the ticket table: a sequential number and the issue time ``now`` when missing."""
    numbered = sequence_numbers(tickets.select("id", "ticket_issue_date", "is_there_a_transplant", "bonus_program"), "id")
    now_ts = F.lit(now).cast("timestamp_ntz")
    return numbered.select(
        "id", "seq",
        F.coalesce("ticket_issue_date", now_ts).alias("ticket_issue_date"),
        "is_there_a_transplant", "bonus_program",
        F.col("ticket_issue_date").isNull().alias("defaulted"),
    )


def correct_travellers(travellers: DataFrame, now: str) -> DataFrame:
    """Trim names and e-mails and lower-case e-mails; rows that this changes get ``updated_at`` = ``now`` and ``changed``.

    Correcting the result again changes nothing.
    """
    fixed = {"firstname": F.trim("firstname"), "lastname": F.trim("lastname"), "email": F.lower(F.trim("email"))}
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(new) for c, new in fixed.items()])
    updated = F.when(changed, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated_at"))
    return travellers.withColumns(fixed | {"updated_at": updated, "changed": changed})


def key_uniqueness(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, NULL keys, distinct keys of its first column, and whether it is a unique key."""
    frames = []
    for name, df in tables.items():
        k = df.columns[0]
        frames.append(df.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(k).isNull()).alias("n_null"),
            F.count_distinct(k).alias("n_distinct"),
        ).select(
            F.lit(name).alias("table_name"), F.lit(k).alias("key_column"),
            F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"), F.col("n_distinct").cast("bigint"),
            ((F.col("n_rows") == F.col("n_distinct")) & (F.col("n_null") == 0)).alias("is_unique"),
        ))
    return _union(frames)


def missing_values(dump: DataFrame, archive: DataFrame) -> DataFrame:
    """NULL, blank and sentinel counts per column of both raw order extracts."""
    def blank(c: str, df: DataFrame) -> Column:
        if dict(df.dtypes)[c] == "string":
            return F.count_if(trimmed(F.col(c)) == "")
        return F.lit(0)

    frames = []
    for name, df, price_sentinel in [
        ("order_dump", dump, trimmed(F.col("price")).startswith("0,")),
        ("order_archive", archive, F.col("price") == 0),
    ]:
        exprs = []
        for c in ["id_o", "user_id", "price", "o_date"]:
            if c == "o_date":
                sent = F.count_if(F.col("o_date") == "00.00.0000")
            elif c == "price":
                sent = F.count_if(price_sentinel)
            else:
                sent = F.lit(0)
            exprs += [F.count_if(F.col(c).isNull()).alias(f"{c}_null"), blank(c, df).alias(f"{c}_blank"),
                      sent.alias(f"{c}_sent")]
        agg = df.agg(*exprs)
        stack = "stack(4, {}) as (table_name, column_name, n_null, n_blank, n_sentinel)".format(", ".join(
            f"'{name}', '{c}', cast({c}_null as bigint), cast({c}_blank as bigint), cast({c}_sent as bigint)"
            for c in ["id_o", "user_id", "price", "o_date"]
        ))
        frames.append(agg.selectExpr(stack))
    return _union(frames)
