"""Constraint audits on small travel tables with planted violations.

Names, phones and e-mails below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordermill.operators import quality
from ordermill.sources.tables import SCHEMAS

T0 = dt.datetime(2017, 1, 1, 10, 0)


def travel(spark):
    trav = [
        (1, "Ann", "Lee", 79000000001, "ann.lee@mail.example", None, None, T0, T0, 1),
        (1, "Ann", "Lee", 79000000001, "ann.lee@mail.example", None, None, T0, T0, 1),
        (2, "Bob", None, 79000000002, "Ann.Lee@Mail.Example", None, None, T0, T0, 2),
        (3, None, "Kim", 7900000003, "bad@@mail.example", None, None, T0, T0, 9),
        (4, "Ира", "Ли", 79000000002, "ира.ли@почта.example", None, None, T0, T0, 1),
        (5, "Dan", "Roe", 790000000055, "dan-@mail.example", None, None, T0, T0, 1),
        (None, "Eve", "Moe", None, None, None, None, T0, T0, None),
        (6, "Ива", "Ли", 79000000006, "ива.ли@mail.example", None, None, T0, T0, 1),
        (7, "x" * 101, "Y", 79000000007, "a.b-c@sub.mail.example", None, None, T0, T0, 1),
    ]
    hotels = [
        (50, "H50", 1, "a", "***", 1, 1, "d"), (100, "H100", 1, "a", "4 stars", None, 1, "d"),
        (7, "H7", None, "a", None, 2, -1, "d"), (150, "H150", 1, "a", "*", 1, 1, "d"),
    ]
    tickets = [
        (1, 1, T0, T0, 1, 1, 1, 0, "yes", None, None, 50, Decimal("10.00"), None, 1),
        (2, 1, None, T0, 2, 1, 1, None, "Yes", None, None, 100, Decimal("10.00"), 3, 1),
        (3, 1, T0, None, 99, 1, 1, None, "no", None, None, 100, None, None, None),
        (4, 1, T0, T0, 4, 1, 1, None, "no", None, None, 555, Decimal("-5.00"), None, 1),
    ]
    statuses = [(1, "новый"), (1, "в работе"), (1, "в  работе"), (2, "closed"), (42, "новый"), (3, None)]
    return {
        "travellers": spark.createDataFrame(trav, SCHEMAS["travellers"]),
        "hotels": spark.createDataFrame(hotels, SCHEMAS["hotels"]),
        "tickets": spark.createDataFrame(tickets, SCHEMAS["tickets"]),
        "ticket_statuses": spark.createDataFrame(statuses, SCHEMAS["ticket_statuses"]),
    }


def test_key_violations(spark):
    got = {(r.table_name, r.column_name, r.key_value): r.n_rows for r in quality.key_violations(travel(spark)).collect()}
    assert got == {
        ("travellers", "id", "1"): 2, ("travellers", "id", None): 1,
        ("travellers", "phone", "79000000001"): 2, ("travellers", "phone", "79000000002"): 2,
        ("travellers", "email", "ann.lee@mail.example"): 3,
    }


def test_orphans(spark):
    got = {(r.table_name, r.column_name): (r.n_orphan_rows, r.n_orphan_keys) for r in quality.orphan_rows(travel(spark)).collect()}
    assert got == {("tickets", "client_id"): (1, 1), ("tickets", "hotel"): (1, 1), ("ticket_statuses", "id_ticket"): (1, 1)}


def test_patterns(spark):
    got = {(r.id, r.column_name) for r in quality.pattern_violations(travel(spark)["travellers"]).collect()}
    assert got == {(3, "phone"), (5, "phone"), (3, "email"), (5, "email"), (4, "email")}


def test_a_line_break_after_an_email_or_phone_breaks_its_pattern(spark):
    row = (1, "Ann", "Lee", 79000000001, "ann.lee@mail.example\n", None, None, T0, T0, 1)
    bad = quality.pattern_violations(spark.createDataFrame([row], SCHEMAS["travellers"])).collect()
    assert [(r.column_name, r.value) for r in bad] == [("email", "ann.lee@mail.example\n")]


def test_domain_rules(spark):
    got = {(r.table_name, r.column_name, r.rule): r.n_violations for r in quality.domain_violations(travel(spark)).collect()}
    assert got[("travellers", "firstname", "not_null")] == 1
    assert got[("travellers", "firstname", "length")] == 1
    assert got[("hotels", "hotel_category", "enum")] == 1
    assert got[("hotels", "food_type", "not_null")] == 1
    assert got[("hotels", "room_types", "unsigned")] == 1
    assert got[("tickets", "need_for_a_visa", "enum")] == 1
    assert got[("tickets", "price", "not_null")] == 1
    assert got[("tickets", "date_and_time_of_flight", "not_null")] == 1
    assert got[("ticket_statuses", "status", "enum")] == 2
    assert got[("tickets", "id_countries", "not_null")] == 0
    assert len(got) == 25


def test_audit_summary(spark):
    tables = travel(spark)
    summary = quality.audit_summary({name: quality.tag_rows(name, rows, tables) for name, rows in tables.items()})
    got = {(r.table_name, r.column_name, r.rule): r.n_bad_rows for r in summary.collect()}
    assert len(got) == 35
    assert got[("travellers", "id", "primary_key")] == 3
    assert got[("travellers", "email", "unique")] == 3
    assert got[("hotels", "id", "primary_key")] == 0
    assert got[("tickets", "hotel", "foreign_key")] == 1
    assert got[("travellers", "email", "pattern")] == 3


def test_cascade(spark):
    t = travel(spark)
    deleted = t["hotels"].where(F.col("id") % 50 == 0).select("id")
    outcome, hotels_after, tickets_after = quality.cascade_changes(t["hotels"], t["tickets"], t["ticket_statuses"], deleted)
    got = {r.hotel_id: (r.outcome, r.n_tickets, r.n_blocking_rows) for r in outcome.collect()}
    assert got == {50: ("blocked", 1, 3), 100: ("blocked", 2, 2), 150: ("deleted", 0, 0)}
    assert sorted(r.id for r in hotels_after.collect()) == [7, 50, 100]
    assert tickets_after.count() == 4


def test_fill_defaults_numbers_in_id_order(spark):
    rows = [(i, None if i % 7 == 0 else T0) for i in range(1000, 0, -3)]
    df = spark.createDataFrame([(i, 1, d, T0, 1, 1, 1, None, "no", None, None, 1, Decimal("1.00"), None, 1)
                                for i, d in rows], SCHEMAS["tickets"]).repartition(5)
    out = quality.fill_defaults(df, "2020-12-31 00:00:00").orderBy("id").collect()
    assert [r.seq for r in out] == list(range(1, len(rows) + 1))
    assert all(r.defaulted == (r.id % 7 == 0) for r in out)
    assert all(r.ticket_issue_date == (dt.datetime(2020, 12, 31) if r.defaulted else T0) for r in out)


def test_traveller_dedup(spark):
    got = {r.id: r for r in quality.traveller_dedup(travel(spark)["travellers"]).collect()}
    assert (got[1].n_rows, got[1].n_versions, got[1].conflicting, got[1].firstname) == (2, 1, False, "Ann")
    assert got[None].n_rows == 1
