"""Merged clients, consistent bookings and channels on small tables. Names, phones and e-mails are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from ordermill.operators import clients
from ordermill.plans import travel
from ordermill.sources.store import TableStore
from ordermill.sources.tables import read_table


def merged(spark, rows):
    table = spark.createDataFrame(rows, "id long, phone long, email string")
    return {r.id: (r.surviving_id, r.n_ids) for r in clients.merged_ids(table).collect()}


def test_a_long_chain_of_shared_contacts_is_one_client(spark):
    chain = [(i, i // 2, f" Клиент{(i + 1) // 2}@mail.example" if i % 3 else f"клиент{(i + 1) // 2}@MAIL.example ") for i in range(2, 200)]
    random.Random(4).shuffle(chain)
    loners = [(500, None, None), (501, None, " "), (502, None, ""), (503, 77777, None), (503, 77778, None), (504, 77778, "x@mail.example")]
    got = merged(spark, chain + loners)
    assert all(got[i] == (2, 198) for i in range(2, 200))
    assert (got[500], got[501], got[502], got[503], got[504]) == ((500, 1), (501, 1), (502, 1), (503, 2), (503, 2))


def test_a_very_common_phone_costs_one_link_per_traveller(spark):
    got = merged(spark, [(i, 1, None) for i in range(3000, 0, -1)] + [(9000, 2, None)])
    assert got.pop(9000) == (9000, 1) and set(got.values()) == {(1, 3000)}


def test_tickets_follow_the_surviving_id(spark, odd_dir):
    ids = {r.id: r.surviving_id for r in travel.merge_travellers(spark, odd_dir).collect()}
    before = read_table(spark, odd_dir, "tickets").select("id", "client_id").collect()
    after = TableStore(spark).read("tickets_of_merged_clients").select("id", "client_id").collect()
    assert Counter(map(tuple, after)) == Counter((r.id, ids.get(r.client_id, r.client_id)) for r in before)
    assert any(k != v for k, v in ids.items())


def test_accepted_bookings_are_accepted_again_and_rejects_name_their_rules(spark, odd_dir, scratch):
    first = travel.accepted_bookings(spark, odd_dir)
    for name, rows in first.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
        assert 0 < rows.count() < read_table(spark, odd_dir, name).count()
        rejected = TableStore(spark).read(f"rejected_{name}")
        assert rejected.where(F.size("broken_rules") == 0).count() == 0
        assert rejected.count() + rows.count() == read_table(spark, odd_dir, name).distinct().count()
    again = travel.accepted_bookings(spark, scratch)
    assert {n: r.count() for n, r in again.items()} == {n: r.count() for n, r in first.items()}
