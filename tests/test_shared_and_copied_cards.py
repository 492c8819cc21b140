"""Distant uses and shared cards: made-up rows computed by hand, and plain loops over small tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from cardlens import jobs
from cardlens.plans.card_risk import distant_card_uses, shared_card_groups
from cardlens.plans.context import CardTables

USES = "id long, date timestamp_ntz, card_id long, merchant_state string, amount string, use_chip string"


def uses(spark, rows):
    made = [(i, date and dt.datetime.fromisoformat(date), card, state, amount, chip)
            for i, date, card, state, amount, chip in rows]
    return spark.createDataFrame(made, USES)


def test_distant_uses_compare_each_use_with_the_one_before(spark):
    swipe, chip = "Swipe Transaction", " chip transaction"
    raw = uses(spark, [
        (1, "2019-01-01 23:30:00", 1, "CA", "$5.00", swipe),
        (2, "2019-01-02 00:29:59", 1, "NY", "$5.00", chip),  # over midnight, a second under an hour
        (2, "2019-01-02 00:29:59", 1, "NY", "$5.00", chip),  # repeated row
        (3, "2019-01-02 01:29:59", 1, "CA", "$5.00", swipe),  # an hour later
        (4, "2019-01-02 01:30:00", 1, " ca\t", "$5.00", swipe),  # the same state
        (5, "2019-01-02 01:31:00", 1, "TX", "$-5.00", swipe), (6, "2019-01-02 01:31:00", 1, "TX", "$5", "Online Transaction"),
        (7, "2019-01-02 01:31:00", 1, " ", "$5", swipe), (8, "2019-01-02 01:31:00", 1, None, "$5", swipe),
        (9, "2019-01-02 01:31:00", 1, "TX", None, swipe), (10, None, 1, "TX", "$5", swipe),
        (11, "2019-01-02 01:31:00", None, "TX", "$5", swipe), (12, "2019-01-02 01:32:00", 1, "Italy", "$5", swipe),
        (21, "2019-01-05 10:00:00", 2, "CA", "$5", swipe), (20, "2019-01-05 10:00:00", 2, "NY", "$5", swipe)])
    found = [(r.id, r.previous_id, r.state, r.previous_state) for r in distant_card_uses(raw).collect()]
    assert found == [(2, 1, "NY", "CA"), (12, 4, "Italy", " ca\t"), (21, 20, "CA", "NY")]
    assert distant_card_uses(raw.limit(0)).count() == 0
    with pytest.raises(ValueError):
        distant_card_uses(raw, minutes=1441)


def test_distant_uses_equal_a_loop_over_each_card(spark, odd):
    raw = spark.read.parquet(f"{odd}/transactions_data.parquet")
    amounts = {r.id: r.amount for r in CardTables.from_raw(spark, odd).transactions_with("amount").collect()}
    by_card = defaultdict(set)
    for r in raw.collect():
        place = (r.merchant_state or "").strip().lower()
        in_person = (r.use_chip or "").strip(" ").lower() in ("swipe transaction", "chip transaction")
        if r.date and r.card_id is not None and place and in_person and (amounts[r.id] or 0) > 0:
            by_card[r.card_id].add((r.date, r.id, place))
    expected = set()
    for rows in by_card.values():
        rows = sorted(rows)
        expected |= {(b[1], a[1]) for a, b in zip(rows, rows[1:])
                     if b[2] != a[2] and b[0] - a[0] < dt.timedelta(hours=1)}
    found = jobs.distant_card_uses(spark, odd).collect()
    assert expected and len(found) == len(expected) and {(r.id, r.previous_id) for r in found} == expected


def groups_by_walking(links: set[tuple[int, int]]) -> dict[int, tuple[int, int, int]]:
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    result = {}
    for start in sorted(near):
        if start not in result:
            seen, todo = {start}, [start]
            while todo:
                new = near[todo.pop()] - seen
                seen |= new
                todo += new
            result |= {c: (start, len(seen), len(near[c])) for c in seen}
    return result


def test_shared_cards_link_clients_over_long_chains(spark):
    cards = spark.createDataFrame([(i, i) for i in range(60)], "id long, client_id long")
    chain = [(i + 1, i) for i in range(40)]  # each client uses the card of the one before
    rows = chain + chain[:5] + [(3, 4), (50, 51), (52, 52), (53, None), (54, 999), (777, 55)]
    raw = spark.createDataFrame(rows, "client_id long, card_id long")
    found = {r.client_id: (r.group_id, r.group_size, r.direct_links) for r in shared_card_groups(raw, cards).collect()}
    assert found == groups_by_walking({*chain, (50, 51), (777, 55)})
    assert found[40] == (0, 41, 1) and found[777] == (55, 2, 1)
    assert shared_card_groups(raw.limit(0), cards).count() == 0


def test_shared_cards_equal_a_walk_over_the_links(spark, odd):
    owner = {r.id: r.client_id for r in CardTables.from_raw(spark, odd).cards.collect()}
    used = spark.read.parquet(f"{odd}/transactions_data.parquet").select("client_id", "card_id").collect()
    links = {(r.client_id, owner[r.card_id]) for r in used if r.card_id in owner and owner[r.card_id] != r.client_id}
    found = jobs.shared_card_groups(spark, odd).collect()
    assert len(found) == len({r.client_id for r in found})
    assert {r.client_id: (r.group_id, r.group_size, r.direct_links) for r in found} == groups_by_walking(links)
