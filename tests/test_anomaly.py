"""Anomaly jobs against brute-force Python on small hand-built transactions."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from cardlens.plans import anomaly
from cardlens.plans.context import CardTables

SCHEMA = "id long, date timestamp_ntz, card_id long, amount decimal(12,2), merchant_id long, zip string, mcc int"


def _made_up_rows(seed=5, n=400):
    """Invented transactions clustered around midnights so pairs cross day boundaries."""
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2019, 3, 1, 23, 58)
    for i in range(n):
        card = rnd.choice([1, 2, 3, None])
        day = rnd.choice([0, 0, 1, 5, 300])
        minute = rnd.choice([-2, -1, 0, 1, 2, 3, 30])
        when = base + dt.timedelta(days=day, minutes=minute)
        amount = Decimal(rnd.choice(["10.00", "12.50", "-5.00", "0.00", "99.99"]))
        rows.append((i, when, card, amount, rnd.choice([7, 8]), None, 5411))
    rows.append((n, dt.datetime(2018, 12, 31, 23, 59), 1, Decimal("20.00"), 9, None, 5411))  # outside the period
    rows.append((n + 1, dt.datetime(2019, 1, 1, 0, 0), 1, Decimal("21.00"), 8, None, 5411))
    return rows


def _brute_force(rows, start, end, minutes=2):
    kept = [r for r in rows if r[3] > 0 and start <= r[1] <= end]
    by_card = {}
    for r in sorted(kept, key=lambda r: (r[1], r[0])):
        by_card.setdefault(r[2], []).append(r)
    out = set()
    for seq in by_card.values():
        for prev, cur in zip(seq, seq[1:]):
            if (cur[1] - prev[1]).total_seconds() < minutes * 60 and cur[3] != prev[3] and cur[4] != prev[4]:
                out.add((cur[0], cur[2], cur[4], cur[1], prev[1], cur[3], prev[3], abs(cur[3] - prev[3])))
    return out


def test_rapid_alerts_match_brute_force(spark):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in anomaly.rapid_transactions(df).collect()}
    want = _brute_force(rows, dt.datetime(2019, 1, 1), dt.datetime(2019, 12, 31, 23, 59, 59))
    assert got == want
    assert any(r[3].date() != r[4].date() for r in want)  # some pairs cross midnight


def test_change_points_match_a_plain_walk(spark, sf001):
    t = CardTables.from_raw(spark, sf001)
    owners = {c.id: c.client_id for c in t.cards.collect()}
    weeks = defaultdict(Counter)
    for r in t.transactions.where("date IS NOT NULL").select("card_id", "date").collect():
        if r.card_id in owners:
            weeks[owners[r.card_id]][(r.date.date() - dt.date(1970, 1, 4)).days // 7] += 1
    want = []
    for client, counts in weeks.items():
        baseline, up, down = [], 0.0, 0.0
        for week in range(min(counts), max(counts) + 1):
            if len(baseline) < 26:
                baseline.append(counts[week])
                mean, deviation = statistics.fmean(baseline), max(1.0, statistics.pstdev(baseline))
                continue
            up = max(0.0, up + (counts[week] - mean) / deviation - 0.5)
            down = max(0.0, down + (mean - counts[week]) / deviation - 0.5)
            if max(up, down) > 5.000001:
                start = dt.date(1970, 1, 4) + dt.timedelta(weeks=week)
                want.append((client, start, "up" if up > 5.000001 else "down", pytest.approx(mean)))
                baseline, up, down = [], 0.0, 0.0
    got = [tuple(r) for r in anomaly.activity_change_points(t.transactions, t.cards).collect()]
    assert got == sorted(want, key=lambda r: r[:2]) and len(got) > 20
