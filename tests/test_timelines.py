"""Reconciliation and channel assists against plain double loops, on made-up and shared rows."""

import datetime as dt
import os
from collections import Counter

import pytest

from cartpath import catalog
from cartpath.operators.parse import parse_events
from cartpath.plans.assists import cross_channel_assists
from cartpath.plans.ingest import resend_alerts
from cartpath.plans.reconciliation import alerts_to_resend, reconcile_alerts
from cartpath.sources.topics import read_event_messages, table_path
from tests.messages import at

DAY = dt.timedelta(days=1)
RECOMPUTED = "user_id string, channel string, closed_at timestamp, purchase_path_length int"


def utc_day(t):
    return (t if t.tzinfo is None else t.astimezone(dt.timezone.utc)).date()


def plain_reconciliation(recomputed, retained, delay=DAY):
    found = Counter()
    by_key = lambda rows: {k: [r for r in rows if r[:2] == k] for k in {r[:2] for r in rows}}
    sent, due = by_key(retained), by_key(recomputed)
    for user, channel, t, n in recomputed:
        near = [r[3] for r in sent.get((user, channel), []) if t <= r[2] <= t + delay]
        for name in ["recomputed"] + ([] if near else ["missing"]) + (["differing"] if near and n not in near else []):
            found[channel, utc_day(t), name] += 1
    for user, channel, t, _ in retained:
        found[channel, utc_day(t), "retained"] += 1
        found[channel, utc_day(t), "extra"] += not any(r[2] <= t <= r[2] + delay for r in due.get((user, channel), []))
    return +found


def as_counts(df):
    names = ("recomputed", "retained", "missing", "differing", "extra")
    return +Counter({(r["channel"], r["day"], n): r[n] for r in df.collect() for n in names})


def test_reconciliation_at_the_edges_of_the_delay(spark):
    day = 86400
    recomputed = [("a", "APP", at(0), 5), ("a", "APP", at(day), 6), ("b", "APP", at(10), 5), ("c", "WEB", at(7), 9), ("h", "WEB", at(5), 3)] + [("h", "WEB", at(1000 * i), i % 4) for i in range(200)]
    retained = [("a", "APP", at(day), 5), ("b", "APP", at(10 + day + 1e-3), 5), ("c", "WEB", at(7), 8), ("d", "WEB", at(9), 1), ("c", "web", at(8), 9)] + [("h", "WEB", at(1700 * i), i % 5) for i in range(90)]
    frame = lambda rows, time: spark.createDataFrame(rows, RECOMPUTED).withColumnRenamed("closed_at", time)
    naive = lambda rows: [(u, c, t.replace(tzinfo=None), n) for u, c, t, n in rows]
    got = as_counts(reconcile_alerts(frame(recomputed, "closed_at"), frame(retained, "arrival_ts")))
    assert got == plain_reconciliation(naive(recomputed), naive(retained))
    assert reconcile_alerts(frame([], "closed_at"), frame([], "arrival_ts")).count() == 0


def plain_assists(events, lookback):
    assisted, purchases = Counter(), Counter()
    users = {}
    for e in sorted(events, key=lambda e: (e[3], e[0])):
        earlier = users.setdefault(e[1], [])
        if e[4] == "PURCHASE":
            purchases[e[2]] += 1
            for channel in {c for c, t in earlier if c != e[2] and e[3] - t <= lookback}:
                assisted[e[2], channel] += 1
        else:
            earlier.append((e[2], e[3]))
    return {(*pair, n, purchases[pair[0]], n / purchases[pair[0]]) for pair, n in assisted.items()}


def test_assists_at_the_edges_of_the_lookback(spark):
    week = 7 * 86400
    view, buy = "VIEW_PRODUCT", "PURCHASE"
    rows = [(1, "u", "WEB", at(0), view), (2, "u", "APP", at(week), buy), (3, "u", "APP", at(week + 1), buy), (4, "v", "WEB", at(5), buy), (5, "v", "APP", at(5), buy),
            (6, "w", "APP", at(9), buy), (7, "w", "WEB", at(9), view), (9, "w", "POS", at(9), buy), (8, "w", "H5", at(9), "ADD_TO_CART")]
    schema = "seq long, user_id string, channel string, arrival_ts timestamp, event_type string"
    for lookback in (7 * DAY, dt.timedelta(seconds=1)):
        got = cross_channel_assists(spark.createDataFrame(rows + rows[:3], schema), lookback)
        assert {tuple(r) for r in got.collect()} == plain_assists(rows, lookback)
    assert cross_channel_assists(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_assists_of_shared_topics(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    events = parse_events(read_event_messages(spark, table_path(folder, "event_messages")))
    rows = [tuple(r) for r in events.select("seq", "user_id", "channel", "arrival_ts", "event_type").collect()]
    assert {tuple(r) for r in catalog.cross_channel_assists(spark, folder).collect()} == plain_assists(rows, 7 * DAY)
