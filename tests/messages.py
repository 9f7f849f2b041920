"""Builders for small topic tables.  All ids and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from cartpath.sources.topics import CONFIG_MESSAGE_SCHEMA, EVENT_MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def event_json(user="u1", channel="APP", etype="VIEW_PRODUCT", etime="2026-03-02_00:00:00",
               data=None, **extra) -> str:
    body = {"userId": user, "channel": channel, "eventType": etype, "eventTime": etime,
            "data": {"productId": 1} if data is None else data}
    body.update(extra)
    return json.dumps(body, separators=(",", ":"))


def config_json(channel="APP", history=0, max_len=3, register="2026-01-01") -> str:
    return json.dumps(
        {"channel": channel, "registerDate": register, "historyPurchaseTimes": history,
         "maxPurchasePathLength": max_len},
        separators=(",", ":"),
    )


class Topics:
    """Accumulates event and config messages in arrival order, one second apart."""

    def __init__(self):
        self.events: list[tuple] = []
        self.configs: list[tuple] = []
        self.seq = 0
        self.clock = 0.0

    def _next(self, same_instant: bool) -> tuple[int, dt.datetime]:
        self.seq += 1
        if not same_instant:
            self.clock += 1
        return self.seq, at(self.clock)

    def event(self, etype="VIEW_PRODUCT", user="u1", channel="APP", same_instant=False, value=None, **kw):
        seq, ts = self._next(same_instant)
        text = value if value is not None else event_json(user, channel, etype, **kw)
        self.events.append((seq, ts, 0, user, text))
        return seq

    def views(self, n, **kw):
        for _ in range(n):
            self.event("VIEW_PRODUCT", **kw)

    def purchase(self, **kw):
        return self.event("PURCHASE", **kw)

    def config(self, history=0, max_len=3, channel="APP", same_instant=False, value=None):
        seq, ts = self._next(same_instant)
        self.configs.append((seq, ts, value if value is not None else config_json(channel, history, max_len)))
        return seq

    def replay_event(self, seq):
        row = next(r for r in self.events if r[0] == seq)
        self.events.append(row)

    def frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return (
            spark.createDataFrame(self.events, EVENT_MESSAGE_SCHEMA),
            spark.createDataFrame(self.configs, CONFIG_MESSAGE_SCHEMA),
        )
