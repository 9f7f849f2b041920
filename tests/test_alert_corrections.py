"""Alerts under rules that arrive late, on a made-up topic, against a plain loop."""

import datetime as dt
import json
import random

import pytest

from cartpath.plans.replay import PathJob
from cartpath.sources.topics import EVENT_MESSAGE_SCHEMA, read_topic_stream
from cartpath.streaming.corrections import REACHED_RULE_SCHEMA, read_corrected_alerts, run_corrected_alert_stream
from cartpath.streaming.jobs import StreamLayout
from tests.messages import Topics, at

DELAY = dt.timedelta(seconds=40)


def topics():
    draw, t = random.Random(3), Topics()
    for _ in range(260):
        channel = draw.choice(["APP", "WEB"])
        if draw.random() < 0.12:
            t.config(draw.choice([0, 0, 10]), draw.choice([1, 2, 4]), channel, same_instant=draw.random() < 0.3)
        else:
            t.event(draw.choice(["VIEW_PRODUCT", "ADD_TO_CART", "PURCHASE"]), draw.choice("abc"), channel)
    t.config(value="{broken")
    return t


def plain_outcomes(spark, t, reached):
    closed = [r for r in PathJob(*t.frames(spark)).paths.collect() if r["closed_at"]]
    rules = [(c[1].replace(tzinfo=None), c[0], reached[c[0]].replace(tzinfo=None), json.loads(c[2])) for c in t.configs if c[2] != "{broken"]
    found = set()
    for p in closed:
        verdicts = []
        for known_at in (2, 0):
            known = [r for r in rules if r[3]["channel"] == p["channel"] and r[known_at] <= p["closed_at"] and r[0] <= p["closed_at"]]
            rule = max(known, key=lambda r: r[:2], default=None)
            alert = rule is not None and rule[3]["historyPurchaseTimes"] < 10 and p["purchase_path_length"] > rule[3]["maxPurchasePathLength"]
            verdicts.append((alert, rule and rule[1]))
        (first, first_seq), (final, final_seq) = verdicts
        if first or final:
            outcome = "kept" if first and final else "withdrawn" if first else "added"
            found.add((p["user_id"], p["channel"], p["path_id"], p["closed_at"], p["purchase_path_length"], outcome, first_seq, final_seq))
    return found


@pytest.mark.parametrize("overtaking, steps", [(False, 3), (True, 1), (True, 4)])
def test_late_rules_correct_the_alerts(spark, scratch_dir, overtaking, steps):
    t, layout = topics(), StreamLayout(f"{scratch_dir}/out")
    draw = random.Random(9)
    reached = {c[0]: c[1] + (DELAY * draw.choice([0, 1, 2]) if overtaking else DELAY) for c in t.configs}
    ends = [at(-1), *(at(t.clock * i / steps) for i in range(1, steps)), at(10_000)]
    for i, (start, end) in enumerate(zip(ends, ends[1:])):
        events = [e for e in t.events if start < e[1] <= end]
        rules = [(*c, reached[c[0]]) for c in t.configs if start < reached[c[0]] <= end]
        spark.createDataFrame(events, EVENT_MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/events/slice-{i}")
        spark.createDataFrame(rules, REACHED_RULE_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/rules/slice-{i}")
        rule_stream = spark.readStream.schema(REACHED_RULE_SCHEMA).parquet(f"{scratch_dir}/rules/slice-*")
        run_corrected_alert_stream(read_topic_stream(spark, f"{scratch_dir}/events/slice-*", EVENT_MESSAGE_SCHEMA), rule_stream, layout)
    found = [tuple(r) for r in read_corrected_alerts(spark, layout).collect()]
    assert set(found) == plain_outcomes(spark, t, reached) and len(found) == len(set(found))
    assert {r[5] for r in found} == {"kept", "withdrawn", "added"}
    notices = spark.read.parquet(f"{layout.root}/verdicts").where("notice IS NOT NULL")
    balance = notices.selectExpr("sum(if(notice = 'alert', 1, -1))").first()[0]
    assert balance == sum(r[5] != "withdrawn" for r in found)
