"""Path cutting and judging on small made-up topics, case by case."""

import pytest
from pyspark.sql import functions as F

from cartpath.operators.paths import SkewPolicy
from cartpath.operators.rules import Rule, alerts_from_judged, with_default_rule
from cartpath.plans.replay import PathJob
from tests.messages import Topics


def alerts(spark, topics: Topics, policy=None, default: Rule | None = None):
    events, configs = topics.frames(spark)
    job = PathJob(events, configs, policy or SkewPolicy())
    judged = job.judged if default is None else with_default_rule(job.judged, default)
    rows = alerts_from_judged(judged).collect()
    return sorted(
        (r["user_id"], r["channel"], r["path_id"], r["purchase_path_length"], dict(r["event_type_counts"]))
        for r in rows
    )


def lengths(rows):
    return [r[3] for r in rows]


def base(history=0, max_len=3) -> Topics:
    t = Topics()
    t.config(history, max_len)
    return t


def test_at_threshold_no_alert(spark):
    t = base()
    t.views(2)
    t.purchase()
    assert alerts(spark, t) == []


def test_over_threshold(spark):
    t = base()
    t.views(3)
    t.purchase()
    assert alerts(spark, t) == [("u1", "APP", 0, 4, {"PURCHASE": 1, "VIEW_PRODUCT": 3})]


def test_all_four_types(spark):
    t = base()
    for et in ("VIEW_PRODUCT", "ADD_TO_CART", "REMOVE_FROM_CART", "PURCHASE"):
        t.event(et)
    got = alerts(spark, t)
    assert got[0][4] == {"ADD_TO_CART": 1, "PURCHASE": 1, "REMOVE_FROM_CART": 1, "VIEW_PRODUCT": 1}


def test_purchase_alone(spark):
    t = base(0, 0)
    t.purchase()
    t.purchase()
    assert [(r[2], r[3]) for r in alerts(spark, t)] == [(0, 1), (1, 1)]


def test_short_path_still_resets(spark):
    t = base()
    t.views(1)
    t.purchase()
    t.views(2)
    t.purchase()
    assert alerts(spark, t) == []


def test_channels_are_separate(spark):
    t = base()
    t.views(2)
    t.purchase(channel="WEB")
    t.views(1)
    t.purchase()
    got = alerts(spark, t)
    assert [(r[1], r[3]) for r in got] == [("APP", 4)]


def test_users_are_separate(spark):
    t = base()
    t.views(3)
    t.purchase(user="u2")
    assert alerts(spark, t) == []


def test_history_limit_mutes(spark):
    t = base(9, 3)
    t.views(3)
    t.purchase()
    t.config(10, 3)
    t.views(3)
    t.purchase()
    assert [r[2] for r in alerts(spark, t)] == [0]


def test_history_is_not_per_user(spark):
    t = base()
    for _ in range(12):
        t.views(3)
        t.purchase()
    assert len(alerts(spark, t)) == 12


def test_threshold_raised_mid_path(spark):
    t = base()
    t.views(3)
    t.config(0, 5)
    t.purchase()
    assert alerts(spark, t) == []


def test_threshold_lowered_mid_path(spark):
    t = base()
    t.views(1)
    t.config(0, 1)
    t.purchase()
    assert lengths(alerts(spark, t)) == [2]


def test_no_rejudging(spark):
    t = base()
    t.views(1)
    t.purchase()
    t.config(0, 1)
    assert alerts(spark, t) == []


def test_config_at_the_same_instant_counts(spark):
    t = base()
    t.views(1)
    t.config(0, 1)
    t.purchase(same_instant=True)
    assert lengths(alerts(spark, t)) == [2]


def test_no_config_no_alert_but_path_resets(spark):
    t = Topics()
    t.views(3, channel="WEB")
    t.purchase(channel="WEB")
    t.config(0, 1, channel="WEB")
    t.views(1, channel="WEB")
    t.purchase(channel="WEB")
    assert [(r[2], r[3]) for r in alerts(spark, t)] == [(1, 2)]


def test_default_rule(spark):
    t = Topics()
    t.views(3, channel="WEB")
    t.purchase(channel="WEB")
    got = alerts(spark, t, default=Rule(0, 3))
    assert [(r[1], r[3]) for r in got] == [("WEB", 4)]


def test_resends_count_and_replays_do_not(spark):
    t = base()
    v = t.event("VIEW_PRODUCT")
    t.replay_event(v)
    t.replay_event(v)
    t.views(2)  # same text under new positions: resends
    t.purchase()
    assert lengths(alerts(spark, t)) == [4]


def test_event_times_do_not_matter(spark):
    t = base()
    times = ["2026-03-05_00:00:00", "2026-03-04_00:00:00", "2026-03-03_00:00:00", "2026-03-02_00:00:00"]
    for et, etime in zip(("VIEW_PRODUCT", "ADD_TO_CART", "REMOVE_FROM_CART", "PURCHASE"), times):
        t.event(et, etime=etime)
    assert lengths(alerts(spark, t)) == [4]


def test_open_path_never_alerts_and_is_kept(spark):
    t = base()
    for et in ("VIEW_PRODUCT", "ADD_TO_CART", "REMOVE_FROM_CART", "VIEW_PRODUCT", "VIEW_PRODUCT"):
        t.event(et)
    events, configs = t.frames(spark)
    job = PathJob(events, configs)
    assert alerts(spark, t) == []
    open_paths = job.paths.filter(F.col("closed_at").isNull()).collect()
    assert [(r["path_id"], r["purchase_path_length"]) for r in open_paths] == [(0, 5)]


def test_rejected_messages_never_count(spark):
    t = base()
    t.views(2)
    t.event("purchase")  # wrong spelling: rejected
    t.event("VIEW_PRODUCT", value='{"userId":"u1","channel":"APP"')  # cut off
    t.purchase()
    assert alerts(spark, t) == []


def hot_topics(users=3, per_user=40) -> Topics:
    """One user with most of the traffic, purchases sprinkled in, several channels."""
    t = base(0, 2)
    t.config(0, 1, channel="WEB")
    for i in range(per_user * 5):
        t.event(["VIEW_PRODUCT", "ADD_TO_CART", "VIEW_PRODUCT", "REMOVE_FROM_CART"][i % 4], user="hot")
        if i % 37 == 36:
            t.purchase(user="hot")
        if i % 50 == 0:
            t.replay_event(t.seq)
    for u in range(users):
        for i in range(per_user):
            t.event("VIEW_PRODUCT", user=f"u{u}", channel="WEB" if i % 2 else "APP")
            if i % 7 == 6:
                t.purchase(user=f"u{u}", channel="WEB" if i % 2 else "APP")
    return t


@pytest.mark.parametrize("split_rows", [5, 17, 60])
def test_split_hot_keys_give_same_paths(spark, split_rows):
    t = hot_topics()
    events, configs = t.frames(spark)
    plain = PathJob(events, configs, SkewPolicy(split_rows=10**9))
    split = PathJob(events, configs, SkewPolicy(split_rows=split_rows, max_split_keys=3, max_slices=50))
    cols = ["seq", "user_id", "channel", "path_id", "closed_at"]
    assert sorted(split.segmented.select(*cols).collect()) == sorted(plain.segmented.select(*cols).collect())
    assert split.segmented.filter(F.col("split_key")).count() > 0
    assert sorted(split.alerts.collect()) == sorted(plain.alerts.collect())
    from cartpath.operators.paths import out_of_order_events, transitions

    assert sorted(transitions(split.segmented).collect()) == sorted(transitions(plain.segmented).collect())
    assert sorted(out_of_order_events(split.segmented).collect()) == sorted(
        out_of_order_events(plain.segmented).collect()
    )


def test_split_on_shared_tables_matches_unsplit(spark, data_dir):
    import os

    folder = os.path.join(data_dir, "sf0.01")
    plain = PathJob.from_folder(spark, folder, policy=SkewPolicy(split_rows=10**9))
    split = PathJob.from_folder(spark, folder, policy=SkewPolicy(split_rows=400, max_split_keys=50, max_slices=400))
    assert split.segmented.filter(F.col("split_key")).limit(1).count() == 1
    cols = ["seq", "user_id", "channel", "path_id", "closed_at"]
    assert sorted(split.segmented.select(*cols).collect()) == sorted(plain.segmented.select(*cols).collect())
    assert sorted(split.alerts.collect()) == sorted(plain.alerts.collect())


@pytest.mark.parametrize("split_rows", [5, 60])
def test_next_event_contexts_cross_slices_exactly(spark, split_rows):
    from cartpath.plans.models import next_event_contexts

    t = hot_topics()
    events, configs = t.frames(spark)
    plain = PathJob(events, configs, SkewPolicy(split_rows=10**9))
    split = PathJob(events, configs, SkewPolicy(split_rows=split_rows, max_split_keys=3, max_slices=50))
    assert sorted(next_event_contexts(split.segmented).collect()) == sorted(
        next_event_contexts(plain.segmented).collect()
    )


def burst_topics(events=2000) -> Topics:
    """One user's events all arrive within one second, most of them at one instant."""
    t = base(0, 2)
    for i in range(events):
        t.event("PURCHASE" if i % 611 == 610 else "VIEW_PRODUCT", user="hot", same_instant=i % 400 != 1)
    first = t.events[0][1]
    t.events = [(seq, first + (ts - first) / 1000, *rest) for seq, ts, *rest in t.events]
    return t


def test_burst_is_cut_into_even_slices(spark):
    events, configs = burst_topics().frames(spark)
    plain = PathJob(events, configs, SkewPolicy(split_rows=10**9))
    split = PathJob(events, configs, SkewPolicy(split_rows=150))
    sizes = [r["count"] for r in split.segmented.groupBy("slice").count().collect()]
    assert len(sizes) >= 10 and max(sizes) <= 300
    cols = ["seq", "path_id", "closed_at"]
    assert sorted(split.segmented.select(*cols).collect()) == sorted(plain.segmented.select(*cols).collect())


@pytest.mark.parametrize("split_rows", [70, 10**9])
def test_path_pieces_join_to_whole_paths(spark, split_rows):
    from cartpath.operators.paths import collect_path_events, path_event_pieces

    for topics in (burst_topics(), hot_topics()):
        events, configs = topics.frames(spark)
        segmented = PathJob(events, configs, SkewPolicy(split_rows=split_rows)).segmented
        whole = {tuple(r[:3]): [e["seq"] for e in r["events"]] for r in collect_path_events(segmented).collect()}
        pieces = {tuple(r[:4]): [e["seq"] for e in r["events"]] for r in path_event_pieces(segmented, 16).collect()}
        assert pieces == {(*path, i // 16): seqs[i : i + 16] for path, seqs in whole.items() for i in range(0, len(seqs), 16)}
