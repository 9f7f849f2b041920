"""Estimates, thresholds and models on the shared test tables, checked
against exact brute-force answers or their stated laws."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartpath import catalog
from cartpath.plans.replay import PathJob


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def closed_lengths(spark, folder):
    rows = catalog.path_length(spark, folder).select("channel", "purchase_path_length").collect()
    by_channel = defaultdict(list)
    for r in rows:
        by_channel[r[0]].append(r[1])
    return {c: sorted(v) for c, v in by_channel.items()}


def _position_ok(sorted_values, value, q, tol):
    n = len(sorted_values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target) <= tol * n for p in positions)


def test_path_length_quantiles(spark, folder, closed_lengths):
    got = catalog.approx_path_length_quantiles(spark, folder).collect()
    assert {r["channel"] for r in got} == set(closed_lengths)
    for r in got:
        values = closed_lengths[r["channel"]]
        assert r["paths"] == len(values)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert _position_ok(values, v, q, 0.01), (r["channel"], q, v)


def test_event_lag_quantiles(spark, folder):
    events = catalog.parse_events(spark, folder).select(
        "channel", ((F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / 1e6).alias("lag")
    ).collect()
    by_channel = defaultdict(list)
    for r in events:
        by_channel[r[0]].append(r[1])
    for r in catalog.approx_event_lag_quantiles(spark, folder).collect():
        values = sorted(by_channel[r["channel"]])
        assert r["events"] == len(values)
        assert _position_ok(values, r["p50_lag_s"], 0.5, 0.01)
        assert _position_ok(values, r["p99_lag_s"], 0.99, 0.01)


def test_distinct_users_within_five_percent(spark, folder):
    exact = {(r["channel"], r["day"]): r["users"] for r in catalog.conversion_funnel(spark, folder).collect()}
    got = catalog.approx_distinct_users_daily(spark, folder).collect()
    assert {(r["channel"], r["day"]) for r in got} == set(exact)
    for r in got:
        assert abs(r["approx_users"] - exact[(r["channel"], r["day"])]) <= 0.05 * exact[(r["channel"], r["day"])]


def test_heavy_users_bounds(spark, folder):
    users = Counter(r[0] for r in catalog.parse_events(spark, folder).select("user_id").collect())
    n = sum(users.values())
    got = {r["user_id"]: r["est_events"] for r in catalog.approx_heavy_users(spark, folder).collect()}
    assert {u for u, c in users.items() if c >= 0.01 * n} <= set(got)
    assert all(users[u] >= 0.005 * n and abs(c - users[u]) <= 0.005 * n for u, c in got.items())


def test_top_products_bounds(spark, folder):
    views = Counter(
        r[0]
        for r in catalog.extract_payload(spark, folder)
        .filter((F.col("event_type") == "VIEW_PRODUCT") & F.col("product_id").isNotNull())
        .select("product_id")
        .collect()
    )
    v = sum(views.values())
    got = {r["product_id"]: r["est_views"] for r in catalog.approx_top_products(spark, folder).collect()}
    assert {p for p, c in views.items() if c >= 0.005 * v} <= set(got)
    assert all(views[p] >= 0.0025 * v and abs(c - views[p]) <= 0.001 * v for p, c in got.items())


def test_threshold_budget_is_smallest(spark, folder, closed_lengths):
    for r in catalog.threshold_for_alert_budget(spark, folder).collect():
        values = closed_lengths[r["channel"]]
        def over(m, values=values):
            return sum(1 for x in values if x > m)

        m = r["threshold"]
        assert over(m) <= 0.10 * len(values)
        assert m == 0 or over(m - 1) > 0.10 * len(values)
        assert r["alert_share"] == pytest.approx(over(m) / len(values))


def test_kmeans_fixed_point(spark, folder):
    rows = catalog.path_profile_clusters(spark, folder).collect()
    paths = {
        (r["user_id"], r["channel"], r["path_id"]): r
        for r in catalog.closed_paths(spark, folder).collect()
    }
    centroids = {r["cluster"]: (r["c_view"], r["c_add"], r["c_remove"]) for r in rows}
    members = defaultdict(list)
    for r in rows:
        p = paths[(r["user_id"], r["channel"], r["path_id"])]
        n = p["purchase_path_length"]
        vec = np.array([p["views"] / n, p["adds"] / n, p["removes"] / n])
        members[r["cluster"]].append(vec)
        own = np.sum((vec - np.array(centroids[r["cluster"]])) ** 2)
        for c in centroids.values():
            assert own <= np.sum((vec - np.array(c)) ** 2) + 1e-9
    assert len(centroids) == 5
    for k, vecs in members.items():
        assert np.allclose(np.mean(vecs, axis=0), centroids[k], atol=1e-9)


def test_expected_steps_solve_the_chain(spark, folder):
    matrix = catalog.event_transition_matrix(spark, folder).collect()
    got = {(r["channel"], r["from_type"]): r["expected_steps"] for r in catalog.expected_steps_to_purchase(spark, folder).collect()}
    prob = defaultdict(dict)
    for r in matrix:
        prob[r["channel"]][(r["from_type"], r["to_type"])] = r["probability"]
    for (channel, s), e in got.items():
        if e is None:
            continue
        rhs = 1 + sum(p * (got.get((channel, t)) or 0) for (f, t), p in prob[channel].items() if f == s and t != "PURCHASE")
        assert e == pytest.approx(rhs, rel=1e-9)


def test_sample_is_reproducible_and_bounded(spark, folder):
    alerts = Counter(r["channel"] for r in catalog.purchase_path_alerts(spark, folder).collect())
    a = sorted(catalog.sample_alerts_per_channel(spark, folder).collect())
    b = sorted(catalog.sample_alerts_per_channel(spark, folder).collect())
    assert a == b
    got = Counter(r["channel"] for r in a)
    assert got == {c: min(20, n) for c, n in alerts.items()}


def test_transition_probabilities_sum_to_one(spark, folder):
    sums = defaultdict(float)
    for r in catalog.event_transition_matrix(spark, folder).collect():
        assert r["from_type"] != "PURCHASE"
        sums[(r["channel"], r["from_type"])] += r["probability"]
    assert all(s == pytest.approx(1.0) for s in sums.values())


def test_next_event_model_beats_uniform_on_held_out_users(spark, folder):
    from cartpath.plans import models

    job = PathJob.from_folder(spark, folder)
    contexts = models.next_event_contexts(job.segmented).withColumn(
        "_test", F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0
    )
    model = models.fit_next_event(contexts.filter(~F.col("_test"))).collect()
    counts = defaultdict(Counter)
    for r in model:
        counts[(r["channel"], r["prev_type"], r["current_type"])][r["next_type"]] = r["transitions"]
    types = ("VIEW_PRODUCT", "ADD_TO_CART", "REMOVE_FROM_CART", "PURCHASE")
    test = contexts.filter(F.col("_test")).collect()
    loglik = 0.0
    for r in test:
        c = counts[(r["channel"], r["prev_type"], r["current_type"])]
        total = sum(c.values())
        loglik += math.log((c[r["next_type"]] + 1) / (total + len(types)))
    assert loglik / len(test) > math.log(1 / len(types))


def test_propensity_separates_unseen_users_who_buy_from_those_who_do_not(spark, data_dir):
    import datetime as dt

    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    from cartpath.plans import models
    from cartpath.plans.replay import PathJob

    segmented = PathJob.from_folder(spark, f"{data_dir}/sf0.01").segmented
    end = segmented.agg(F.max("arrival_ts")).first()[0].astimezone(dt.timezone.utc)
    known = models.propensity_snapshots(segmented, end).cache()
    unseen = models.fit_propensity(known).transform(known.filter(~F.col("train") & F.col("label").isNotNull()))
    assert BinaryClassificationEvaluator(labelCol="label").evaluate(unseen) > 0.65
    known.unpersist()


def test_propensity_scores_are_probabilities(spark, folder):
    got = catalog.purchase_propensity_model(spark, folder).collect()
    assert got and all(0.0 <= r["purchase_probability"] <= 1.0 for r in got)


def test_forecast_covers_the_same_coming_week_for_every_channel(spark):
    import datetime as dt

    from cartpath.plans import models

    def day(n):
        return dt.datetime(2026, 3, n, 12, tzinfo=dt.timezone.utc)

    events = spark.createDataFrame([(day(2),), (day(29),)], "arrival_ts timestamp")
    alerts = spark.createDataFrame([("WEB", day(n)) for n in range(2, 30)] + [("POS", day(5))], "channel string, closed_at timestamp")
    got = models.alert_volume_forecast(alerts, events).collect()
    week = {dt.date(2026, 3, 30) + dt.timedelta(days=k) for k in range(7)}
    for channel in ("WEB", "POS"):
        assert {r["day"] for r in got if r["channel"] == channel} == week
    assert all(abs(r["forecast_alerts"] - 1) < 1e-6 for r in got if r["channel"] == "WEB")
    assert sum(r["forecast_alerts"] for r in got if r["channel"] == "POS") < 1


def test_collected_and_sorted_paths_laws(spark, folder):
    collected = catalog.collect_path_events(spark, folder).collect()
    for r in collected:
        order = [(e["arrival_ts"], e["seq"]) for e in r["events"]]
        assert order == sorted(order)
        types = [e["event_type"] for e in r["events"]]
        if r["closed_at"] is not None:
            assert types[-1] == "PURCHASE" and types.count("PURCHASE") == 1
        else:
            assert "PURCHASE" not in types
    by_key = {(r["user_id"], r["channel"], r["path_id"]): r for r in collected}
    for r in catalog.sort_path_events(spark, folder).collect():
        times = [e["event_time"] for e in r["events"]]
        assert times == sorted(times)
        other = by_key[(r["user_id"], r["channel"], r["path_id"])]
        assert sorted(e["seq"] for e in r["events"]) == sorted(e["seq"] for e in other["events"])


def test_bot_detection_flags_the_automated_user(spark):
    from cartpath.plans import models
    from tests.messages import Topics

    t = Topics()
    for u in range(30):
        t.views(3, user=f"shopper{u}")
        t.purchase(user=f"shopper{u}")
    for _ in range(200):  # made-up automated traffic, no purchase
        t.event("VIEW_PRODUCT", user="bot", same_instant=True)
    events, _ = t.frames(spark)
    from cartpath.operators.parse import parse_events

    got = [r["user_id"] for r in models.bot_users(parse_events(events)).collect()]
    assert got == ["bot"]


def test_channel_spelling_variants_match_unicode_folding(spark):
    import unicodedata

    from cartpath.operators.parse import parse_configs, parse_events
    from cartpath.plans.reports import channel_spelling_variants
    from tests.messages import Topics

    # Made-up channel spellings: case, padding, full width and a zero-width space.
    spellings = ["APP", "app", " APP ", "ＡＰＰ", "AP\u200bP", "WEB", "Web", "H5", "KIOSK"]
    t = Topics()
    for ch in spellings:
        t.event("VIEW_PRODUCT", channel=ch)
    t.config(0, 3, channel="APP")
    t.config(0, 3, channel="web")
    events, configs = t.frames(spark)
    got = {(r["canonical"], r["channel"]): (r["events"], r["rule_versions"])
           for r in channel_spelling_variants(parse_events(events), parse_configs(configs)).collect()}

    def fold(ch):
        return unicodedata.normalize("NFKC", ch).replace("\u200b", "").strip().upper()

    names = spellings + ["web"]
    groups = defaultdict(set)
    for ch in names:
        groups[fold(ch)].add(ch)
    expected = {}
    for canon, members in groups.items():
        if len(members) > 1:
            for ch in members:
                expected[(canon, ch)] = (spellings.count(ch), int(ch in ("APP", "web")))
    assert got == expected
