"""Random small topics against a sequential model of the rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartpath.operators.paths import SkewPolicy
from cartpath.plans.replay import PathJob
from tests.messages import Topics

TYPES = ("VIEW_PRODUCT", "ADD_TO_CART", "REMOVE_FROM_CART", "PURCHASE")

step = st.one_of(
    st.tuples(st.just("event"), st.sampled_from(["u1", "u2"]), st.sampled_from(["APP", "WEB"]), st.sampled_from(TYPES)),
    st.tuples(st.just("config"), st.sampled_from(["APP", "WEB"]), st.integers(8, 11), st.integers(0, 4)),
    st.tuples(st.just("replay")),
)


def sequential_alerts(steps):
    """Walk the messages one at a time in arrival order, keeping per-key state."""
    rules, open_paths, next_id, out = {}, {}, {}, []
    for s in steps:
        if s[0] == "config":
            rules[s[1]] = (s[2], s[3])
        elif s[0] == "event":
            _, user, channel, etype = s
            key = (user, channel)
            open_paths.setdefault(key, []).append(etype)
            if etype == "PURCHASE":
                path = open_paths.pop(key)
                pid = next_id.get(key, 0)
                next_id[key] = pid + 1
                rule = rules.get(channel)
                if rule and rule[0] < 10 and len(path) > rule[1]:
                    counts = {t: path.count(t) for t in TYPES if path.count(t)}
                    out.append((user, channel, pid, len(path), tuple(sorted(counts.items()))))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps=st.lists(step, min_size=1, max_size=40), split=st.booleans())
def test_alerts_match_sequential_model(spark, steps, split):
    t = Topics()
    walked = []
    last_event = None
    for s in steps:
        if s[0] == "event":
            last_event = t.event(s[3], user=s[1], channel=s[2])
            walked.append(s)
        elif s[0] == "config":
            t.config(s[2], s[3], channel=s[1])
            walked.append(s)
        elif last_event is not None:
            t.replay_event(last_event)  # a replay changes nothing
    events, configs = t.frames(spark)
    policy = SkewPolicy(split_rows=3, max_split_keys=4, max_slices=20) if split else SkewPolicy()
    got = sorted(
        (r["user_id"], r["channel"], r["path_id"], r["purchase_path_length"], tuple(sorted(r["event_type_counts"].items())))
        for r in PathJob(events, configs, policy).alerts.collect()
    )
    assert got == sequential_alerts(walked)
