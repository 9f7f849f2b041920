"""Shape of the physical plans the jobs are designed around."""

from cartpath.plans.replay import PathJob
from tests.messages import Topics


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def small_job(spark) -> PathJob:
    t = Topics()
    t.config(0, 1)
    for user in ("a", "b"):
        t.views(2, user=user)
        t.purchase(user=user)
    events, configs = t.frames(spark)
    return PathJob(events, configs)


def test_flagship_shuffles_events_once_and_broadcasts_rules(spark):
    job = small_job(spark)
    plan = physical_plan(job.alerts)
    event_side = plan.split("BroadcastExchange")[0]
    assert event_side.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan
    for python_exec in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_exec not in plan


def test_flagship_parses_each_message_once(spark):
    plan = physical_plan(small_job(spark).alerts)
    event_side = plan.split("BroadcastExchange")[0]
    assert event_side.count("parseJson") == 1
