"""Recomputed alerts beside those that an alert topic retained from the same days.

A recomputed and a retained alert belong together when user and channel are equal and the
retained one arrives within ``max_delay`` after the purchase. The two tables are never joined:
both go into one timeline per user, channel and period of ``max_delay``, where the nearest
alert of the other kind decides. A partner lies in the same period or the next one, so each
alert is also shown to that neighbour. A user with very many alerts is spread over all periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.plans.reports import utc_date

DEFAULT_MAX_DELAY = dt.timedelta(hours=24)


def _partnered(recomputed: DataFrame, retained: DataFrame, max_delay: dt.timedelta) -> DataFrame:
    """Every alert of both kinds with the partners it has.

    ``sent``: a recomputed alert has a retained one; ``sent_alike``: one of the same length;
    ``due``: a retained alert has a recomputed one. ``alert`` holds the recomputed alert's columns.
    """
    delay = max(1, max_delay // dt.timedelta(microseconds=1))
    whole = F.struct(*recomputed.columns)
    kind = recomputed.select(whole.alias("alert")).schema["alert"].dataType

    def timeline(alerts: DataFrame, at: str, is_retained: bool, neighbour: int) -> DataFrame:
        us = F.unix_micros(at)
        period = F.floor(us / delay)
        # The neighbour's copy takes part as a partner only.
        shown = F.explode(F.array(F.struct(period.alias("period"), F.lit(True).alias("own")), F.struct((period + neighbour).alias("period"), F.lit(False).alias("own"))))
        alert = F.lit(None).cast(kind) if is_retained else whole
        return alerts.select("user_id", "channel", F.col("purchase_path_length").alias("length"), us.alias("us"), F.lit(is_retained).alias("is_retained"), utc_date(at).alias("day"), alert.alias("alert"), shown.alias("p")).select("*", "p.*").drop("p")

    rows = timeline(recomputed, "closed_at", False, 1).union(timeline(retained, "arrival_ts", True, -1))
    keys = ["user_id", "channel", "period"]

    def nearest(wanted: Column, *order: Column, by: tuple[str, ...] = ()) -> Column:
        return F.last(F.when(wanted, F.col("us")), ignorenulls=True).over(Window.partitionBy(*keys, *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))

    # At one instant the alert looked for comes first.
    later = (F.col("us").desc(), F.col("is_retained").desc())
    within = lambda gap: F.coalesce(gap <= delay, F.lit(False))
    return rows.select(
        "channel", "day", "own", "is_retained", "alert",
        within(nearest(F.col("is_retained"), *later) - F.col("us")).alias("sent"),
        within(nearest(F.col("is_retained"), *later, by=("length",)) - F.col("us")).alias("sent_alike"),
        within(F.col("us") - nearest(~F.col("is_retained"), F.col("us"), F.col("is_retained"))).alias("due"),
    ).where("own")


def reconcile_alerts(recomputed: DataFrame, retained: DataFrame, max_delay: dt.timedelta = DEFAULT_MAX_DELAY) -> DataFrame:
    """Per channel and UTC day, how well recomputed and retained alerts agree.

    ``recomputed`` needs ``user_id, channel, closed_at, purchase_path_length`` and
    ``retained`` the same with ``arrival_ts``. ``missing`` counts recomputed alerts without a
    retained one, ``differing`` those whose retained ones all have another length, ``extra``
    retained alerts without a recomputed one. A day without alerts of either kind has no row.
    """
    slim = recomputed.select("user_id", "channel", "closed_at", "purchase_path_length")
    return _partnered(slim, retained, max_delay).groupBy("channel", "day").agg(
        F.count_if(~F.col("is_retained")).alias("recomputed"),
        F.count_if("is_retained").alias("retained"),
        F.count_if(~F.col("is_retained") & ~F.col("sent")).alias("missing"),
        F.count_if(~F.col("is_retained") & F.col("sent") & ~F.col("sent_alike")).alias("differing"),
        F.count_if(F.col("is_retained") & ~F.col("due")).alias("extra"),
    )


def alerts_to_resend(recomputed: DataFrame, retained: DataFrame, max_delay: dt.timedelta = DEFAULT_MAX_DELAY) -> DataFrame:
    """The recomputed alerts that the topic lost (``missing``) or sent with another length only (``differing``)."""
    wrong = _partnered(recomputed, retained, max_delay).where(~F.col("is_retained") & ~F.col("sent_alike"))
    return wrong.select("alert.*", F.when(F.col("sent"), "differing").otherwise("missing").alias("reason"))
