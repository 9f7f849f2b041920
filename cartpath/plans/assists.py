"""On which other channels users looked around before they bought.

Time is cut into periods as long as the lookback. Of a user's earlier events on a channel,
only two can matter to a purchase: the first one in its own period and the last one in the
period before. So events shrink to one row per user, channel and period before they meet the
purchases, and even a very active user's purchases meet few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.constants import PURCHASE
from cartpath.sources.topics import distinct_positions

DEFAULT_LOOKBACK = dt.timedelta(days=7)


def cross_channel_assists(events: DataFrame, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Per pair of channels, the purchases on one that an event on the other came before.

    ``events`` are accepted events, replays included. An event other than a purchase assists
    when it is earlier in arrival order and at most ``lookback`` old. ``purchases`` counts all
    purchases on ``purchase_channel``. Pairs without an assisted purchase have no row.
    """
    length = max(1, lookback // dt.timedelta(microseconds=1))
    placed = events.select("user_id", "channel", "event_type", "seq", F.unix_micros("arrival_ts").alias("us")).withColumn("period", F.floor(F.col("us") / length))
    bought = distinct_positions(placed.where(F.col("event_type") == PURCHASE))
    order = F.struct("us", "seq")
    looks = placed.where(F.col("event_type") != PURCHASE).groupBy("user_id", "channel", "period").agg(F.min(order).alias("first"), F.max("us").alias("last"))
    nothing = F.lit(None)
    either = looks.select("user_id", "channel", "period", "first", nothing.cast("long").alias("last")).union(
        looks.select("user_id", "channel", F.col("period") + 1, nothing.cast("struct<us:bigint,seq:bigint>"), "last")
    )
    seen = either.groupBy("user_id", F.col("channel").alias("assist_channel"), "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    helped = F.coalesce(F.col("first") < order, F.lit(False)) | F.coalesce(F.col("last") >= F.col("us") - length, F.lit(False))
    assisted = (
        bought.join(seen, ["user_id", "period"]).where(F.col("channel") != F.col("assist_channel")).where(helped)
        .groupBy("channel", "assist_channel").agg(F.count("*").alias("assisted"))
    )
    totals = bought.groupBy("channel").agg(F.count("*").alias("purchases"))
    return assisted.join(totals, "channel").select(F.col("channel").alias("purchase_channel"), "assist_channel", "assisted", "purchases", (F.col("assisted") / F.col("purchases")).alias("assist_share"))
