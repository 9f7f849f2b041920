"""How customers behave over time: visits, returning buyers, and what interest in a product leads to.

One user may send a large share of all events. Every job therefore reduces rows per user and
moment, week or partition before a user's history meets in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpath.constants import ADD_TO_CART, PURCHASE, VIEW_PRODUCT
from cartpath.operators.paths import PATH_KEYS
from cartpath.plans.reports import utc_date

DEFAULT_GAP = dt.timedelta(minutes=30)
DEFAULT_HORIZON = dt.timedelta(days=7)
DAY_US = 86_400_000_000


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _joined_visits(parts: DataFrame, by: list[str], gap: dt.timedelta) -> DataFrame:
    """Join parts of visits that are at most ``gap`` apart."""
    in_order = Window.partitionBy(*by).orderBy("started_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("started_at") - F.unix_micros("before") > _micros(gap), F.lit(True))
    numbered = parts.withColumn("before", before).withColumn("starts", starts.cast("long"))
    return numbered.withColumn("visit", F.sum("starts").over(in_order)).groupBy(*by, "visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.array_distinct(F.flatten(F.collect_list("channels"))).alias("channels"),
    ).drop("visit")


def user_visits(events: DataFrame, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Each user's activity on all channels, cut where more than ``gap`` passes in event time.

    Visits are cut within each day first. Only those parts, at most one per ``gap`` and day, are
    then ordered over a user's whole history.
    """
    moments = events.groupBy("user_id", "event_time").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
        F.collect_set("channel").alias("channels"),
    )
    by_day = moments.withColumnRenamed("event_time", "started_at").withColumn("ended_at", F.col("started_at")).withColumn("day", F.floor(F.unix_micros("started_at") / DAY_US))
    visits = _joined_visits(_joined_visits(by_day, ["user_id", "day"], gap), ["user_id"], gap)
    return visits.withColumn("channels", F.size("channels"))


def purchase_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Of the users who first bought in a week, how many bought in each week since.

    Weeks start on Monday, UTC. Weeks in which nobody of a cohort bought have a row too.
    """
    week = F.trunc(utc_date("arrival_ts"), "week")
    weeks = purchases.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    counts = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(F.count("*").alias("buyers"))
    # From here on there is one row per pair of weeks at most.
    cohorts = counts.withColumn("last_week", F.max("week").over(Window.partitionBy())).groupBy("cohort_week", "last_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "buyers"))).alias("buyers")
    )
    since = F.expr("explode(sequence(cohort_week, last_week, interval 7 days))").alias("week")
    rows = cohorts.select("cohort_week", "buyers", since)
    users = F.element_at("buyers", F.col("cohort_week"))
    buyers = F.coalesce(F.try_element_at("buyers", F.col("week")), F.lit(0))
    return rows.select(
        "cohort_week",
        F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        users.alias("cohort_users"),
        buyers.alias("buyers"),
        (buyers / users).alias("retention"),
    )


def product_path_conversion(segmented: DataFrame) -> DataFrame:
    """Per product, the paths with a view or cart add of it, and whether they ended in buying it.

    ``segmented`` are the events of ``segment`` with their ``product_id``.
    """
    shown = F.col("event_type").isin(VIEW_PRODUCT, ADD_TO_CART) & F.col("product_id").isNotNull()
    interest = segmented.where(shown).select(*PATH_KEYS, "product_id").distinct()
    bought = segmented.where(F.col("event_type") == PURCHASE).select(*PATH_KEYS, F.col("product_id").alias("bought_id"), F.lit(True).alias("closed"))
    ended = interest.join(bought, list(PATH_KEYS), "left")
    same = F.coalesce(F.col("bought_id") == F.col("product_id"), F.lit(False))
    return ended.groupBy("product_id").agg(
        F.count("*").alias("interest_paths"),
        F.count_if(same).alias("bought_paths"),
        F.count_if(F.col("closed") & ~same).alias("other_paths"),
        F.count_if(F.col("closed").isNull()).alias("open_paths"),
        (F.count_if(same) / F.count("*")).alias("conversion"),
    )


def alert_repurchase_effect(judged: DataFrame, until: dt.datetime | None, horizon: dt.timedelta = DEFAULT_HORIZON) -> DataFrame:
    """How often buyers come back to a channel within ``horizon``, after alerted and other purchases.

    ``until`` is the time up to which events are known; purchases less than ``horizon`` before
    it are left out. A path's successor is looked up by its number, so no history is sorted.
    """
    following = judged.select("user_id", "channel", (F.col("path_id") - 1).alias("path_id"), F.unix_micros("closed_at").alias("next_us"))
    end = F.unix_micros("closed_at") + _micros(horizon)
    known = judged.where(end <= F.unix_micros(F.lit(until).cast("timestamp"))).select(*PATH_KEYS, "alert", end.alias("end"))
    back = F.count_if(F.col("next_us") <= F.col("end"))
    return known.join(following, list(PATH_KEYS), "left").groupBy("channel", "alert").agg(
        F.count("*").alias("purchases"), back.alias("repurchased"), (back / F.count("*")).alias("repurchase_share")
    )


def partition_order_audit(events: DataFrame) -> DataFrame:
    """Users whose events lie in several topic partitions, where the log keeps no common order.

    ``stray_events`` are those outside the user's main partition.
    """
    parts = events.groupBy("user_id", "topic_partition").agg(F.count("*").alias("n"), F.count_if(F.col("msg_key").isNull()).alias("unkeyed"))
    users = parts.groupBy("user_id").agg(
        F.sum("n").alias("events"),
        F.count("topic_partition").cast("int").alias("partitions"),
        (F.sum("n") - F.max("n")).alias("stray_events"),
        F.sum("unkeyed").alias("unkeyed_events"),
    )
    return users.where("partitions >= 2")
