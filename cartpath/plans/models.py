"""Learned and statistical models over paths and events.

* ``purchase_propensity``: logistic regression (Spark ML, trained with
  distributed gradient steps) that scores each open path's chance of a
  purchase in the coming days. It learns from paths that were open at
  earlier moments, whose outcome is known by now.
* ``next_event_model``: a second-order Markov model per channel, the
  probability of the next event type given the previous two in the path.
* ``alert_volume_forecast``: per channel, a least-squares fit of daily
  alerts on a linear trend plus day-of-week effects, projected a week ahead.
* ``bot_users``: users whose event rate is extreme for the population and
  who almost never buy.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpath.constants import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, VIEW_PRODUCT
from cartpath.operators.paths import PATH_KEYS, with_previous_events
from cartpath.plans.reports import utc_date
from cartpath.session import checkpoint_dir

START = "START"
PROPENSITY_FEATURES = ("views", "adds", "removes", "cart_balance", "idle", "age", "earlier_purchases")
HORIZON_DAYS = 3
SNAPSHOTS = 5


def propensity_snapshots(
    segmented: DataFrame, end: dt.datetime, horizon_days: int = HORIZON_DAYS, snapshots: int = SNAPSHOTS
) -> DataFrame:
    """Every path that was open at a moment, as it looked then.

    The moments are ``end`` and up to ``snapshots`` earlier ones, each a horizon apart.
    ``label`` is 1 when the path's purchase came within the horizon after the moment and
    null at ``end``, where that isn't known yet.
    """
    moments = F.array(*[F.lit(end - dt.timedelta(days=horizon_days * k)).cast("timestamp") for k in range(snapshots + 1)])
    seen = segmented.select(*PATH_KEYS, "event_type", "arrival_ts", "closed_at", F.explode(moments).alias("moment")).filter(
        (F.col("arrival_ts") <= F.col("moment")) & (F.col("closed_at").isNull() | (F.col("closed_at") > F.col("moment")))
    )

    def count(event_type: str):
        return F.sum((F.col("event_type") == event_type).cast("double"))

    def log_hours_since(ts):
        return F.log1p((F.unix_seconds("moment") - F.unix_seconds(ts)) / 3600.0)

    bought = F.col("closed_at") <= F.col("moment") + F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    return seen.groupBy(*PATH_KEYS, "moment").agg(
        count(VIEW_PRODUCT).alias("views"),
        count(ADD_TO_CART).alias("adds"),
        count(REMOVE_FROM_CART).alias("removes"),
        (count(ADD_TO_CART) - count(REMOVE_FROM_CART)).alias("cart_balance"),
        log_hours_since(F.max("arrival_ts")).alias("idle"),
        log_hours_since(F.min("arrival_ts")).alias("age"),
        # Paths are numbered by the purchases before them.
        F.log1p(F.col("path_id")).alias("earlier_purchases"),
        F.count("*").cast("int").alias("open_length"),
        F.when(F.col("moment") < F.lit(end).cast("timestamp"), F.coalesce(F.max(bought), F.lit(False)).cast("double")).alias("label"),
        # Split by user so that one user's paths never sit on both sides.
        (F.pmod(F.xxhash64("user_id"), F.lit(10)) < 8).alias("train"),
    )


def fit_propensity(features: DataFrame):
    assembler = VectorAssembler(inputCols=list(PROPENSITY_FEATURES), outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.001, labelCol="label")
    return Pipeline(stages=[assembler, lr]).fit(features.filter(F.col("train") & F.col("label").isNotNull()))


def purchase_propensity(segmented: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Paths open at the end of the input with the probability of a purchase within the horizon.

    The input must cover more than one horizon, as earlier open paths teach the model.
    """
    end = segmented.agg(F.max("arrival_ts")).first()[0].astimezone(dt.timezone.utc)
    checkpoint_dir(segmented.sparkSession)
    features = propensity_snapshots(segmented, end, horizon_days).checkpoint()
    scored = fit_propensity(features).transform(features.filter(F.col("label").isNull()))
    return scored.select(*PATH_KEYS, "open_length", vector_to_array(F.col("probability"))[1].alias("purchase_probability"))


def next_event_contexts(segmented: DataFrame) -> DataFrame:
    """Each event after the first of its path, with the two events before it
    in the path (``START`` when there is only one)."""
    prev = with_previous_events(segmented, depth=2)
    return prev.filter(F.col("_prev1_path") == F.col("path_id")).select(
        "channel",
        "user_id",
        F.when(F.col("_prev2_path") == F.col("path_id"), F.col("_prev2_type"))
        .otherwise(F.lit(START))
        .alias("prev_type"),
        F.col("_prev1_type").alias("current_type"),
        F.col("event_type").alias("next_type"),
    )


def fit_next_event(contexts: DataFrame) -> DataFrame:
    counts = contexts.groupBy("channel", "prev_type", "current_type", "next_type").agg(
        F.count("*").alias("transitions")
    )
    w = Window.partitionBy("channel", "prev_type", "current_type")
    return counts.withColumn("probability", F.col("transitions") / F.sum("transitions").over(w)).withColumn(
        "predicted",
        F.col("transitions") == F.max("transitions").over(w),
    )


def next_event_model(segmented: DataFrame) -> DataFrame:
    """Per channel and context (previous two types within the path), the
    probability of each next event type; ``predicted`` marks the most likely.

    """
    return fit_next_event(next_event_contexts(segmented))


FORECAST_DAYS = 7


def _forecast(daily: pd.DataFrame, first: dt.date, last: dt.date) -> pd.DataFrame:
    days = pd.date_range(first, last, freq="D")
    series = daily.set_index(pd.to_datetime(daily["day"]))["alerts"].reindex(days, fill_value=0)

    def design(t, dates):
        weekdays = [(dates.dayofweek == k).astype(float) for k in range(1, 7)]
        return np.column_stack([np.ones(len(t)), t, *weekdays])

    coef, *_ = np.linalg.lstsq(design(np.arange(len(days)), days), series.to_numpy(dtype=float), rcond=None)
    week = pd.date_range(days[-1] + pd.Timedelta(days=1), periods=FORECAST_DAYS, freq="D")
    expected = design(np.arange(len(days), len(days) + FORECAST_DAYS), week) @ coef
    return pd.DataFrame({"channel": daily["channel"].iloc[0], "day": week.date, "forecast_alerts": np.clip(expected, 0, None)})


def alert_volume_forecast(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Daily alerts per channel for the week after the last day of ``events``.

    Days of the input on which a channel raised no alert count as zero.
    """
    first, last = events.agg(F.min(utc_date("arrival_ts")), F.max(utc_date("arrival_ts"))).first()
    daily = alerts.groupBy("channel", utc_date("closed_at").alias("day")).agg(
        F.count("*").cast("double").alias("alerts")
    )
    return daily.groupBy("channel").applyInPandas(
        lambda rows: _forecast(rows, first, last), "channel string, day date, forecast_alerts double"
    )


def bot_users(
    events: DataFrame,
    rate_factor: float = 20.0,
    purchase_share_factor: float = 0.25,
    peak_per_minute: int = 30,
) -> DataFrame:
    """Users whose behaviour looks automated.

    A user is flagged when they send at least ``rate_factor`` times the
    median user's events while their share of purchases among their events
    is below ``purchase_share_factor`` times the share over all users, or
    when they send ``peak_per_minute`` or more events within one minute.
    The median and the overall share come from one aggregate over the
    per-user table.
    """
    minute = F.floor(F.unix_seconds("arrival_ts") / 60)
    per_minute = events.groupBy("user_id", minute.alias("_m")).agg(
        F.count("*").alias("_n"), F.sum((F.col("event_type") == PURCHASE).cast("int")).alias("_p")
    )
    per_user = per_minute.groupBy("user_id").agg(
        F.sum("_n").cast("long").alias("events"),
        F.sum("_p").cast("long").alias("purchases"),
        F.count("*").cast("long").alias("active_minutes"),
        F.max("_n").cast("long").alias("peak_events_per_minute"),
    )
    stats = per_user.agg(
        F.percentile_approx("events", 0.5, 10_000).alias("median"),
        (F.sum("purchases") / F.sum("events")).alias("share"),
    ).first()
    median, share = (stats["median"] or 0), (stats["share"] or 0.0)
    heavy = F.col("events") >= F.lit(rate_factor * max(median, 1))
    rarely_buys = F.col("purchases") < F.lit(purchase_share_factor * share) * F.col("events")
    flagged = (heavy & rarely_buys) | (F.col("peak_events_per_minute") >= peak_per_minute)
    return per_user.filter(flagged).withColumn(
        "events_per_active_minute", F.col("events") / F.col("active_minutes")
    )
