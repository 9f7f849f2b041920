"""Purchase paths kept up to date one day at a time.

The state table holds one row per user and channel: the number of the next path and the counts
of the open one. Each day's events continue it, so a day never needs the events of earlier days.

The table is bucketed by user and channel. A day's paths are shuffled to the buckets, while the
state itself, which is far larger than a day, is read and rewritten in place of its buckets
without a shuffle. Every day leaves a snapshot, from which it or a later day can be run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.operators import parse
from cartpath.operators.configs import config_versions
from cartpath.operators.paths import DEFAULT_POLICY, KEYS, SkewPolicy, segment, summarize_paths
from cartpath.operators.rules import alerts_from_judged, judge_paths
from cartpath.plans.ingest import overwrite
from cartpath.plans.reports import utc_date
from cartpath.session import new_work_dir

STATE_SCHEMA = (
    "user_id string, channel string, next_path_id bigint, open_length int, open_view int, "
    "open_add int, open_remove int, last_arrival_ts timestamp"
)
STATE_VALUES = [c.split()[0] for c in STATE_SCHEMA.split(", ")][len(KEYS):]
KEYS_PER_BUCKET = 2_000_000


def increment_paths(state: DataFrame, paths: DataFrame) -> DataFrame:
    """A day's own ``paths`` numbered and counted as part of the whole history.

    The first path of a key continues its open path, so it adds the open counts of ``state``.
    """
    prior = state.select(*KEYS, F.struct(*STATE_VALUES).alias("_s"))
    joined = paths.join(prior, list(KEYS), "left")

    def continued(column: str, open_count: str) -> F.Column:
        carried = F.when(F.col("path_id") == 0, F.col(f"_s.{open_count}"))
        return (F.col(column) + F.coalesce(carried, F.lit(0))).cast("int").alias(column)

    return joined.select(
        *KEYS,
        (F.col("path_id") + F.coalesce("_s.next_path_id", F.lit(0))).alias("path_id"),
        continued("purchase_path_length", "open_length"),
        continued("views", "open_view"),
        continued("adds", "open_add"),
        continued("removes", "open_remove"),
        "purchases", "opened_at", "closed_at", "last_arrival_ts",
    )


def merge_state(state: DataFrame, paths: DataFrame) -> DataFrame:
    """The state after a day, from the one before it and the day's ``increment_paths``."""
    last = F.max_by(F.struct("path_id", "purchases", "purchase_path_length", "views", "adds", "removes"), "path_id")
    ends = paths.groupBy(*KEYS).agg(last.alias("p"), F.max("last_arrival_ts").alias("last_arrival_ts"))

    def open_count(column: str, name: str) -> F.Column:
        return F.when(F.col("p.purchases") > 0, 0).otherwise(F.col(f"p.{column}")).cast("int").alias(name)

    new = F.struct(
        (F.col("p.path_id") + F.col("p.purchases")).cast("long").alias("next_path_id"),
        open_count("purchase_path_length", "open_length"),
        open_count("views", "open_view"),
        open_count("adds", "open_add"),
        open_count("removes", "open_remove"),
        "last_arrival_ts",
    )
    old = state.select(*KEYS, F.struct(*STATE_VALUES).alias("_old"))
    both = old.join(ends.select(*KEYS, new.alias("_new")), list(KEYS), "full_outer")
    return both.select(*KEYS, F.coalesce("_new", "_old").alias("_s")).select(*KEYS, "_s.*")


def _snapshots(spark: SparkSession, state_root: str) -> tuple[int | None, list[dt.date]]:
    """The bucket count of the state table and the days after which it has a whole snapshot."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, "buckets=*/after=*/_SUCCESS")) or []
    folders = [status.getPath().getParent() for status in found]
    buckets = next((int(f.getParent().getName().removeprefix("buckets=")) for f in folders), None)
    return buckets, sorted(dt.date.fromisoformat(f.getName().removeprefix("after=")) for f in folders)


class _StateTables:
    """Snapshots as bucketed tables. Only their catalog entries are dropped; the files stay."""

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark, self.root, self.buckets, self.names = spark, root, buckets, []

    def path(self, day: dt.date) -> str:
        return f"{self.root}/buckets={self.buckets}/after={day.isoformat()}"

    def _name(self) -> str:
        self.names.append(f"open_path_state_{uuid.uuid4().hex}")
        return self.names[-1]

    def read(self, day: dt.date) -> DataFrame:
        name, location = self._name(), self.path(day).replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({STATE_SCHEMA}) USING parquet CLUSTERED BY ({', '.join(KEYS)}) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        return self.spark.table(name)

    def write(self, state: DataFrame, day: dt.date) -> DataFrame:
        name = self._name()
        state.write.mode("overwrite").option("path", self.path(day)).bucketBy(self.buckets, *KEYS).saveAsTable(name)
        return self.spark.table(name)

    def forget(self) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def run_daily_merge(
    spark: SparkSession,
    event_messages: DataFrame,
    config_messages: DataFrame,
    state_root: str,
    alerts_path: str,
    days: list[dt.date] | None = None,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> str | None:
    """Process event messages one UTC arrival day at a time, in date order.

    Messages are parsed once, into files by day. The state after a day is the snapshot
    ``{state_root}/buckets=N/after=YYYY-MM-DD``, made from the latest earlier one, and the day's
    alerts replace the ``arrival_day`` partition of the alerts table, so rerunning a day gives
    the same snapshot and the same alerts. The first run fixes the number of buckets by the
    number of users and channels. Returns the last snapshot's path, None if there was no day.
    """
    landed = new_work_dir(spark, "events-by-day")
    rows = parse.accepted_event_rows(event_messages).select("seq", "arrival_ts", *KEYS, "event_type")
    rows.withColumn("day", utc_date("arrival_ts")).write.partitionBy("day").parquet(landed)
    events = spark.read.schema("seq long, arrival_ts timestamp, user_id string, channel string, event_type string, day date").parquet(landed)
    counts = {r["day"]: r["n"] for r in events.groupBy("day").agg(F.count("*").alias("n")).collect()}
    days = sorted(counts) if days is None else sorted(days)
    if not days:
        return None
    buckets, earlier = _snapshots(spark, state_root)
    if buckets is None:
        keys = events.agg(F.approx_count_distinct(F.struct(*KEYS))).first()[0]
        buckets = max(spark.sparkContext.defaultParallelism, -(-keys // KEYS_PER_BUCKET))
    versions = config_versions(parse.parse_configs(config_messages))
    version_rows = versions.count()
    tables = _StateTables(spark, state_root, buckets)
    earlier = [d for d in earlier if d < days[0]]
    try:
        state = tables.read(earlier[-1]) if earlier else spark.createDataFrame([], STATE_SCHEMA)
        for day in days:
            own = segment(events.where(F.col("day") == F.lit(day)).drop("day"), policy, total_rows=counts.get(day, 0))
            # The day's paths feed both tables; keep them for the second.
            paths = increment_paths(state, summarize_paths(own)).persist()
            alerts = alerts_from_judged(judge_paths(paths, versions, version_rows=version_rows))
            state = tables.write(merge_state(state, paths), day)
            overwrite(alerts.withColumn("arrival_day", F.lit(day)), alerts_path, "arrival_day")
            paths.unpersist()
    finally:
        tables.forget()
    return tables.path(days[-1])
