"""Structured Streaming jobs of the purchase-path engine.

Sources are streaming DataFrames of raw topic rows (a folder of files or
Kafka, see ``cartpath.sources.topics``).  Every sink is idempotent per
micro-batch: ``foreachBatch`` writers overwrite a ``batch_id`` partition,
so a retried batch replaces its own output instead of adding to it, and
file sinks are exactly-once by their commit log.  Progress and state live
in each query's checkpoint folder, so a stopped job resumes where it left
off with its open paths intact.

Replays (a log position delivered twice) are dropped by ``seq``, at any
distance from the first delivery.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartpath.operators import parse
from cartpath.operators.configs import attach_config, config_versions
from cartpath.operators.paths import count_map
from cartpath.operators.rules import long_path
from cartpath.operators.watermarks import running_max_event_time
from cartpath.plans.ingest import RAW_CONFIG_SCHEMA, read_or_empty
from cartpath.plans.reports import utc_hour_start
from cartpath.streaming.paths_state import cut_paths_stream
from cartpath.streaming.seen_positions import first_deliveries
from cartpath.sources.topics import distinct_positions


@dataclass
class StreamLayout:
    """Folders of one streaming deployment (all on shared storage)."""

    root: str
    checkpoints: str = field(init=False)
    config_changelog: str = field(init=False)
    alerts: str = field(init=False)
    config_usage: str = field(init=False)
    alert_counts: str = field(init=False)
    quarantine: str = field(init=False)
    accepted: str = field(init=False)
    config_quarantine: str = field(init=False)
    closed_paths: str = field(init=False)
    initial_state: str = field(init=False)
    delivered: str = field(init=False)
    landed: str = field(init=False)
    messages: str = field(init=False)

    def __post_init__(self) -> None:
        r = self.root.rstrip("/")
        self.checkpoints = f"{r}/_checkpoints"
        self.config_changelog = f"{r}/config_changelog"
        self.alerts = f"{r}/alerts"
        self.config_usage = f"{r}/config_usage"
        self.alert_counts = f"{r}/alert_counts_hourly"
        self.quarantine = f"{r}/quarantine"
        self.accepted = f"{r}/accepted"
        self.config_quarantine = f"{r}/config_quarantine"
        self.closed_paths = f"{r}/closed_paths"
        self.initial_state = f"{r}/initial_state"
        self.messages = f"{r}/messages"
        self.delivered = f"{r}/delivered"
        self.landed = f"{r}/landed"


def run_query(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---- configs ------------------------------------------------------------------------------


def _append_new_configs(changelog: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        existing = read_or_empty(spark, changelog, RAW_CONFIG_SCHEMA)
        new = distinct_positions(batch.select("seq", "arrival_ts", "value")).join(
            existing.select("seq"), "seq", "left_anti"
        )
        new.write.mode("append").parquet(changelog)

    return write


def start_config_source(
    config_stream: DataFrame, layout: StreamLayout, available_now: bool = True
) -> StreamingQuery:
    """Append raw config messages to the changelog folder, skipping positions
    already there, so a restarted or repeated read adds nothing."""
    writer = config_stream.writeStream.foreachBatch(_append_new_configs(layout.config_changelog))
    return run_query(writer, f"{layout.checkpoints}/configs", available_now)


def current_versions(spark: SparkSession, changelog: str) -> DataFrame:
    """Rule versions from the changelog folder as it is now (empty if missing)."""
    raw = read_or_empty(spark, changelog, RAW_CONFIG_SCHEMA)
    return config_versions(parse.parse_configs(raw))


# ---- landed events ----------------------------------------------------------------------------

LANDED_SCHEMA = (
    "seq long, arrival_ts timestamp, value string, user_id string, channel string, event_type string, event_time timestamp, data string, reason string"
)


def start_landing(event_stream: DataFrame, layout: StreamLayout, available_now: bool = True) -> StreamingQuery:
    """Land each log position once, typed, with the ``reason`` if it is rejected.

    Only rejected messages keep their text. Streams that read this table (``read_landed_stream``) take
    ``unique=True``: they parse no message again and remember no positions.
    """
    classified = parse.classify_event_messages(first_deliveries(event_stream.select("seq", "arrival_ts", "value")))
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("value"))
    typed = classified.withColumn("value", rejected_text).select("value", "reason", *parse.PARSED_EVENT_COLUMNS)
    return run_query(typed.writeStream.format("parquet").option("path", layout.landed), f"{layout.checkpoints}/landed", available_now)


def table_stream(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """A table that an earlier step writes, as a stream; None before its first rows."""
    try:
        return spark.readStream.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_landed_stream(spark: SparkSession, layout: StreamLayout) -> DataFrame | None:
    return table_stream(spark, layout.landed, LANDED_SCHEMA)


def _classified(events: DataFrame) -> DataFrame:
    """Raw messages with typed fields and ``reason``; landed events have them already."""
    return events if "reason" in events.columns else parse.classify_event_messages(events)


# ---- alerts -----------------------------------------------------------------------------------


def overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _judge_batch(layout: StreamLayout):
    def write(closed: DataFrame, batch_id: int) -> None:
        spark = closed.sparkSession
        closed = closed.persist()
        versions = current_versions(spark, layout.config_changelog)
        judged = attach_config(closed, versions, "closed_at")
        verdict = long_path(
            F.col("history_purchase_times"), F.col("max_purchase_path_length"), F.col("purchase_path_length")
        )
        alerts = judged.filter(F.coalesce(verdict, F.lit(False))).select(
            "user_id",
            "channel",
            "path_id",
            "closed_at",
            "purchase_path_length",
            count_map(F.col("views"), F.col("adds"), F.col("removes"), F.col("purchases")).alias(
                "event_type_counts"
            ),
            "config_seq",
        ).persist()
        overwrite_batch(alerts, layout.alerts, batch_id)
        overwrite_batch(
            judged.select("config_seq").filter(F.col("config_seq").isNotNull()).distinct(),
            layout.config_usage,
            batch_id,
        )
        overwrite_batch(
            alerts.groupBy("channel", utc_hour_start("closed_at").alias("window_start")).agg(
                F.count("*").alias("alerts"),
                F.sum("purchase_path_length").cast("long").alias("alert_events"),
            ),
            layout.alert_counts,
            batch_id,
        )
        alerts.unpersist()
        closed.unpersist()

    return write


def accepted_stream(event_stream: DataFrame, unique: bool = False) -> DataFrame:
    """Accepted events of a raw event stream, replays removed unless it is ``unique`` already.

    Spark allows no second Python state behind the path cutter's, so replays are dropped by
    ``dropDuplicates`` here, which remembers every position. For a long-running stream, land the
    messages once (``start_landing``) and read that table with ``unique=True``.
    """
    accepted = _classified(event_stream).filter(F.col("reason").isNull())
    return accepted if unique else accepted.dropDuplicates(["seq"])


def start_alert_stream(
    event_stream: DataFrame,
    layout: StreamLayout,
    available_now: bool = True,
    unique: bool = False,
) -> StreamingQuery:
    """The streaming job: cut paths with keyed state, judge each closed path
    by the rule version in force at its purchase (re-read every micro-batch,
    so new rules apply without a restart), and write alerts, the versions
    each batch used and hourly alert counts, each per ``batch_id``.
    """
    closed = cut_paths_stream(accepted_stream(event_stream, unique))
    writer = closed.writeStream.outputMode("append").foreachBatch(
        _judge_batch(layout)
    )
    return run_query(writer, f"{layout.checkpoints}/alerts", available_now)


def start_closed_path_stream(
    event_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, unique: bool = False,
) -> StreamingQuery:
    """Closed paths with their counts, appended to a Parquet folder."""
    closed = cut_paths_stream(accepted_stream(event_stream, unique))
    writer = closed.writeStream.outputMode("append").format("parquet").option("path", out_path)
    return run_query(writer, checkpoint, available_now)


def read_alerts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_or_empty(
        spark,
        layout.alerts,
        "user_id string, channel string, path_id bigint, closed_at timestamp, purchase_path_length int, "
        "event_type_counts map<string,int>, config_seq bigint, batch_id bigint",
    )


def read_alert_counts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    parts = read_or_empty(
        spark,
        layout.alert_counts,
        "channel string, window_start timestamp, alerts bigint, alert_events bigint, batch_id bigint",
    )
    return parts.groupBy("channel", "window_start").agg(
        F.sum("alerts").cast("long").alias("alerts"), F.sum("alert_events").cast("long").alias("alert_events")
    )


# ---- validation and replays -----------------------------------------------------------------


def start_quarantine_stream(event_stream: DataFrame, layout: StreamLayout, available_now: bool = True, strict: bool = False, unique: bool = False) -> StreamingQuery:
    """Each rejected log position once, with its reason; strict mode fails on the first."""
    classified = _classified(event_stream if unique else first_deliveries(event_stream))
    rejected = classified.filter(F.col("reason").isNotNull()).select("seq", "arrival_ts", "reason", "value")
    if strict:
        rejected = rejected.withColumn(
            "reason", F.raise_error(F.concat(F.lit("rejected event message: "), F.col("reason")))
        )
    writer = rejected.writeStream.format("parquet").option("path", layout.quarantine)
    return run_query(writer, f"{layout.checkpoints}/quarantine", available_now)


def start_validation_stream(
    event_stream: DataFrame,
    layout: StreamLayout,
    available_now: bool = True,
    strict: bool = False,
    unique: bool = False,
) -> list[StreamingQuery]:
    """Route rejected messages to the quarantine and accepted ones onwards.

    Each log position lands once, in exactly one of the two sinks.  In
    strict mode the first rejected message fails the query.
    """
    q1 = start_quarantine_stream(event_stream, layout, available_now, strict, unique)
    accepted = accepted_stream(event_stream, unique).select(*parse.PARSED_EVENT_COLUMNS)
    q2 = run_query(
        accepted.writeStream.format("parquet").option("path", layout.accepted),
        f"{layout.checkpoints}/accepted",
        available_now,
    )
    return [q1, q2]


def start_dedupe_stream(
    event_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Pass each log position once; producer resends (new seq) all pass."""
    writer = first_deliveries(event_stream).writeStream.format("parquet").option("path", out_path)
    return run_query(writer, checkpoint, available_now)


# ---- monitors -------------------------------------------------------------------------------


def start_event_counts_hourly(
    event_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Valid events per channel, type and event-time hour.

    The aggregation has no event-time watermark, so events of any age
    count; the state is one row per channel, type and hour.  Each batch
    rewrites the full table (complete mode), which keeps the sink exact.
    """
    counts = (
        accepted_stream(event_stream)
        .groupBy("channel", "event_type", utc_hour_start("event_time").alias("window_start"))
        .agg(F.count("*").alias("events"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return run_query(writer, checkpoint, available_now)


def _late_counts_batch(out_path: str, carry_path: str, delay_ms: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carries = read_or_empty(spark, carry_path, "batch_id bigint, max_event_time timestamp")
        prior = carries.filter(F.col("batch_id") < batch_id).agg(F.max("max_event_time")).first()[0]
        events = batch.select("seq", "arrival_ts", "channel", "event_time").persist()
        rm = running_max_event_time(events)
        before = F.greatest("_max_before", F.lit(prior).cast("timestamp")) if prior else F.col("_max_before")
        watermark = F.timestamp_micros(F.unix_micros(before) - F.lit(delay_ms * 1000))
        late = F.coalesce(F.col("event_time") <= watermark, F.lit(False))
        counts = rm.groupBy("channel", utc_hour_start("arrival_ts").alias("window_start")).agg(
            F.count("*").alias("events"), F.sum(late.cast("long")).alias("late")
        )
        overwrite_batch(counts, out_path, batch_id)
        batch_max = events.agg(F.max("event_time")).first()[0]
        top = max([t for t in (prior, batch_max) if t is not None], default=None)
        overwrite_batch(
            spark.createDataFrame([(top,)], "max_event_time timestamp"), carry_path, batch_id
        )
        events.unpersist()

    return write


def start_late_event_counts(
    event_stream: DataFrame, out_path: str, carry_path: str, checkpoint: str,
    delay_ms: int = 24 * 3600 * 1000, available_now: bool = True,
) -> StreamingQuery:
    """Per channel and arrival hour, events and late events.

    An event is late when its event time is at or behind the greatest
    event time of all earlier events minus ``delay_ms``.  The maximum of all
    earlier micro-batches is kept as one small row per batch.
    """
    writer = accepted_stream(event_stream).writeStream.foreachBatch(
        _late_counts_batch(out_path, carry_path, delay_ms)
    )
    return run_query(writer, checkpoint, available_now)


def read_late_event_counts(spark: SparkSession, out_path: str) -> DataFrame:
    parts = read_or_empty(
        spark, out_path, "channel string, window_start timestamp, events bigint, late bigint, batch_id bigint"
    )
    return parts.groupBy("channel", "window_start").agg(
        F.sum("events").cast("long").alias("events"), F.sum("late").cast("long").alias("late")
    )


def read_open_path_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per-key state of a path stream, read from its checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    value_fields = state.schema["value"].dataType.fieldNames()
    v = "value.groupState" if "groupState" in value_fields else "value"
    columns = ("user_id", "channel", "next_path_id", "open_length", "open_view", "open_add", "open_remove")
    return state.select(F.inline(F.arrays_zip(*[F.col(f"{v}.{c}").alias(c) for c in columns]))).toDF(*columns)


# ---- caller logic per micro-batch ------------------------------------------------------------


def start_rule_apply_stream(
    event_stream: DataFrame,
    layout: StreamLayout,
    fn,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the caller's ``fn(events_with_rule) -> DataFrame`` on every
    micro-batch of accepted events, with the rule version in force at each
    event's arrival attached (read from the changelog as it is then).  The
    result of each batch replaces that batch's partition of ``out_path``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = current_versions(spark, layout.config_changelog)
        events = batch.select(*parse.PARSED_EVENT_COLUMNS)
        overwrite_batch(fn(attach_config(events, versions, "arrival_ts")), out_path, batch_id)

    writer = accepted_stream(event_stream).writeStream.foreachBatch(write)
    return run_query(writer, checkpoint, available_now)
