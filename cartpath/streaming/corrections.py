"""Alerts that are sent at once and corrected when a rule arrives late.

A rule counts from the moment it was published, but may reach the job much later. A closed path
is judged at once by the rules known by then. When a late rule arrives, the paths of its channel
that closed since it was published are judged again, and each changed verdict is a correction.

Verdicts are files by closing day, so a late rule reads only the days since it was published. Older
paths are out of reach of any later rule and are never read again. Every micro-batch replaces its
own files when it is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpath.operators import parse
from cartpath.operators.configs import attach_config, config_versions
from cartpath.operators.paths import PATH_KEYS
from cartpath.operators.rules import long_path
from cartpath.plans.ingest import RAW_CONFIG_SCHEMA, read_or_empty
from cartpath.plans.reports import utc_date
from cartpath.streaming.jobs import StreamLayout, run_query, start_dedupe_stream, table_stream
from cartpath.streaming.messages import land_closed_paths
from cartpath.streaming.paths_state import CLOSED_PATH_SCHEMA

REACHED_RULE_SCHEMA = f"{RAW_CONFIG_SCHEMA}, reached_at timestamp"
VERDICT_SCHEMA = (
    "user_id string, channel string, path_id long, closed_at timestamp, purchase_path_length int, first_alert boolean, "
    "first_config_seq long, alert boolean, config_seq long, notice string, step string, batch_id long, closed_day date"
)
FIRST, LATE = "1-first", "2-late"
CLOSED = (*PATH_KEYS, "closed_at", "purchase_path_length")


def rules_as_reached(rules: DataFrame) -> DataFrame:
    """Typed rules with ``valid_from`` and ``valid_to`` as the job saw them: from when a rule had
    reached it until a newer one did. A rule that came after a newer one was never in use."""
    reached = Window.partitionBy("channel").orderBy("reached_at", "valid_from", "config_seq")
    newest = F.max(F.struct("valid_from", "config_seq")).over(reached.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    used = rules.withColumn("newest", newest).where(F.col("newest.config_seq") == F.col("config_seq"))
    seen = used.withColumn("valid_to", F.lead("reached_at").over(reached))
    return seen.drop("newest", "valid_from").withColumnRenamed("reached_at", "valid_from")


def _typed_rules(raw: DataFrame) -> DataFrame:
    return parse.parse_configs(raw).join(raw.select(F.col("seq").alias("config_seq"), "reached_at"), "config_seq")


def _judge(paths: DataFrame, versions: DataFrame, alert: str, config_seq: str) -> DataFrame:
    judged = attach_config(paths, versions, "closed_at")
    verdict = long_path(F.col("history_purchase_times"), F.col("max_purchase_path_length"), F.col("purchase_path_length"))
    return judged.select(*paths.columns, F.coalesce(verdict, F.lit(False)).alias(alert), F.col("config_seq").alias(config_seq))


class _Verdicts:
    """The verdicts sent so far and the rules that have reached the job."""

    def __init__(self, spark: SparkSession, layout: StreamLayout):
        self.spark, self.path, self.rules_path = spark, f"{layout.root}/verdicts", f"{layout.root}/reached_rules"

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, VERDICT_SCHEMA)

    def write(self, rows: DataFrame, step: str, batch_id: int) -> None:
        rows.withColumn("closed_day", utc_date("closed_at")).write.mode("overwrite").partitionBy("closed_day").parquet(f"{self.path}/step={step}/batch_id={batch_id}")

    def rules(self) -> DataFrame:
        return read_or_empty(self.spark, self.rules_path, REACHED_RULE_SCHEMA)

    def judge_first(self, closed: DataFrame, batch_id: int) -> None:
        rules = _typed_rules(self.rules())
        first = _judge(closed.select(*CLOSED), rules_as_reached(rules), "first_alert", "first_config_seq")
        now = _judge(first, config_versions(rules), "alert", "config_seq")
        self.write(now.withColumn("notice", F.when(F.col("alert"), "alert")), FIRST, batch_id)

    def judge_again(self, new_rules: DataFrame, batch_id: int) -> None:
        since = parse.parse_configs(new_rules).groupBy("channel").agg(F.min("valid_from").alias("since"))
        oldest = since.agg(F.min("since")).first()[0]
        earlier = (F.col("step") == FIRST) | (F.col("batch_id") < batch_id)
        sent = self.read().where(earlier & (F.col("closed_day") >= utc_date(F.lit(oldest).cast("timestamp"))))
        latest = latest_verdicts(sent.join(since, "channel").where(F.col("closed_at") >= F.col("since")))
        before = latest.select(*CLOSED, "first_alert", "first_config_seq", F.col("alert").alias("was_alert"), F.col("config_seq").alias("was_seq"))
        now = _judge(before, config_versions(parse.parse_configs(self.rules())), "alert", "config_seq")
        changed = now.where(~F.col("config_seq").eqNullSafe(F.col("was_seq")))
        notice = F.when(F.col("alert") & ~F.col("was_alert"), "alert").when(~F.col("alert") & F.col("was_alert"), "withdrawal")
        self.write(changed.withColumn("notice", notice).drop("was_alert", "was_seq"), LATE, batch_id)


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """The last verdict on each path."""
    columns = ["closed_at", "purchase_path_length", "first_alert", "first_config_seq", "alert", "config_seq"]
    last = F.max_by(F.struct(*columns), F.struct("step", "batch_id"))
    return verdicts.groupBy(*PATH_KEYS).agg(last.alias("v")).select(*PATH_KEYS, "v.*")


def run_corrected_alert_stream(event_stream: DataFrame, rule_stream: DataFrame, layout: StreamLayout) -> None:
    """Process all that both topics hold now; call again to go on.

    ``rule_stream`` holds raw rule messages with ``reached_at``, the time when each reached the
    job (for a live topic ``current_timestamp()``). The verdicts below ``layout.root`` have a
    ``notice`` where something is to be sent: ``alert`` or ``withdrawal``.
    """
    spark = event_stream.sparkSession
    verdicts = _Verdicts(spark, layout)
    land_closed_paths(event_stream, layout)
    start_dedupe_stream(rule_stream, verdicts.rules_path, f"{layout.checkpoints}/reached_rules").awaitTermination()
    closed = table_stream(spark, layout.closed_paths, CLOSED_PATH_SCHEMA)
    if closed is not None:
        run_query(closed.writeStream.foreachBatch(verdicts.judge_first), f"{layout.checkpoints}/first_verdicts").awaitTermination()
    rules = table_stream(spark, verdicts.rules_path, REACHED_RULE_SCHEMA)
    if rules is not None:
        run_query(rules.writeStream.foreachBatch(verdicts.judge_again), f"{layout.checkpoints}/late_verdicts").awaitTermination()


def read_corrected_alerts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Paths with an alert by the first or the final verdict: ``kept``, ``withdrawn`` or ``added``."""
    rows = latest_verdicts(_Verdicts(spark, layout).read()).where("first_alert OR alert")
    outcome = F.when(~F.col("alert"), "withdrawn").when(F.col("first_alert"), "kept").otherwise("added")
    return rows.select(*CLOSED, outcome.alias("outcome"), "first_config_seq", F.col("config_seq").alias("final_config_seq"))
