"""Batch replay of the purchase-path job: raw topics in, paths and alerts out.

``PathJob`` wires the operators together once, lazily, so every report
that needs paths shares one plan:

    event messages -> classify -> accepted rows (narrow)
        -> segment (one shuffle on user, channel, slice) -> per-path counts
        -> as-of join with the broadcast rule changelog -> rule -> alerts

The classified rows keep only the columns the path jobs and the quarantine
use.  When the input is large enough for hot keys to be split, they are
first written as a Parquet table below the shared checkpoint folder:
splitting and the quarantine read them more than once, and the raw JSON
should be parsed only once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.operators import parse
from cartpath.operators.configs import config_versions
from cartpath.operators.paths import DEFAULT_POLICY, SkewPolicy, segment, summarize_paths
from cartpath.operators.rules import alerts_from_judged, judge_paths
from cartpath.session import new_work_dir
from cartpath.sources.topics import read_config_messages, read_event_messages, table_path

PATH_EVENT_COLUMNS = ("seq", "arrival_ts", "user_id", "channel", "event_type", "event_time")
PAYLOAD_COLUMNS = ("product_id", "price", "amount")


class PathJob:
    """Paths, rule versions and alerts over one set of event and config messages.

    ``event_messages`` and ``config_messages`` are raw topic rows (see
    ``cartpath.sources.topics``).  ``message_rows`` is the raw event row
    count if known (a Parquet count reads only file footers); it decides
    whether hot keys may need splitting.
    """

    def __init__(
        self,
        event_messages: DataFrame,
        config_messages: DataFrame | None = None,
        policy: SkewPolicy = DEFAULT_POLICY,
        message_rows: int | None = None,
        with_payload: bool = False,
    ):
        self.event_messages = event_messages
        self.config_messages = config_messages
        self.policy = policy
        self._message_rows = message_rows
        self.with_payload = with_payload

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        policy: SkewPolicy = DEFAULT_POLICY,
        with_payload: bool = False,
    ) -> "PathJob":
        """Read ``event_messages`` and ``config_messages`` dumps from a folder."""
        events = read_event_messages(spark, table_path(folder, "event_messages"))
        configs = read_config_messages(spark, table_path(folder, "config_messages"))
        return cls(events, configs, policy, with_payload=with_payload)

    @property
    def spark(self) -> SparkSession:
        return self.event_messages.sparkSession

    @cached_property
    def message_rows(self) -> int:
        if self._message_rows is None:
            return self.event_messages.count()
        return self._message_rows

    @cached_property
    def classified_events(self) -> DataFrame:
        return parse.classify_event_messages(self.event_messages)

    @cached_property
    def classified_configs(self) -> DataFrame:
        return parse.classify_config_messages(self.config_messages)

    @cached_property
    def classified_narrow(self) -> DataFrame:
        """Every event message once parsed: the path columns, ``reason``, and
        the message text kept only for rejected messages (for the quarantine).

        On large inputs this is landed as a compressed columnar table in the
        shared folder, so that the raw JSON is parsed once even though the
        path jobs (hot-key statistics, slices) and the quarantine all read it.
        """
        cols = PATH_EVENT_COLUMNS + (PAYLOAD_COLUMNS if self.with_payload else ())
        narrow = self.classified_events.select(
            *cols,
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        )
        if self.message_rows > self.policy.split_rows:
            path = new_work_dir(self.spark, "classified-events")
            narrow.write.parquet(path)
            narrow = self.spark.read.parquet(path)
        return narrow

    @cached_property
    def event_rows(self) -> DataFrame:
        """Accepted events, narrow, replays still present."""
        cols = PATH_EVENT_COLUMNS + (PAYLOAD_COLUMNS if self.with_payload else ())
        return self.classified_narrow.filter(F.col("reason").isNull()).select(*cols)

    @cached_property
    def rejected_events(self) -> DataFrame:
        """Quarantine rows of the event topic, once per log position."""
        return parse.rejected_messages(self.classified_narrow, "event")

    @cached_property
    def events(self) -> DataFrame:
        """Typed events, one row per distinct seq (``parse_events`` columns)."""
        return parse.parse_events(self.event_messages)

    @cached_property
    def segmented(self) -> DataFrame:
        """Every valid event (replays removed) with path_id and closed_at."""
        return segment(self.event_rows, self.policy, total_rows=self.message_rows)

    @cached_property
    def paths(self) -> DataFrame:
        """One row per path, open or closed, with counts and timing."""
        return summarize_paths(self.segmented)

    @cached_property
    def configs(self) -> DataFrame:
        return parse.parse_configs(self.config_messages)

    @cached_property
    def versions(self) -> DataFrame:
        return config_versions(self.configs)

    @cached_property
    def version_rows(self) -> int:
        """Upper bound on the rule versions: the config message count."""
        return self.config_messages.count()

    @cached_property
    def judged(self) -> DataFrame:
        """Closed paths with the version in force at closed_at and ``alert``."""
        return judge_paths(self.paths, self.versions, version_rows=self.version_rows)

    @cached_property
    def alerts(self) -> DataFrame:
        return alerts_from_judged(self.judged)
