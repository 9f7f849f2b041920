"""Command-line runner for the batch alert job.

    spark-submit --py-files cartpath.zip cartpath/__main__.py \\
        --events s3://shop/event_messages/ --configs s3://shop/config_messages/ \\
        --output s3://shop/alerts_job/ [--default-rule 0,4] [--strict]

or ``python -m cartpath ...`` with a local Spark.

Reads both topic dumps (Parquet, fixed schemas), writes ``alerts`` and
``quarantine`` below ``--output``; rerunning rewrites the same tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cartpath.operators.rules import Rule
from cartpath.plans.ingest import run_alert_job
from cartpath.session import apply_recommended_conf, input_size
from cartpath.sources.topics import read_config_messages, read_event_messages


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="cartpath", description="Replay shopping events into purchase-path alerts.")
    p.add_argument("--events", required=True, help="event message dump (Parquet)")
    p.add_argument("--configs", required=True, help="config message dump (Parquet)")
    p.add_argument("--output", required=True, help="folder for the alerts and quarantine tables")
    p.add_argument("--default-rule", help="HISTORY,MAX rule for channels with no rule in force")
    p.add_argument("--strict", action="store_true", help="fail on the first rejected message")
    p.add_argument(
        "--checkpoint-dir",
        help="shared folder for intermediate tables when the session has no spark.checkpoint.dir",
    )
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    default = None
    if args.default_rule:
        history, max_len = (int(x) for x in args.default_rule.split(","))
        default = Rule(history, max_len)
    spark = SparkSession.builder.appName("cartpath-alerts").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    apply_recommended_conf(spark, input_bytes=input_size(spark, args.events))
    result = run_alert_job(
        spark,
        read_event_messages(spark, args.events),
        read_config_messages(spark, args.configs),
        args.output,
        default_rule=default,
        strict=args.strict,
    )
    print(f"alerts: {result.alerts_path}\nquarantine: {result.quarantine_path}")


if __name__ == "__main__":
    main()
