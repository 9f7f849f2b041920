"""Rule-based quality filter as a short-circuit cascade, with DataFrame functions only.

Every document gets basic counts. Documents that pass the base limits then meet a
cascade of rules. Each rule's cost and share of rejections are measured on a small
sample, and rules run in order of rejections per cost, so most bad documents leave
after one cheap rule. The order changes the work and never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm.tables import one_value, read_table

SAMPLE_ROWS = 2_000
SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """``broken`` is a SQL condition over ``text`` and the counts of ``text_counts``."""

    name: str
    broken: str


RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * regexp_count(text, '\\\\S[^\\\\n]*(\\\\n|$)')"),
    Rule("capitals", "regexp_count(text, '\\\\p{Lu}') > 0.5 * regexp_count(text, '\\\\p{L}')"),
    Rule("few_letters", "regexp_count(text, '\\\\p{L}') < 0.5 * word_chars"),
    Rule("cut_lines", "regexp_count(text, '(\\\\.\\\\.\\\\.|\\u2026)\\\\s*(\\\\n|$)') > 0.3 * regexp_count(text, '\\\\S[^\\\\n]*(\\\\n|$)')"),
)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the basic counts of each row; a null text counts as empty.

    ``n_repeat_words`` is the number of words inside 3-word windows that the text
    holds at least twice. All work happens within the row, without a shuffle.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = text.select("*", one_value("words", F.filter(F.split("text", SPACE), lambda w: w != "")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    triples = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.concat_ws(" ", w, F.get("words", i + 1), F.get("words", i + 2)).alias("key"), i.alias("at")),
    )
    counted = words.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), one_value("lines", F.struct(lines.alias("all"), F.sort_array(triples).alias("triples"))),
    )
    again = F.filter(
        "lines.triples",
        lambda t, i: (t["key"] == F.get("lines.triples", i - 1)["key"]) | (t["key"] == F.get("lines.triples", i + 1)["key"]),
    )
    starts = counted.select(
        "doc_id", "text", "n_words", "word_chars", "n_symbols", (F.size("lines.all") - F.size(F.array_distinct("lines.all"))).cast("long").alias("n_dup_lines"),
        one_value("starts", F.sort_array(F.transform(again, lambda t: t["at"]))),
    )
    covered = F.transform("starts", lambda p, i: F.least(F.lit(3), p - F.coalesce(F.get("starts", i - 1), F.lit(-3))))
    return starts.select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"))


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejections per second of work on a random sample of about ``sample_rows``."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = text_counts(docs.sample(share, seed=7)).cache()
    rows = sample.count()
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rule.broken))).first()[0]
        gain[rule] = (rejected + 1) / (rows + 2) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=gain.get, reverse=True)


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``docs(doc_id, text)``.

    ``base_failed``: under 50 words, or over half of them in repeated 3-word windows.
    ``kept``: passes that and every rule. Repeated rows and null ids are judged as rows.
    """
    verdict = F.lit(True)
    for rule in reversed(cascade_order(docs, rules)):
        verdict = F.when(F.expr(rule.broken), False).otherwise(verdict)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_counts(docs).withColumn("base_failed", failed).withColumn("kept", F.when(F.col("base_failed"), False).otherwise(verdict)).drop("text")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_verdicts(read_table(spark, folder, "documents"))
