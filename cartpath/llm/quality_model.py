"""Quality classifier as a sparse ensemble of readable rules.

Every text is summed up in a few statistics. Shallow random trees over them, fitted to
labelled rows, give candidate rules: each path from a root is a conjunction of limits.
A lasso logistic regression keeps the few rules that matter and weighs them. The result
is compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm.hashing import PrefixHash, mix, text_blocks
from cartpath.llm.language import held_out
from cartpath.llm.tables import read_table
from cartpath.session import checkpoint_dir

TRAINING_ROWS = 20_000
STATISTICS = ("n_words", "word_bytes", "distinct_words", "repeated_next", "capitals", "digits", "symbols", "marks", "line_words")
_CLASSES = {
    "capitals": bytes(range(65, 91)),
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>=@^~_{}[]\\",
    "marks": b"!?;:.,",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text; all are 0 for a null or blank text."""
    tables = {name: np.isin(np.arange(256), list(held)) for name, held in _CLASSES.items()}

    def run(batches):
        for batch in batches:
            columns = {name: [] for name in STATISTICS}
            for _, data, starts in text_blocks(batch.column(1).to_pylist()):
                space = np.isin(data, np.array([32, *range(9, 14)], dtype=np.uint8))
                begins = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
                ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
                text = np.searchsorted(starts, begins, "right") - 1
                n = len(starts) - 1
                words = np.bincount(text, minlength=n)
                per_word = np.maximum(words, 1)
                hashes = mix(PrefixHash(data).spans(begins, ends) + text.astype(np.uint64))
                sizes = np.bincount(text, ends - begins, minlength=n)
                columns["n_words"].append(words)
                columns["word_bytes"].append(sizes / per_word)
                columns["distinct_words"].append(np.bincount(text[np.unique(hashes, return_index=True)[1]], minlength=n) / per_word)
                columns["repeated_next"].append(np.bincount(text[1:][hashes[1:] == hashes[:-1]], minlength=n) / per_word)
                for name, table in tables.items():
                    columns[name].append(np.add.reduceat(table[data], starts[:-1], dtype=np.int64) / np.maximum(sizes, 1))
                columns["line_words"].append(words / np.add.reduceat(data == 10, starts[:-1], dtype=np.int64))
            values = [pa.array(np.concatenate(c).astype(np.float64)) if c else pa.array([], pa.float64()) for c in columns.values()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], ["doc_id", *STATISTICS])

    data = docs.select("doc_id", F.col("text").cast("binary"))
    return data.mapInArrow(run, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions of limits on statistics, as SQL conditions."""

    rules: tuple[tuple[str, float], ...]
    intercept: float

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for condition, weight in self.rules:
            total = total + F.when(F.expr(condition), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[str]:
    """Every path of the trees in a printed forest as a SQL condition."""
    found, path = {}, []
    for line in description.splitlines():
        split = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)", line)
        if line.lstrip().startswith("Tree"):
            path = []
        elif split:
            indent, feature, sign, limit = split.groups()
            path = [p for p in path if p[0] < len(indent)] + [(len(indent), f"{STATISTICS[int(feature)]} {sign} {float(limit)!r}D")]
            found[" and ".join(p[1] for p in path)] = None
    return list(found)


def train_rule_ensemble(rows: DataFrame, limit: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit on ``rows`` of statistics with a ``quality`` of 0 or 1; others are ignored.

    At most about ``limit`` rows, chosen at random, are used. Without both labels the
    score is the share of label 1, or 0.5 without any row.
    """
    rows = rows.where("quality in (0, 1)").withColumn("label", F.col("quality").cast("double"))
    n, share = rows.agg(F.count("*"), F.avg("label")).first()
    if not n or share in (0.0, 1.0):
        share = min(max(0.5 if share is None else share, 0.001), 0.999)
        return RuleEnsemble((), math.log(share / (1 - share)))
    sample = rows.sample(min(1.0, limit / n), seed=5).coalesce(8).cache()
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=16, maxDepth=3, minInstancesPerNode=3, featureSubsetStrategy="onethird", seed=5).fit(vectors)
    rules = tree_rules(forest.toDebugString)
    flags = sample.select("label", F.array(*[F.expr(r).cast("double") for r in rules]).alias("flags"))
    from pyspark.ml.functions import array_to_vector

    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.002, maxIter=60).fit(flags.select("label", array_to_vector("flags").alias("features")))
    sample.unpersist()
    kept = tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w)
    return RuleEnsemble(kept, float(lasso.intercept))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by rules that never saw a fifth of the labels."""
    checkpoint_dir(spark)
    statistics = text_statistics(read_table(spark, folder, "documents")).checkpoint()
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = train_rule_ensemble(statistics.where(~held_out(0, 5)).join(labels, "doc_id"))
    scored = statistics.select("doc_id", held_out(0, 5).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
