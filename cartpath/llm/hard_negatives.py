"""Hard negatives for contrastive training of embeddings.

For an anchor and each of its nearest rows of the same label (its positives), a hard
negative is a row of another label that is similar, yet clearly less so than the positive.

Anchors meet all rows in tiles: a group of anchors beside a group of rows, scored by one
matrix product. Tiles pass on only what can still matter. A first pass keeps each anchor's
best positives. They set the score windows in which a second pass looks for negatives. Both
kinds are then shuffled under keys of (anchor, falling score, kind, id), and every partition
is read once in key order: positives open their windows, negatives fill them. No anchor's
rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.rdd import portable_hash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm.tables import read_table
from cartpath.llm.whitening import embedding_rows
from cartpath.session import checkpoint_dir

POSITIVE, NEGATIVE = 0, 1
PAIR = "anchor_id long, score long, kind int, other_id long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
# Rows and anchors of one tile. Scores are computed for a few anchors at a time.
TILE_ROWS, TILE_ANCHORS, SCORED_AT_ONCE = 16_384, 8_192, 128


@dataclass(frozen=True)
class MiningRule:
    """How many positives and negatives to take, and the window in hundredths of the positive's score."""

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products. Doubles are exact below 2^53 and much faster."""
    bound = anchors.shape[1] * float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0))
    if bound < 2**53:
        return (anchors.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return anchors @ rows.T


def _tile(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a tile's side, by id, so that a stable sort breaks ties by id."""
    rows = rows.sort_values("vec_id")
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["x"].to_numpy()).astype(np.int64)


def _best(values: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` greatest allowed values, the earliest first among equals."""
    places = np.flatnonzero(allowed)
    if len(places) > n:
        least = np.partition(values[places], len(places) - n)[len(places) - n]
        above, equal = places[values[places] > least], places[values[places] == least]
        places = np.concatenate((above, equal[: n - len(above)]))
    return places


def _pairs(found: list[tuple[int, np.ndarray, np.ndarray]], kind: int) -> pd.DataFrame:
    """Rows of ``PAIR`` from (anchor, scores, ids)."""
    size = [len(ids) for _, _, ids in found]
    return pd.DataFrame({
        "anchor_id": np.repeat(np.array([a for a, _, _ in found], dtype=np.int64), size),
        "score": np.concatenate([np.zeros(0, np.int64), *(s for _, s, _ in found)]),
        "kind": np.full(sum(size), kind, dtype=np.int32),
        "other_id": np.concatenate([np.zeros(0, np.int64), *(ids for _, _, ids in found)]),
    })


def positives_in_tile(rule: MiningRule, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Each anchor's best rows of its own label in one tile."""
    if anchors.empty or rows.empty:
        return _pairs([], POSITIVE)
    (anchor_ids, anchor_labels, a), (ids, labels, x) = _tile(anchors), _tile(rows)
    found = []
    for start in range(0, len(a), SCORED_AT_ONCE):
        for k, line in enumerate(scores(a[start : start + SCORED_AT_ONCE], x), start):
            best = _best(line, (labels == anchor_labels[k]) & (ids != anchor_ids[k]), rule.positives)
            found.append((anchor_ids[k], line[best], ids[best]))
    return _pairs(found, POSITIVE)


def negatives_in_tile(rule: MiningRule, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """For each of an anchor's ``windows`` (scores of its positives), the best rows of other labels in one tile."""
    if anchors.empty or rows.empty:
        return _pairs([], NEGATIVE)
    (anchor_ids, anchor_labels, a), (ids, labels, x) = _tile(anchors), _tile(rows)
    windows = anchors.sort_values("vec_id")["windows"].to_numpy()
    found = []
    for start in range(0, len(a), SCORED_AT_ONCE):
        for k, line in enumerate(scores(a[start : start + SCORED_AT_ONCE], x), start):
            other = labels != anchor_labels[k]
            inside = [_best(line, other & (rule.least * p <= 100 * line) & (100 * line <= rule.most * p), rule.negatives) for p in set(windows[k])]
            best = np.unique(np.concatenate(inside))
            found.append((anchor_ids[k], line[best], ids[best]))
    return _pairs(found, NEGATIVE)


def fill_windows(rule: MiningRule, pairs: Iterable[tuple[tuple[int, int, int, int], None]]) -> Iterator[tuple]:
    """Rows of ``RESULT`` from keys (anchor, -score, kind, id) in order.

    At equal scores positives come first. Holds at most one anchor's open windows.
    """
    anchor, opened, windows = None, 0, []
    for (anchor_id, falling, kind, other_id), _ in pairs:
        if anchor_id != anchor:
            anchor, opened, windows = anchor_id, 0, []
        score = -falling
        if kind == POSITIVE:
            if opened < rule.positives:
                opened += 1
                windows.append([other_id, score, 0])
            continue
        for window in windows:
            positive_id, positive_score, filled = window
            if filled < rule.negatives and rule.least * positive_score <= 100 * score <= rule.most * positive_score:
                window[2] = filled + 1
                yield anchor_id, positive_id, filled + 1, other_id, positive_score, score
        windows = [w for w in windows if w[2] < rule.negatives and rule.least * w[1] <= 100 * score]


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, rule: MiningRule = MiningRule()) -> DataFrame:
    """Hard negatives of ``anchors(vec_id)`` among ``vectors(vec_id, label, x array<bigint>)``.

    Scores are integer inner products; ties go to the smaller id. Rows with a null in any
    of the three columns take no part. Of rows with one vec_id only the least (by label,
    then vector) counts, so a row is never compared with its own copy. Vectors must have
    one length. An anchor without positives, or without rows in the windows, gives no rows,
    and neither does an empty table.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    known = vectors.where("vec_id is not null and label is not null and x is not null")
    rows = known.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("r")).select("vec_id", "r.*").checkpoint()
    asked = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    # Enough groups of rows to keep every core busy and every tile small.
    row_groups = max(spark.sparkContext.defaultParallelism, -(-rows.count() // TILE_ROWS))
    anchor_groups = max(1, -(-asked.count() // TILE_ANCHORS))

    def tiles(side: DataFrame, groups: int, name: str, others: int, other: str) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias(name)
        # Renewed columns, since both sides come from one table.
        columns = [F.col(c).alias(c) for c in side.columns]
        return side.select(*columns, own, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)).groupBy("anchor_group", "row_group")

    row_tiles = tiles(rows, row_groups, "row_group", anchor_groups, "anchor_group")

    def per_tile(side: DataFrame, search) -> DataFrame:
        anchor_tiles = tiles(side, anchor_groups, "anchor_group", row_groups, "row_group")
        return anchor_tiles.cogroup(row_tiles).applyInPandas(lambda a, r: search(rule, a, r), PAIR)

    near = per_tile(asked, positives_in_tile)
    # A few scores per anchor and tile; the best of all tiles are an anchor's positives.
    ranked = near.groupBy("anchor_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("falling"), "other_id"))), 1, rule.positives).alias("best")).checkpoint()
    windows = ranked.select(F.col("anchor_id").alias("vec_id"), F.transform("best", lambda b: -b["falling"]).alias("windows"))
    positives = ranked.select("anchor_id", F.inline("best")).select("anchor_id", "falling", F.lit(POSITIVE).alias("kind"), "other_id")
    negatives = per_tile(asked.join(windows, "vec_id"), negatives_in_tile).select("anchor_id", (-F.col("score")).alias("falling"), "kind", "other_id")
    keyed = positives.union(negatives).rdd.map(lambda r: ((r[0], r[1], r[2], r[3]), None))
    ordered = keyed.repartitionAndSortWithinPartitions(row_groups, lambda key: portable_hash((key[0],)))
    return spark.createDataFrame(ordered.mapPartitions(lambda pairs: fill_windows(rule, pairs)), RESULT)


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, searched among all of them.

    Vectors are put on an integer grid (256 steps to one), so that scores are exact. A
    seventh of the rows gets the next label first, which gives every label some strangers
    that look alike.
    """
    label = F.when(F.pmod("vec_id", F.lit(7)) == 0, F.pmod(F.col("label") + 1, F.lit(10))).otherwise(F.col("label"))
    vectors = embedding_rows(read_table(spark, folder, "embeddings"), 256, 0, label.alias("label"))
    return mine_hard_negatives(vectors, vectors.where(F.pmod("vec_id", F.lit(50)) == 0))
