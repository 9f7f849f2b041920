"""Exact near-duplicate join on word shingles.

Two documents link when their sets of distinct word shingles have a Jaccard
similarity of at least ``percent`` / 100. The join is exact:

1. Documents with equal sets collapse into one representative.
2. A set of n shingles must share one of its first n - ceil(t n) + 1 shingles
   with every set it links to, under any one order of all shingles. The order
   puts shingles that many documents share last, so prefixes hold rare ones.
3. The holders of a prefix shingle form a group. A group is sorted by set size and
   cut into blocks. A tile is a pair of blocks whose size bands allow a link. Inside
   a tile, counting the bits of hashed bitmaps bounds each overlap from above, and
   sets that may still link become candidates.
4. Connected candidates meet once more in tiles of the same kind, now with their
   texts, where sorted shingle arrays are intersected.
5. A tile returns a spanning forest, never its pairs, and the forests are joined
   into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpath.llm.graph import connected_components
from cartpath.llm.hashing import PrefixHash, mix, text_blocks
from cartpath.llm.tables import read_table
from cartpath.session import checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_DOCUMENTS = 2048
BLOCK_SHINGLES = 4_000_000
FREQUENT_SHINGLES = 200_000
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_MULTIPLIER = 0xA0761D6478BD642F


def shingle_sets(texts: list[bytes | None], words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; empty where it has no word."""
    for _, data, starts in text_blocks(texts):
        space = _SPACE[data]
        before = np.concatenate(([True], space[:-1]))
        begins = np.flatnonzero(~space & before)
        ends = np.flatnonzero(space & ~before)
        hashes = PrefixHash(_LOWER[data]).spans(begins, ends)
        rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for j in range(words):
            rolled = rolled * np.uint64(_MULTIPLIER) + hashes[j : j + len(rolled)]
        rolled = mix(rolled)
        bounds = np.searchsorted(begins, starts)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                yield np.unique(rolled[a : b - words + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = np.uint64((int(whole) * _MULTIPLIER + int(h)) % (1 << 64))
                yield mix(np.array([whole]))
            else:
                yield np.empty(0, dtype=np.uint64)


def _frequent(docs: DataFrame, words: int, limit: int) -> np.ndarray:
    """The shingles met most often, most frequent first; at most ``limit`` of them.

    The list only steers the order of shingles, so its length changes the speed
    and never the result. Batches report shingles that repeat within them.
    """

    def count(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(0).to_pylist(), words))
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(4, len(sets) // 500)
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["h", "n"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "h").limit(limit).select("h").toPandas()
    return rows["h"].to_numpy(dtype=np.int64).view(np.uint64)


def _prefixes(percent: int, words: int, frequent: np.ndarray) -> Callable:
    """Size, digest and rarest shingles of every document."""
    order = np.argsort(frequent)
    known, rank = frequent[order], len(frequent) - order

    def run(batches):
        for batch in batches:
            sizes, digests, tokens, maps = [], [], [], []
            for s in shingle_sets(batch.column(1).to_pylist(), words):
                n = len(s)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                weight = np.zeros(n, dtype=np.int64)
                if n and len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    hit = known[at] == s
                    weight[hit] = rank[at[hit]]
                sizes.append(n)
                digests.append(np.array([np.sum(s * np.uint64(_MULTIPLIER)), np.sum(mix(s ^ np.uint64(_MULTIPLIER)))], dtype=np.uint64).tobytes())
                tokens.append(s[np.lexsort((s, weight))[:keep]].view(np.int64))
                maps.append(bitmap(s).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(tokens, pa.list_(pa.int64())), pa.array(maps, pa.binary())],
                ["doc_id", "n", "digest", "tokens", "bits"],
            )

    return run


def bitmap(s: np.ndarray) -> np.ndarray:
    """Hashed bitmap with two to four bits per shingle, its width a power of two."""
    width = 1 << max(8, 1 + int(len(s)).bit_length())
    flags = np.zeros(width, dtype=np.uint8)
    flags[(s % np.uint64(width)).astype(np.int64)] = 1
    return np.packbits(flags).view(np.uint64)


def tile_forest(ids: np.ndarray, sizes: np.ndarray, bits: list[np.ndarray], split: int, percent: int, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Edges that join all sets of a tile, in order of size, that link or may link.

    With ``split`` > 0 the tile crosses two blocks and the second begins there.
    Sets already joined aren't compared. A set can share at most its size less those
    of its bits that the other lacks. With ``sets`` the intersection decides.
    """
    parent, edges = np.arange(len(ids)), []
    widths = np.array([len(b) for b in bits])
    maps: dict[int, tuple[int, np.ndarray]] = {}
    for i in range(split or len(ids)):
        begin = split or i + 1
        end = begin + int(np.searchsorted(sizes[begin:], sizes[i] * 100 // percent, "right"))
        late = np.arange(begin, end)
        late = late[parent[begin:end] != parent[i]]
        if not len(late):
            continue
        width = int(widths[i])
        if width not in maps:
            # Sets within reach are at most a quarter larger: their maps have this width or twice it.
            low, high = np.searchsorted(widths, [width, 2 * width + 1])
            maps[width] = int(low), np.array([b if len(b) == width else b[:width] | b[width:] for b in bits[low:high]])
        low, rows = maps[width]
        others = rows[late - low]
        missing = np.bitwise_count(bits[i] & ~others).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(others & ~bits[i]).sum(axis=1, dtype=np.int64)
        bound = np.minimum(sizes[i] - missing, sizes[late] - extra)
        for j in late[100 * bound >= percent * (sizes[i] + sizes[late] - bound)]:
            if parent[j] == parent[i]:
                continue
            if sets is not None:
                a, b = sets[i], sets[j]
                shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
                if 100 * shared < percent * (len(a) + len(b) - shared):
                    continue
            edges.append((int(ids[i]), int(ids[j])))
            parent[parent == parent[j]] = parent[i]
    return edges


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """The tiles of every row of ``members(component, doc_id, n)``.

    Groups above a block's size are cut along the size order by running totals.
    """
    by_size = Window.partitionBy("component").orderBy("n", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = F.greatest(F.floor((F.row_number().over(Window.partitionBy("component").orderBy("n", "doc_id")) - 1) / BLOCK_DOCUMENTS), F.floor((F.sum("n").over(by_size) - F.col("n")) / BLOCK_SHINGLES))
    members = members.withColumn("block", cut)
    bands = members.groupBy("component", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    a, b = bands.alias("a"), bands.alias("b")
    reach = (F.col("a.component") == F.col("b.component")) & (F.col("a.block") <= F.col("b.block")) & (F.col("b.low") * percent <= F.col("a.high") * 100)
    tiles = a.join(b, reach).select("a.component", F.col("a.block").alias("tile_a"), F.col("b.block").alias("tile_b"))
    sides = tiles.withColumn("block", F.explode(F.array_distinct(F.array("tile_a", "tile_b"))))
    return members.join(sides, ["component", "block"]).select("component", "tile_a", "tile_b", "block", "doc_id", "n")


def jaccard_components(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS, frequent: int = FREQUENT_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links. Words are runs of
    characters other than ASCII white space, with A-Z lower-cased; a text of fewer
    words than a shingle has its whole sequence as its one shingle. Null and blank
    texts have no shingles, link to nothing and keep their own id. Rows that repeat
    a doc_id are kept as rows. Rows with a null doc_id are left out: nothing could
    name them. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    common = _frequent(docs, words, frequent)
    stats = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        _prefixes(percent, words, common), "doc_id long, n long, digest binary, tokens array<long>, bits binary"
    ).checkpoint()

    sized = stats.where("n > 0")
    classes = sized.groupBy("digest", "n").agg(F.min("doc_id").alias("class_id"))
    member_of = sized.select("doc_id", "digest", "n").join(classes, ["digest", "n"]).select("doc_id", "class_id").distinct()
    heads = classes.select(F.col("class_id").alias("doc_id"), "n", "digest")

    tile = ["component", "tile_a", "tile_b"]

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Forests of all tiles dealt to one task."""
        exact = "text" in rows
        if exact:
            sets = list(shingle_sets(rows["text"].tolist(), words))
            rows = rows.drop(columns=["text", "n"]).assign(n=[len(s) for s in sets], at=range(len(sets)))
        rows = rows.sort_values([*tile, "block", "n", "doc_id"], ignore_index=True)
        keys = rows[tile].to_numpy()
        bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(rows)]
        ids, sizes, blocks = (rows[name].to_numpy() for name in ("doc_id", "n", "block"))
        edges = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            held = [sets[i] for i in rows["at"][a:b]] if exact else None
            bits = [bitmap(s) for s in held] if exact else [np.frombuffer(m, dtype=np.uint64) for m in rows["bits"][a:b]]
            split = int((blocks[a:b] == keys[a][1]).sum()) if keys[a][1] != keys[a][2] else 0
            edges += tile_forest(ids[a:b], sizes[a:b], bits, split, percent, held)
        return pd.DataFrame(edges, columns=["u", "v"], dtype="int64")

    def forests(tiles: DataFrame, bodies: DataFrame, rows_per_task: int) -> DataFrame:
        """Tiles are whole in a task, and a task gets about ``rows_per_task`` of their rows."""
        tasks = max(1, tiles.count() // rows_per_task)
        dealt = tiles.withColumn("task", F.pmod(F.xxhash64(*tile), F.lit(tasks)))
        return dealt.join(bodies, "doc_id").groupBy("task").applyInPandas(link, "u long, v long")

    prefixes = sized.join(heads, ["doc_id", "n", "digest"], "left_semi").select("doc_id", "n", F.explode("tokens").alias("token"))
    holders = Window.partitionBy("token")
    member = F.xxhash64("doc_id").cast("decimal(20,0)")
    shared = prefixes.select("*", F.count("*").over(holders).alias("m"), F.sum(member).over(holders).alias("who")).where("m > 1").checkpoint()
    # Shingles held by exactly the same documents need one group between them.
    groups = shared.groupBy("m", "who").agg(F.min("token").alias("token"))
    members = shared.join(groups, ["m", "who", "token"], "left_semi").select(F.col("token").alias("component"), "doc_id", "n")
    maps = sized.select("doc_id", "bits").join(members.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    near = connected_components(forests(_tiles(members, percent), maps, 20_000))

    candidates = near.withColumnRenamed("node", "doc_id").join(heads.select("doc_id", "n"), "doc_id")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    joined = connected_components(forests(_tiles(candidates, percent), texts, 1_000))
    final = member_of.join(joined, F.col("class_id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "class_id").alias("component_id"))
    lowest = final.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return stats.select("doc_id", F.col("n").alias("n_shingles")).join(lowest, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return jaccard_components(read_table(spark, folder, "documents"))


def one_per_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that stand for their near-duplicate class: those with its smallest doc_id.

    Blank documents stand for themselves; rows without a doc_id stay.
    """
    dropped = jaccard_components(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
