"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized where they lie, and only piece lengths and checksums travel.
Pieces are dealt by hash into shards of about ``SHARD_TOKENS`` tokens, each packed in
one task by linear grouping: large pieces form groups of equal cardinality, each
rounded up to its largest length, so a few sizes remain. The best-filled combination
of those sizes is used as often as the supply allows, again and again. The actual
pieces then take the places of their rounded sizes, and small pieces go into the
space left, each where it fits best. A shard costs at most about one sequence more
than packing everything together.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm.tables import read_table
from cartpath.session import checkpoint_dir

SEQUENCE_TOKENS = 4096
SHARD_TOKENS = 1 << 25
GROUPS = 32
END_OF_TEXT = 1
VOCABULARY = "word_bpe_49k.json"
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_UNUSUAL = re.compile("[\x1c-\x1f]")


class TokenCache(dict):
    """Token ids, as little-endian bytes, of white-space separated words.

    This vocabulary's rules never look across white space, so a text's ids are its
    words' ids. Plain words go straight to the merge model. The cache starts anew at
    ``limit`` entries, which bounds its memory and changes no result.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = self.parts[part] = np.array([t.id for t in self.model.tokenize(part)], dtype="<u4").tobytes()
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
            self.parts.clear()
        if word.isascii() and word.isprintable() and "<|" not in word:
            ids = b"".join(map(self._part, _PARTS.findall(word.lower())))
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if _UNUSUAL.search(text):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _cache(path: str) -> TokenCache:
    return TokenCache(path)


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document cut at ``size`` tokens.

    A document's ids end with one end-of-text id, so a null or empty text has one id.
    """

    def run(batches):
        tokens, end = _cache(vocabulary), END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokens.ids(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_combination(sizes: list[int], supply: list[int], capacity: int) -> dict[int, int]:
    """Counts by group that fill a sequence most, with one piece of the largest group left."""
    first = next(g for g, n in enumerate(supply) if n)
    via = np.full(capacity + 1, -1, dtype=np.int32)
    via[sizes[first]] = first
    for g in range(first, len(sizes)):
        size = sizes[g]
        for _ in range(min(supply[g] - (g == first), capacity // size)):
            new = np.flatnonzero((via[:-size] >= 0) & (via[size:] < 0)) + size
            if not len(new):
                break
            via[new] = g
        if via[capacity] >= 0:
            break
    at, used = int(np.flatnonzero(via >= 0)[-1]), {first: 1}
    while at != sizes[first]:
        g = int(via[at])
        used[g] = used.get(g, 0) + 1
        at -= sizes[g]
    return used


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every length (1 to ``capacity``)."""
    order = np.argsort(-lengths, kind="stable")
    sorted_lengths = lengths[order]
    large = order[: np.searchsorted(-sorted_lengths, -(capacity // 8), "left")]
    small = order[len(large) :]
    parts = [list(p) for p in np.array_split(large, min(groups, max(1, len(large)))) if len(p)]
    sizes, supply = [int(lengths[p[0]]) for p in parts], [len(p) for p in parts]
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    filled: list[int] = []
    while any(supply):
        used = best_combination(sizes, supply, capacity)
        for _ in range(min(supply[g] // n for g, n in used.items())):
            at = 0
            for g, n in used.items():
                for _ in range(n):
                    i = parts[g].pop()
                    sequence[i], offset[i] = len(filled), at
                    at += int(lengths[i])
            filled.append(at)
        supply = [len(p) for p in parts]

    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    for s, used_tokens in enumerate(filled):
        by_space[capacity - used_tokens].append(s)
    spaces = sum(1 << n for n, held in enumerate(by_space) if held)
    for i in small:
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            s = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, s = capacity, len(filled)
            filled.append(0)
        sequence[i], offset[i] = s, filled[s]
        filled[s] += length
        by_space[space - length].append(s)
        spaces |= 1 << (space - length)
    return sequence, offset


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences have no gaps."""
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    total = pieces.agg(F.sum("length")).first()[0] or 0
    shards = max(1, round(total / SHARD_TOKENS))

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(shard["length"].to_numpy(), size)
        return shard.assign(sequence_id=shard["shard"].to_numpy() * (1 << 32) + sequence, offset=offset).drop(columns="shard")

    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("shard")
    return pieces.select("*", shard).groupBy("shard").applyInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every token piece of ``docs`` goes; the vocabulary lies in ``TOKENIZER_DIR``."""
    return pack_pieces(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token piece of the documents table goes."""
    return packed_sequences(spark, read_table(spark, folder, "documents"), folder)
