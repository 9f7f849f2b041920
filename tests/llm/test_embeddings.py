"""Whitening and hard negatives against plain NumPy versions, over made-up vectors."""

import numpy as np
import pytest

from cartpath.llm.hard_negatives import MiningRule, mine_hard_negatives, scores
from cartpath.llm.whitening import embedding_rows, whiten

SCHEMA = "vec_id long, label int, x array<bigint>, _mark string, index string, score long"


def table(spark, rows):
    return spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.integers(-60, 60, (4, 12))
    rows = [(i, i % 4, (centres[i % 4] + rng.integers(-70, 70, 12)).tolist()) for i in range(300)]
    # One vector that many rows share, across labels.
    return rows + [(300 + i, i % 3, rows[0][2]) for i in range(60)]


def plain_negatives(rows, asked, rule):
    ids, labels, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    found = set()
    for k in [k for k in range(len(rows)) if ids[k] in asked]:
        s = x @ x[k]
        order = np.lexsort((ids, -s))
        for p in [j for j in order if labels[j] == labels[k] and j != k][: rule.positives]:
            inside = [j for j in order if labels[j] != labels[k] and rule.least * s[p] <= 100 * s[j] <= rule.most * s[p]]
            found |= {(ids[k], ids[p], n, ids[j], s[p], s[j]) for n, j in enumerate(inside[: rule.negatives], 1)}
    return found


@pytest.mark.parametrize("rule", [MiningRule(), MiningRule(positives=2, negatives=7, least=0, most=100)])
def test_hard_negatives_match_a_full_search(spark, vectors, rule):
    odd = [(None, 1, vectors[0][2]), (900, None, vectors[0][2]), (901, 1, None), vectors[5], vectors[5]]
    asked = spark.createDataFrame([(i,) for i in [*range(0, 360, 20), 901, 5555]], "vec_id long")
    found = mine_hard_negatives(table(spark, vectors + odd), asked, rule).collect()
    expected = plain_negatives(vectors, set(range(0, 360, 20)), rule)
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_hard_negatives_without_rows_or_partners(spark, vectors):
    asked = spark.createDataFrame([(0,)], "vec_id long")
    assert mine_hard_negatives(table(spark, []), asked).count() == 0
    assert mine_hard_negatives(table(spark, vectors[:1]), asked).count() == 0
    zeros = [(i, i % 2, [0, 0]) for i in range(4)]
    assert {tuple(r) for r in mine_hard_negatives(table(spark, zeros), asked).collect()} == {(0, 2, 1, 1, 0, 0), (0, 2, 2, 3, 0, 0)}


def test_scores_stay_exact_beyond_doubles():
    a = np.array([[2**30 + 1, 3]])
    assert scores(a, a).tolist() == [[(2**30 + 1) ** 2 + 9]]


def test_whitening_matches_a_local_decomposition(spark, vectors):
    rows, fitted, error = whiten(table(spark, [*vectors, (999, 1, [1, 2])]), components=6)
    found = sorted(rows.select("vec_id", "deviation", "whitened").collect())
    x = np.array([v for _, _, v in vectors])
    off = x * len(x) - x.sum(axis=0)
    values, axes = np.linalg.eigh(off.T @ off / len(x) ** 3)
    plain = off / len(x) @ axes[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    got = np.array([r["whitened"] for r in found])
    assert [r["vec_id"] for r in found] == [v[0] for v in vectors]
    assert [int(r["deviation"]) for r in found] == (off**2).sum(axis=1).tolist()
    assert np.allclose(got * np.sign((got * plain).sum(axis=0)), plain, atol=1e-9)
    assert error < 1e-9 and np.isclose(fitted.total_variance, values.sum())


def test_whitening_of_empty_and_flat_tables(spark):
    assert whiten(table(spark, []))[0].count() == 0
    flat = whiten(table(spark, [(1, 0, [3, 4]), (2, 0, [3, 4])]))[0].collect()
    assert [(r["deviation"], r["whitened"]) for r in flat] == [(0, []), (0, [])]
    line = whiten(table(spark, [(1, 0, [3, 4]), (1, 0, [5, 4]), (None, 0, [5, 4])]))[0].collect()
    assert len(line) == 3 and all(len(r["whitened"]) == 1 for r in line)


def test_rows_with_unusable_entries_are_dropped(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [0.5, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    found = embedding_rows(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 64, 1_000_000).collect()
    assert [tuple(r) for r in found] == [(1, [1_000_032, 999_999]), (None, [1_000_064, 1_000_064])]
