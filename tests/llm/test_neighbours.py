"""Nearest neighbours against comparing everything."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import corpus_jobs
from ledgerlens.llm import neighbours as N


def _usable(rows, dims):
    good = [(i, v) for i, v in rows if i is not None and v is not None and len(v) == dims and None not in v]
    good = [(i, np.array(v, float)) for i, v in good if np.isfinite(np.array(v, float)).all() and any(v)]
    return np.array([i for i, _ in good]), np.array([v for _, v in good])


def _expected(rows, dims, every, k=20):
    ids, vectors = _usable(rows, dims)
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        score = N._products(np.repeat(vectors[q][None], len(ids), 0), vectors)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[q]][:k]
        out[int(ids[q])] = [(int(ids[i]), float(score[i])) for i in order]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def _recall(found, expected):
    hits = sum(len({v for v, _ in found.get(q, [])} & {v for v, _ in near}) for q, near in expected.items())
    return hits / sum(len(near) for near in expected.values())


def test_visits_go_by_expected_distance():
    order = N.visiting_order(4, 40)
    assert not order[0].any() and order[1].tolist() == [True] + [False] * 7
    assert len({tuple(o) for o in order}) == len(order)
    assert not any(o[c] and o[7 - c] for o in order for c in range(4))


@pytest.mark.parametrize("folder", ["sf_small", "sf_medium", "odd_dir"])
def test_recall_on_whole_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected = _expected(rows, 64, 20)
    found = _found(corpus_jobs.embedding_neighbours(spark, folder))
    assert _recall(found, expected) >= 0.9
    assert found.keys() == expected.keys() and all(len(found[q]) == 20 for q in found)
    scores = {i: v for i, v in zip(*_usable(rows, 64))}
    assert all(s == pytest.approx(float(scores[q] @ scores[v]), abs=1e-12) for q, near in found.items() for v, s in near)


def test_copies_long_vectors_and_unusable_rows(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 8 * 100)  # so that the copies' bucket is cut into blocks
    r = np.random.default_rng(3)
    common = 6 * r.normal(size=8)
    vectors = [common if i % 3 == 0 else r.normal(size=8) * r.choice([0.1, 1, 3]) for i in range(1500)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 8), (2040, [1.0] * 7 + [None]), (2060, [float("nan")] * 8), (2080, [float("inf")] + [1.0] * 7), (2100, [1.0] * 3), (None, [1.0] * 8), (2120, [])]
    df = spark.createDataFrame([(i, v, 5) for i, v in rows], "vec_id long, embedding array<double>, bucket int").repartition(6)
    expected = _expected(rows, 8, 20)
    found = _found(N.nearest_neighbours(df, F.col("vec_id") % 20 == 0))
    assert found.keys() == expected.keys()
    assert _recall(found, expected) >= 0.9
    # Copies of a query all score the same: those with the smallest ids come first.
    twins = [q for q in expected if q % 3 == 0 and len({s for _, s in expected[q]}) == 1]
    assert twins and all(found[q] == expected[q] for q in twins)


def test_few_or_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    search = lambda rows: _found(N.nearest_neighbours(spark.createDataFrame(rows, schema), F.col("vec_id") % 20 == 0))
    assert search([]) == {} and search([(1, [1.0, 2.0]), (2, [0.5, 1.0])]) == {} and search([(20, [1.0, 2.0])]) == {}
    assert search([(0, [1.0, 2.0]), (1, [3.0, 1.0])]) == {0: [(1, 5.0)]}
