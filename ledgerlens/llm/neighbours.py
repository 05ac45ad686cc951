"""Nearest neighbours by inner product, through multiprobe p-stable hashing.

Vectors fall into buckets by projections on random Gaussian directions, cut into
steps of equal width, in a few independent tables.  A query visits its own bucket and
then neighbouring ones in the order in which they are likely to hold a near vector:
those across the closest cuts first.  The order follows a template worked out once
from the expected distances to the cuts.  Every vector met is compared exactly.

To turn the largest inner product into the smallest distance, stored vectors get one
more component that brings them all to the length of the longest, and queries are
scaled to that length.

How many directions, which width, how many tables and visits are enough depends on
the data.  :func:`fit_index` tries settings on a bounded sample: ``QUERIES`` queries
with their true neighbours among all rows, and ``SAMPLE`` stored vectors.  Every row is
indexed, and no bucket is cut short: large ones are compared block by block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import column
from ledgerlens.llm.wordspans import mix

SAMPLE = 2048
QUERIES = 128
RECALL = 0.95  # share of true neighbours to find on the sample
BLOCK = 1 << 21  # components of vectors, or of queries, of one bucket that meet in one step
_ROW = 300  # moving one row costs about as much as so many comparisons
_CELLS = 1 << 22  # scores held at once
_KEPT = 1 << 20  # neighbours a task collects before it drops all but the nearest
_U = np.uint64


def visiting_order(directions: int, visits: int) -> np.ndarray:
    """The likeliest buckets around a query's own: one row per visit, saying which of
    the ``2 * directions`` cuts next to the query are crossed, closest cut first."""
    k = directions
    j = np.arange(1, k + 1)
    near = j * (j + 1) / (4 * (k + 1) * (k + 2))
    far = 1 - j / (k + 1) + near
    expected = np.concatenate([near, far[::-1]])
    out = np.zeros((visits, 2 * k), bool)
    done, queue = 1, [(expected[0], (0,))]
    while queue and done < visits:
        score, cuts = heapq.heappop(queue)
        last = cuts[-1]
        # A cut and its opposite, the same direction the other way, exclude each other.
        if len({min(c, 2 * k - 1 - c) for c in cuts}) == len(cuts):
            out[done, list(cuts)] = True
            done += 1
        if last + 1 < 2 * k:
            heapq.heappush(queue, (score + expected[last + 1], (*cuts, last + 1)))
            heapq.heappush(queue, (score + expected[last + 1] - expected[last], (*cuts[:-1], last + 1)))
    return out[:done]


@dataclass
class Index:
    """Random directions and cuts of every table, and the order of visits."""

    directions: np.ndarray  # table, component, direction
    shift: np.ndarray  # table, direction
    width: float
    length: float
    order: np.ndarray

    @classmethod
    def draw(cls, dims: int, length: float, tables: int, directions: int, width: float, visits: int) -> Index:
        # Tables are drawn one by one, so fewer of them are the first of more.
        random = [np.random.default_rng([20240607, t]) for t in range(tables)]
        lines = np.stack([r.normal(size=(dims + 1, directions)) for r in random])
        return cls(lines, np.stack([r.uniform(size=directions) for r in random]), width, length, visiting_order(directions, visits))

    def _places(self, table: int, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        lines = self.directions[table]
        return (vectors @ lines[:-1] + last[:, None] * lines[-1]) / self.width + self.shift[table]

    def _weights(self, table: int) -> np.ndarray:
        return mix(np.arange(1, self.shift.shape[1] + 1, dtype=_U) + _U(table << 16)) | _U(1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each stored vector in each table."""
        last = np.sqrt(np.maximum(self.length**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        out = np.empty((len(vectors), len(self.shift)), _U)
        for t in range(len(self.shift)):
            steps = np.floor(self._places(t, vectors, last)).astype(np.int64).astype(_U)
            out[:, t] = (steps * self._weights(t)).sum(axis=1, dtype=_U) + _U(t)
        return out

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """The buckets that each query visits: query, table, visit."""
        scaled = queries * (self.length / np.sqrt(np.einsum("ij,ij->i", queries, queries)))[:, None]
        out = np.empty((len(queries), len(self.shift), len(self.order)), _U)
        for t in range(len(self.shift)):
            place = self._places(t, scaled, np.zeros(len(queries)))
            step = np.floor(place)
            weight = self._weights(t)
            home = (step.astype(np.int64).astype(_U) * weight).sum(axis=1, dtype=_U) + _U(t)
            below = place - step
            closest = np.argsort(np.concatenate([below, 1 - below], axis=1), axis=1, kind="stable")
            crossed = np.concatenate([_U(0) - weight, weight])[closest]  # what crossing each cut adds
            out[:, t] = home[:, None]
            for c in range(crossed.shape[1]):
                out[:, t, self.order[:, c]] += crossed[:, c, None]
        return out


def _vectors(batch: pa.RecordBatch, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can take part, and their vectors: ``dims`` finite components that are
    not all zero."""
    col = batch.column("vector")
    rows = np.flatnonzero(np.asarray(pc.equal(pc.list_value_length(col), dims).fill_null(False)))
    if not len(rows):
        return rows, np.zeros((0, dims))
    flat = col.take(pa.array(rows)).flatten().cast(pa.float64())
    vectors = np.asarray(flat.fill_null(np.nan)).reshape(len(rows), dims)
    good = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
    return rows[good], vectors[good]


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products row by row, added up in the order of the components, so that
    equal vectors have equal scores."""
    out = np.zeros(len(queries))
    for d in range(queries.shape[1]):
        out += queries[:, d] * vectors[:, d]
    return out


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Rows with the ``k`` nearest different vectors of each query."""
    order = np.lexsort((vec, -score, query))
    q, v = query[order], vec[order]
    again = np.zeros(len(order), bool)
    again[1:] = (q[1:] == q[:-1]) & (v[1:] == v[:-1])
    order = order[~again]
    q = query[order]
    first = np.flatnonzero(np.concatenate([[True], q[1:] != q[:-1]])) if len(q) else np.zeros(0, np.int64)
    place = np.arange(len(q)) - np.repeat(first, np.diff(np.append(first, len(q))))
    return order[place < k]


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the ``k`` nearest vectors of each query, without the query
    itself; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    # Of equal vectors only those with the smallest ids can be among the nearest.
    _, same = np.unique(vectors.view([("", vectors.dtype)] * vectors.shape[1]).ravel(), return_inverse=True) if len(ids) > k + 1 else (None, np.arange(len(ids)))
    by = np.argsort(same, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], same[by][1:] != same[by][:-1]]))
    place = np.arange(len(by)) - np.repeat(first, np.diff(np.append(first, len(by))))
    few = np.sort(by[place <= k])
    ids, vectors = ids[few], vectors[few]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    longest = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0))
    step = max(1, _CELLS // max(1, len(ids)))
    for a in range(0, len(queries) if len(ids) else 0, step):
        some, some_ids = queries[a : a + step], query_ids[a : a + step]
        score = some @ vectors.T
        slack = 1e-12 * longest * np.sqrt(np.einsum("ij,ij->i", some, some))
        if len(ids) > k + 1:
            least = np.partition(score, len(ids) - k - 1, axis=1)[:, len(ids) - k - 1]
            q, v = np.nonzero(score >= (least - slack)[:, None])
        else:
            q, v = (x.ravel() for x in np.indices(score.shape))
        other = some_ids[q] != ids[v]
        q, v = q[other], v[other]
        exact = _products(some[q], vectors[v])
        keep = _best(q, ids[v], exact, k)
        found.append((some_ids[q[keep]], ids[v[keep]], exact[keep]))
    return tuple(np.concatenate(x) for x in zip(*found))


class _Nearest:
    """Neighbours found so far by one task."""

    def __init__(self, k: int):
        self.k, self.parts, self.rows = k, [], 0

    def add(self, found: tuple[np.ndarray, ...]) -> None:
        self.parts.append(found)
        self.rows += len(found[0])

    def take(self) -> pa.RecordBatch:
        q, v, s = (np.concatenate(x) for x in zip(*self.parts)) if self.parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        keep = _best(q, v, s, self.k)
        self.parts, self.rows = [], 0
        return pa.RecordBatch.from_arrays([pa.array(q[keep]), pa.array(v[keep]), pa.array(s[keep])], ["query_id", "vec_id", "score"])


_FOUND = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return once.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)


def _collected(rows: DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a few rows."""
    table = rows.toArrow().combine_chunks()
    parts = [(np.asarray(b["id"])[good], v) for b in table.to_batches() for good, v in [_vectors(b, dims)]]
    return (np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])) if parts else (np.zeros(0, np.int64), np.zeros((0, dims)))


def _first_visit(visits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """The number of the visit that meets a vector's bucket, in the first one, two,
    three... tables; beyond all visits if none does."""
    equal = visits == buckets[..., None]
    first = equal.argmax(axis=-1)
    first[~np.take_along_axis(equal, first[..., None], axis=-1)[..., 0]] = equal.shape[-1]
    return np.minimum.accumulate(first, axis=-1)


def fit_index(vectors: DataFrame, queries: DataFrame, dims: int, length: float, rows: int, k: int) -> Index | None:
    """The cheapest setting that finds ``RECALL`` of the sample's true neighbours, or the
    one that finds most.  None if there are no queries."""
    picked = lambda df, n: _collected(df.orderBy(F.xxhash64("id"), "id").limit(n), dims)
    query_ids, some_queries = picked(queries, QUERIES)
    if not len(query_ids):
        return None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Nearest(k)
        for batch in batches:
            good, v = _vectors(batch, dims)
            best.add(nearest(query_ids, some_queries, np.asarray(batch["id"])[good], v, k))
            if best.rows > _KEPT:
                best.add(tuple(np.asarray(c) for c in best.take().columns))
        yield best.take()

    true = _ranked(vectors.mapInArrow(scan, _FOUND), k).toArrow()  # QUERIES * k rows at most
    near_ids = np.unique(np.asarray(true["vec_id"]))
    ids, near = _collected(vectors.where(F.col("id").isin(near_ids.tolist())).dropDuplicates(["id"]), dims)
    order = np.argsort(ids)
    owner = {q: i for i, q in enumerate(query_ids.tolist())}
    q = np.array([owner[x] for x in true["query_id"].to_pylist()], np.int64)
    v = order[np.searchsorted(ids[order], np.asarray(true["vec_id"]))]
    _, stored = picked(vectors, SAMPLE)
    few = some_queries[:16]
    product = np.asarray(true["score"]) / np.sqrt(np.einsum("ij,ij->i", some_queries, some_queries))[q]
    apart = float(np.median(np.sqrt(np.maximum(2 * length**2 - 2 * length * product, 0)))) if len(q) else length
    apart = max(apart, 1e-3 * length)

    best = None
    for directions in (2, 4, 8, 16):
        for width in (1.0, 1.5, 2.0, 3.0, 4.0):
            index = Index.draw(dims, length, 4, directions, width * apart, 64)
            met = _first_visit(index.visits(some_queries)[q], index.buckets(near)[v])
            seen = _first_visit(index.visits(few)[:, None], index.buckets(stored)[None])
            for tables in (2, 3, 4):
                for visits in (1, 2, 4, 8, 16, 32, 64):
                    recall = (met[..., tables - 1] < visits).mean() if len(q) else 1.0
                    cost = (seen[..., tables - 1] < visits).mean() * rows + _ROW * tables * (visits + 20)
                    rating = (min(recall, RECALL), -cost)
                    if best is None or rating > best[0]:
                        best = (rating, tables, directions, width * apart, visits)
    return Index.draw(dims, length, *best[1:4], best[4])


def _extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per number of components, the usable rows and the longest vector."""
    for batch in batches:
        for dims in pc.unique(pc.list_value_length(batch.column("vector"))).to_pylist():
            if dims:
                _, v = _vectors(batch, dims)
                yield pa.RecordBatch.from_pydict({"dims": [dims], "n": [len(v)], "length": [float(np.sqrt(np.einsum("ij,ij->i", v, v).max(initial=0)))]})


def _placed(rows: DataFrame, index: Index, dims: int, visits: bool, with_vectors: bool) -> DataFrame:
    """One row for each bucket that holds a vector, or that a query visits."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, v = _vectors(batch, dims)
            for i in range(0, len(good), 1024):
                some = good[i : i + 1024]
                buckets = (index.visits if visits else index.buckets)(v[i : i + 1024]).reshape(len(some), -1)
                taken = batch.take(pa.array(np.repeat(some, buckets.shape[1])))
                columns = [pa.array(buckets.ravel().view(np.int64)), taken.column("id"), *([taken.column("vector")] if with_vectors else [])]
                yield pa.RecordBatch.from_arrays(columns, names)

    vector = f", vector {rows.schema['vector'].dataType.simpleString()}" if with_vectors else ""
    names = ["bucket", "id", *(["vector"] if with_vectors else [])]
    return rows.mapInArrow(place, f"bucket long, id long{vector}").withColumn("visits", F.lit(visits))


def _met(dims: int, k: int):
    """Compares the stored vectors of each bucket with the queries that visit it.  Rows
    come sorted by bucket."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Nearest(k)
        current, sides = None, ([], [])

        def compare() -> None:
            if sides[0] and sides[1]:
                (ids, vectors), (query_ids, queries) = ([np.concatenate(x) for x in zip(*side)] for side in sides)
                best.add(nearest(query_ids, queries, ids, vectors, k))

        for batch in batches:
            if not batch.num_rows:
                continue
            _, v = _vectors(batch, dims)
            ids, visits = np.asarray(batch["id"]), np.asarray(batch["visits"].cast(pa.int8()))
            keys = np.column_stack([np.asarray(batch[c]) for c in ("bucket", "part", "query_part")])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1) | (visits[1:] != visits[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                key = tuple(keys[a])
                if key != current:
                    compare()
                    current, sides = key, ([], [])
                sides[visits[a]].append((ids[a:b], v[a:b]))
            if best.rows > _KEPT:
                yield best.take()
        compare()
        yield best.take()

    return meet


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows found with the largest inner
    product for each row that ``is_query`` holds for, best first.

    Ids are whole numbers.  Scores are exact, in double precision, and ties go to the
    smaller id; a row is never its own neighbour.  Rows without an id or a vector, with
    a null or non-finite component or only zeros, and vectors of another length than
    most, take no part.  Rows of one id count once.  Other columns are ignored.  An
    empty table, or one without queries, gives no rows.
    """
    kind = table.schema[vector_col].dataType.simpleString()
    vector = column(vector_col) if kind == "array<float>" else column(vector_col).cast("array<double>")
    rows = table.select(column(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query")).where(F.col("id").isNotNull())
    vectors, queries = rows.select("id", "vector"), rows.where("is_query").select("id", "vector")
    extent = vectors.mapInArrow(_extent, "dims long, n long, length double").groupBy("dims").agg(F.sum("n").alias("n"), F.max("length").alias("length"))
    most = extent.where(F.col("n") > 0).orderBy(F.col("n").desc(), "dims").first()
    index = fit_index(vectors, queries, most["dims"], most["length"], most["n"], k) if most else None
    if index is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = most["dims"]

    def both(with_vectors: bool) -> DataFrame:
        return _placed(vectors, index, dims, False, with_vectors).unionByName(_placed(queries, index, dims, True, with_vectors))

    # Large buckets meet in blocks: each part of the vectors with each part of the queries.
    block = max(1, BLOCK // dims)
    sizes = both(False).groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("visits")) / block).alias("parts"), F.ceil(F.count_if("visits") / block).alias("query_parts")
    )
    # At most one row for every `block` rows placed.
    large = sizes.where((F.col("parts") > 1) | (F.col("query_parts") > 1))
    cut = both(True).join(F.broadcast(large), "bucket", "left")
    parts, query_parts = (F.greatest(F.coalesce(c, F.lit(1)), F.lit(1)) for c in ("parts", "query_parts"))
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), n))
    every = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    cut = cut.withColumn("part", F.explode(F.when(F.col("visits"), every(parts)).otherwise(own(parts))))
    cut = cut.withColumn("query_part", F.explode(F.when(F.col("visits"), own(query_parts)).otherwise(every(query_parts))))
    keys = ["bucket", "part", "query_part"]
    met = cut.select(*keys, "visits", "id", "vector").repartition(*keys).sortWithinPartitions(*keys, "visits")
    return _ranked(met.mapInArrow(_met(dims, k), _FOUND), k).select("query_id", "rank", "vec_id", "score")
