"""Near-duplicate documents by SimHash and BK-trees.

A fingerprint sums up the hashes of a text's word shingles in 64 bits; texts
whose fingerprints differ in few bits are near copies.  Copies share one
fingerprint, so only different fingerprints are compared.  Two that differ in
at most r bits agree in at least two of r + 2 bit blocks.  The values of each two
blocks have their own BK-tree, whose children are keyed by their distance to the
parent, and a search follows only edges within r of its own distance.  Two blocks
are 20 bits and more at the usual radius, so even among billions of fingerprints
few share a tree by chance.  Values that many do share are split into slices, and
every pair of slices gets a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.tables import column, nest, unnest, written
from ledgerlens.llm.wordspans import slices
from ledgerlens.operators.graph import connected_components

BITS = 64
SLICE = 1 << 18  # fingerprints of one slice of a pair of block values
SALTS = 8  # tasks that share the rows of one fingerprint or component
_PER_GROUP = 1 << 16  # rows of one task's group of trees, about
_PAIRS = 1 << 20  # searches that go on at once
_U = np.uint64


def text_fingerprints(data: np.ndarray, bounds: np.ndarray, shingle: int) -> np.ndarray:
    """SimHash of each text: a bit is set where it is set in over half the
    hashes of the text's shingles.  A text without words has fingerprint zero."""
    digest = xxhash.xxh64_intdigest
    hashes, counts = [], []
    raw = data.tobytes()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        text = b" ".join(raw[a:b].lower().split())
        gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
        starts = [0, *(gaps + 1).tolist()]
        ends = [*gaps.tolist(), len(text)][shingle - 1 :] or [len(text)]
        found = [digest(text[s:e], 42) for s, e in zip(starts, ends)] if text else []
        hashes.append(np.array(found, _U))
        counts.append(len(found))
    out = np.zeros(len(counts), _U)
    counts = np.array(counts)
    some = np.flatnonzero(counts)
    if len(some):
        each = np.concatenate(hashes)
        first = np.concatenate([[0], np.cumsum(counts[some])])
        for bit in range(BITS):
            ones = np.concatenate([[0], np.cumsum((each >> _U(bit)) & _U(1), dtype=np.int64)])
            out[some] |= (2 * np.diff(ones[first]) > counts[some]).astype(_U) << _U(bit)
    return out


def _fingerprint(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprints(data, bounds, shingle) for _, data, bounds in slices(batch.column("text"))]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found).view(np.int64))], [batch.schema.names[0], "fingerprint"])

    return run


class Trees:
    """BK-trees of several groups, built and searched for all groups at once."""

    def __init__(self, group: np.ndarray, prints: np.ndarray):
        order = np.argsort(group, kind="stable")
        group, self.prints = group[order], prints[order]
        new = np.concatenate([[True], group[1:] != group[:-1]]) if len(group) else np.zeros(0, bool)
        self.root = np.flatnonzero(new)[np.cumsum(new) - 1] if len(group) else np.zeros(0, np.int64)
        rest = np.flatnonzero(~new)
        above = self.root[rest]
        nodes, edges = [], []
        while len(rest):
            # All that are equally far from a node go below it by one edge; the first is that edge's child.
            edge = above * (BITS + 1) + np.bitwise_count(self.prints[rest] ^ self.prints[above])
            by_edge = np.argsort(edge, kind="stable")
            rest, edge = rest[by_edge], edge[by_edge]
            first = np.concatenate([[True], edge[1:] != edge[:-1]])
            nodes.append(rest[first])
            edges.append(edge[first])
            above = rest[first][np.cumsum(first) - 1][~first]
            rest = rest[~first]
        self.node = np.concatenate(nodes) if nodes else np.zeros(0, np.int64)
        self.edge = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        by_edge = np.argsort(self.edge)
        self.node, self.edge = self.node[by_edge], self.edge[by_edge]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions within ``radius`` that connect all such pairs.

        Everything below an edge no longer than the radius is linked to the node
        above it.  A search that links to that node therefore skips those edges:
        a cloud of near copies takes no comparison of all its pairs."""
        waiting = [(np.arange(len(self.prints)), self.root)]
        while waiting:
            asking, at = waiting.pop()
            if len(asking) > _PAIRS:
                waiting += [(asking[_PAIRS:], at[_PAIRS:])]
                asking, at = asking[:_PAIRS], at[:_PAIRS]
            far = np.bitwise_count(self.prints[asking] ^ self.prints[at]).astype(np.int64)
            near = far <= radius
            yield asking[near], at[near]
            least = np.where(near, radius + 1, far - radius)
            low = np.searchsorted(self.edge, at * (BITS + 1) + least)
            high = np.searchsorted(self.edge, at * (BITS + 1) + np.minimum(far + radius, BITS), side="right")
            n = np.maximum(high - low, 0)
            if n.any():
                child = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
                waiting.append((np.repeat(asking, n), self.node[child]))


def _join_up(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position connected with each of n positions."""
    label = np.arange(n)
    for a, b in links:
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    return label


def _link(radius: int):
    def run(table: pa.Table) -> pa.Table:
        trees = Trees(np.asarray(table.column("tree")), np.asarray(table.column("fingerprint")).view(_U))
        label = _join_up(len(trees.prints), trees.links(radius))
        linked = np.flatnonzero(label != np.arange(len(label)))
        prints = trees.prints.view(np.int64)
        return pa.table({"src": prints[linked], "dst": prints[label[linked]]})

    return run


def _block_pairs(radius: int) -> list[Column]:
    """A key for the values of each two of a fingerprint's blocks."""
    cuts = [i * BITS // (radius + 2) for i in range(radius + 3)]
    values = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in pairwise(cuts)]
    return [F.xxhash64(F.lit(i), F.lit(j), values[i], values[j]) for i, j in combinations(range(radius + 2), 2)]


def _look_up(rows: DataFrame, key: str, table: DataFrame, spread: str) -> DataFrame:
    """Join rows with the one table row of their key.  Rows of a key that many
    share are dealt over ``SALTS`` tasks by ``spread``."""
    copies = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")).join(copies, [key, "salt"]).drop("salt")


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Components of different fingerprints (column ``fingerprint``) linked at
    up to ``radius`` differing bits: (fingerprint, component), for those with a
    link to another."""
    if not 0 <= radius < BITS:
        raise ValueError(f"radius must lie in 0 to {BITS - 1}")
    keys = _block_pairs(radius)
    blocks = prints.select("fingerprint", F.explode(F.array(*keys)).alias("block"))
    large = blocks.groupBy("block").count().where(F.col("count") > SLICE)
    slices_ = blocks.join(large, "block", "left").withColumn("n", F.ceil(F.coalesce("count", F.lit(1)) / SLICE).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), "n").cast("int")
    pairs = slices_.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).select(
        "fingerprint", F.xxhash64("block", F.least(own, "other"), F.greatest(own, "other")).alias("tree")
    )
    groups = max(1, prints.count() * len(keys) // _PER_GROUP)
    found = pairs.withColumn("part", F.pmod("tree", F.lit(groups))).groupBy("part").applyInArrow(_link(radius), "src long, dst long")
    return connected_components(found).select(F.col("vertex").alias("fingerprint"), "component")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``fingerprint`` (a signed 64-bit number) and
    ``component_id``, the smallest id of the documents it is linked with.

    Words are lower-cased (A to Z) runs of anything but ASCII white space.  Texts
    shorter than a shingle count as one; null and empty texts have fingerprint
    zero and are linked like any other.  Repeated rows stay.
    """
    rows = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"))
    schema = StructType([rows.schema["id"]]).add("fingerprint", "long")
    found = written(rows.mapInArrow(_fingerprint(shingle), schema), "fingerprints")
    smallest = found.groupBy("fingerprint").agg(F.min("id").alias("least"))
    components = linked_fingerprints(smallest.select("fingerprint"), radius)
    linked = smallest.join(components, "fingerprint")
    names = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = _look_up(linked, "component", names, "fingerprint").select("fingerprint", "component_id")
    by_print = smallest.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return _look_up(found, "fingerprint", by_print, "id").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of each near-duplicate group, all
    columns kept.  Rows that repeat an id share its fate; a row without an id is
    never dropped.  Otherwise as :func:`near_duplicate_groups`."""
    groups = near_duplicate_groups(docs.where(column(id_col).isNotNull()), shingle, radius, id_col, text_col)
    copies = groups.where(column(id_col) != F.col("component_id")).select(column(id_col).alias("copy")).distinct()
    rows = nest(docs, text_col, id=column(id_col))
    return unnest(rows.join(copies, rows["id"] == copies["copy"], "left_anti"), docs.columns, text_col)
