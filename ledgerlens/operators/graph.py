"""Graph jobs as iterated DataFrame joins.

Both jobs run a loop of joins on the driver, one Spark job per round.  The
number of rounds follows the graph's shape (path lengths), never the data
volume, and each round's state is written to the cluster's shared folder, so
lineage stays short and a lost executor costs part of one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import run_dir

#: Rows that share one looked-up key spread over so many tasks.
SALTS = 8


def _cut(df: DataFrame) -> DataFrame:
    path = run_dir(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _look_up(rows: DataFrame, key: str, spread: Column, table: DataFrame, table_key: str) -> DataFrame:
    """Left join of many rows with at most one table row per key.  A key that
    most rows share (a hub, a giant component) is dealt over ``SALTS`` tasks,
    each with its own copy of the table row."""
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (
        rows.withColumn("_salt", F.pmod(F.hash(spread), F.lit(SALTS)))
        .join(copies.withColumnRenamed(table_key, key), [key, "_salt"], "left")
        .drop("_salt")
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected connected components: (vertex, component) with the
    component named by its smallest vertex (binary order is unsigned bytes).

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label.  It stops when no label changes.
    """
    und = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    und = _cut(und)
    labels = _cut(und.groupBy(F.col("a").alias("v")).agg(F.least(F.min("b"), F.first("a")).alias("c")))
    while True:
        near = _look_up(und, "b", F.col("a"), labels, "v").groupBy(F.col("a").alias("v")).agg(F.min("c").alias("n"))
        step = _cut(labels.join(near, "v").select("v", F.least("c", "n").alias("c"), F.col("c").alias("old")))
        # Only labels that are no component's name yet lead further.
        used = step.select(F.col("c").alias("v")).distinct()
        onward = step.where(F.col("v") != F.col("c")).select("v", F.col("c").alias("to")).join(used, "v", "left_semi")
        labels = _cut(_look_up(step, "c", F.col("v"), onward, "v").select("v", F.coalesce("to", "c").alias("c"), "old"))
        done = labels.where(F.col("c") != F.col("old")).isEmpty()
        labels = labels.select("v", "c")
        if done:
            return labels.select(F.col("v").alias("vertex"), F.col("c").alias("component"))


def shortest_hops(edges: DataFrame, starts: DataFrame, target: bytes, group: str = "group") -> DataFrame:
    """Breadth-first search per group: fewest edges from the group's start
    to ``target`` along directed edges (group, src, dst).

    Returns (group, hops) for groups where the target is reachable.  Each
    round expands the frontier by one join and drops nodes already seen; the
    search ends when no group has a frontier left.
    """
    e = edges.select(group, "src", "dst").distinct()
    frontier = starts.select(group, F.col("start").alias("node")).distinct().withColumn("d", F.lit(0))
    seen = frontier.select(group, "node")
    found = None
    t = F.lit(target)
    while True:
        frontier = _cut(frontier)
        hit = frontier.where(F.col("node") == t).groupBy(group).agg(F.min("d").alias("hops"))
        hit = _cut(hit)
        found = hit if found is None else found.unionByName(hit)
        live = frontier.join(hit.select(group), group, "left_anti")
        if live.limit(1).count() == 0:
            break
        nxt = (
            live.join(e, (live[group] == e[group]) & (live["node"] == e["src"]))
            .select(live[group], e["dst"].alias("node"), (live["d"] + 1).alias("d"))
            .distinct()
            .join(seen, [group, "node"], "left_anti")
        )
        nxt = _cut(nxt)
        seen = _cut(seen.unionByName(nxt.select(group, "node")))
        frontier = nxt
    return found.select(group, F.col("hops").cast("int"))
