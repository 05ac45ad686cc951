"""Wallets that may belong together: those with similar counterparties, and those
that pass tokens in a circle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import ZERO_ADDRESS
from ledgerlens.functions.words import ADDRESS_BYTES
from ledgerlens.operators.carry import so_far
from ledgerlens.session import written
from ledgerlens.sources.ledger import Ledger, as_ledger

DEC = "decimal(38,0)"
MIN_COUNTERPARTIES = 5
WALLETS_PER_BLOCK = 4_096
SIGNATURE = [f"bits{i}" for i in range(4)]


def _between_wallets(ledger: Ledger, transfers: DataFrame) -> DataFrame:
    own = [F.lit(a) for a in [ZERO_ADDRESS, *ledger.cfg.registry_addresses()]]
    frm, to = F.col("from_address"), F.col("to_address")
    return transfers.where(~frm.isin(own) & ~to.isin(own) & (frm != to))


def _indexed(members: DataFrame, smallest: int) -> tuple[DataFrame, DataFrame]:
    """The sets' rows (owner, member, ...), and those of each set's rarest members: two
    sets that share a third of all their members have one of these in common."""
    members = written(members, "similar-sets")
    bit = "pmod(xxhash64(member), 256)"
    signature = [F.expr(f"bit_xor(if({bit} div 64 = {i}, shiftleft(1L, cast({bit} % 64 as int)), 0L))").alias(name) for i, name in enumerate(SIGNATURE)]
    sizes = members.groupBy("owner").agg(F.count(F.lit(1)).alias("size"), *signature).where(F.col("size") >= smallest)
    # Any order common to all sets will do; by classes of frequency it stays chunked.
    rarity = members.groupBy("member").agg(F.floor(F.log2(F.count(F.lit(1)))).alias("class"))
    rows = written(members.join(sizes, "owner").join(rarity, "member").withColumn("one", F.lit(1)), "similar-sets")
    placed = so_far(rows, ["class", "member"], F.struct("class", F.substring("member", 1, 1).alias("first")), ["owner"], total={"place": "one"})
    place, size = F.col("place").cast("long"), F.col("size")
    index = placed.where(place <= size - F.ceil(size / 3) + 1).select("owner", "member", "size", (size - place).alias("after"), *SIGNATURE)
    return rows, written(index, "similar-sets")


def _likely(index: DataFrame, per_block: int) -> DataFrame:
    """Pairs (a, b, size_a, size_b) that meet in the index and can be similar enough.

    A signature has a bit for each of 256 classes of members, set if the set has an odd
    number of them, so two sets differ in at least as many members as bits.
    """
    # At most one row for every `per_block` rows of the index.
    busy = index.groupBy("member").agg(F.ceil(F.count(F.lit(1)) / per_block).alias("blocks")).where(F.col("blocks") > 1)
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    own = F.array(F.pmod(F.xxhash64("owner"), blocks))
    every = F.sequence(F.lit(0).cast("long"), blocks - 1)

    def side(name: str, row: Column, column: Column) -> DataFrame:
        cut = index.join(F.broadcast(busy), "member", "left").withColumn("i", F.explode(row)).withColumn("j", F.explode(column))
        return cut.select("member", "i", "j", F.col("owner").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("size", "after", *SIGNATURE)))

    met = side("a", own, every).join(side("b", every, own), ["member", "i", "j"]).where(F.col("a") < F.col("b"))
    both = F.col("size_a") + F.col("size_b")
    # With a third of the union in common, at most half of both sizes together differs.
    differ = sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SIGNATURE)
    met = met.where((4 * F.least("size_a", "size_b") >= both) & (2 * differ <= both))
    pairs = met.groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("met"), F.least(F.min("after_a"), F.min("after_b")).alias("after"))
    # Other common members come later in both sets, and are missing in one set's index.
    beyond = F.ceil(F.greatest("size_a", "size_b") / 3) - 1
    return pairs.where(4 * (F.col("met") + F.least("after", beyond)) >= both).select("a", "b", "size_a", "size_b")


def similar_sets(members: DataFrame, per_block: int = WALLETS_PER_BLOCK, smallest: int = 1) -> DataFrame:
    """Pairs of sets that share at least a third of all their members: (a, b, shared,
    size_a, size_b) with a < b, from distinct rows (owner, member).

    Every set keeps only its rarest members as an index: two sets as similar as that
    have one of those in common.  Pairs that meet there are dropped if their sizes, their
    signatures, or the number of members they met at and can still share, rule the
    similarity out; the rest are counted exactly.  A member that very many sets share,
    and that is still among their rarest, brings them together block by block.
    """
    rows, index = _indexed(members, smallest)
    pairs = _likely(index, per_block)
    swap = F.col("size_a") <= F.col("size_b")
    pairs = pairs.withColumns({"small": F.when(swap, F.col("a")).otherwise(F.col("b")), "large": F.when(swap, F.col("b")).otherwise(F.col("a"))})
    common = pairs.join(rows.select(F.col("owner").alias("small"), "member"), "small").join(rows.select(F.col("owner").alias("large"), "member"), ["large", "member"])
    counted = common.groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
    return counted.where(4 * F.col("shared") >= F.col("size_a") + F.col("size_b")).select("a", "b", "shared", "size_a", "size_b")


def similar_wallets(spark: SparkSession, source) -> DataFrame:
    """Pairs of wallets that share at least a third of their counterparties, whatever
    tokens they moved.  Wallets with fewer than five are left out."""
    ledger = as_ledger(spark, source)
    moves = _between_wallets(ledger, ledger.tokens)
    side = lambda owner, member: F.struct(F.col(owner).alias("owner"), F.col(member).alias("member"))
    sides = F.array(side("from_address", "to_address"), side("to_address", "from_address"))
    found = similar_sets(moves.select(F.inline(sides)).distinct(), smallest=MIN_COUNTERPARTIES)
    return found.select(
        F.col("a").alias("wallet_a"), F.col("b").alias("wallet_b"), "shared", (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("similarity")
    )


def directed_triangles(edges: DataFrame) -> DataFrame:
    """Circles a -> b -> c -> a with a the smallest, from distinct edges (src, dst,
    amount): (a, b, c, passed) with ``passed`` the least amount on the way.

    Every triangle is built from its vertex with the fewest neighbours.  No vertex has
    many neighbours with more than it has itself, so a hub never pairs up all of its own.
    """
    ends = F.array("src", "dst")
    undirected = edges.groupBy(F.array_sort(ends).alias("pair")).agg(
        F.max(F.when(F.col("src") < F.col("dst"), F.col("amount"))).alias("up"), F.max(F.when(F.col("src") > F.col("dst"), F.col("amount"))).alias("down")
    ).select(F.col("pair")[0].alias("x"), F.col("pair")[1].alias("y"), "up", "down")
    undirected = written(undirected, "triangles")
    degree = undirected.select(F.explode(F.array("x", "y")).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    ranked = undirected.join(degree.select(F.col("v").alias("x"), F.col("d").alias("dx")), "x").join(degree.select(F.col("v").alias("y"), F.col("d").alias("dy")), "y")
    x, y = F.struct(F.col("dx").alias("d"), F.col("x").alias("v")), F.struct(F.col("dy").alias("d"), F.col("y").alias("v"))
    rising = x < y
    ordered = written(ranked.select(
        F.when(rising, x).otherwise(y).alias("lo"), F.when(rising, y).otherwise(x).alias("hi"),
        F.when(rising, F.col("up")).otherwise(F.col("down")).alias("to"), F.when(rising, F.col("down")).otherwise(F.col("up")).alias("back"),
    ), "triangles")
    edge = lambda lo, hi, n: ordered.select(F.col("lo").alias(lo), F.col("hi").alias(hi), F.col("to").alias(f"to{n}"), F.col("back").alias(f"back{n}"))
    found = edge("u", "v", 1).join(edge("u", "w", 2), "u").where(F.col("v") < F.col("w")).join(edge("v", "w", 3), ["v", "w"])
    way = lambda a, b, c, *amounts: F.struct(F.array(F.col(a)["v"], F.col(b)["v"], F.col(c)["v"]).alias("way"), F.array(*amounts).alias("amounts"))
    circles = found.select(F.inline(F.array(way("u", "v", "w", "to1", "to3", "back2"), way("u", "w", "v", "to2", "back3", "back1"))))
    circles = circles.where(~F.exists("amounts", lambda a: a.isNull()))
    start = F.array_position("way", F.array_min("way")).cast("int")
    turned = lambda i: F.element_at("way", ((start - 1 + i) % 3 + 1).cast("int"))
    return circles.select(turned(0).alias("a"), turned(1).alias("b"), turned(2).alias("c"), F.array_min("amounts").alias("passed"))


def circular_transfers(spark: SparkSession, source) -> DataFrame:
    """Tokens that three wallets pass in a circle: a sign of one owner making transfers
    up.  ``passed_units`` is what can have gone all the way round, in base units."""
    ledger = as_ledger(spark, source)
    moves = _between_wallets(ledger, ledger.distinct(ledger.tokens.select("tx_hash", "log_index", "contract_address", "from_address", "to_address", "value")))
    # A wallet is a vertex of its own in each token.
    vertex = lambda party: F.concat("contract_address", party)
    edges = moves.groupBy(vertex("from_address").alias("src"), vertex("to_address").alias("dst")).agg(F.sum("value").cast(DEC).alias("amount"))
    wallet = lambda v: F.substring(v, -ADDRESS_BYTES, ADDRESS_BYTES)
    return directed_triangles(edges).select(
        F.expr(f"substring(a, 1, length(a) - {ADDRESS_BYTES})").alias("contract_address"), wallet("a").alias("wallet_a"), wallet("b").alias("wallet_b"),
        wallet("c").alias("wallet_c"), F.col("passed").alias("passed_units"),
    )
