"""Sampling documents so that sources, languages and topics get target weights.

Tokens are added up per cell of source, language and topic.  Iterative
proportional fitting (raking) scales the cells, margin after margin, until every
margin has its target share.  A document is then drawn with the probability of
its cell.  Cells that are to grow beyond their tokens have their documents taken
several times: so many whole copies, and one more with the probability left over.

Targets default to tempered shares: a share raised to a power below one, which
evens out large and small values; topics become equal.  A topic is an area of
vocabulary: the signs of a few random projections of a document's different
words, each centred on the mean of its language.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.learning import add_up, different_words
from ledgerlens.llm.tables import column, nest, unnest, written
from ledgerlens.llm.wordspans import ALPHANUMERIC, find_words, slices

TOPIC_BITS = 3
TEMPER = 0.5
SHARE = 0.5
_TOLERANCE = 1e-3
_PATIENCE = 25  # rounds to go on while the margins come no closer; a tiny cell needs some to grow
_GAIN = 0.99


def _project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace texts by their number of words and their projections."""
    for batch in batches:
        tokens, places = [], []
        for _, data, bounds in slices(batch.column("text")):
            words = find_words(data, bounds, ALPHANUMERIC, lower=True)
            bucket, first = different_words(words, words.hashes(), 20)
            signs = ((bucket[:, None] >> np.arange(TOPIC_BITS)) & 1) * 2 - 1
            tokens.append(words.per_text)
            places.append(add_up(signs, first) / np.maximum(np.diff(first), 1)[:, None])
        if tokens:
            place = np.concatenate(places)
            columns = [batch.column("id"), batch.column("source"), batch.column("lang"), pa.array(np.concatenate(tokens), pa.int64()), *[pa.array(c.copy()) for c in place.T]]
            yield pa.RecordBatch.from_arrays(columns, ["id", "source", "lang", "tokens", *[f"at_{i}" for i in range(TOPIC_BITS)]])


def _tempered(shares: DataFrame, by: str, power: float) -> DataFrame:
    """(value, target share) of one margin."""
    total = shares.agg(F.sum(F.pow("tokens", F.lit(power)))).first()[0] or 1.0
    return shares.select(by, (F.pow("tokens", F.lit(power)) / total).alias("target"))


def rake(cells: DataFrame, sources: DataFrame, languages: dict[str, float], topics: dict[int, float]) -> DataFrame:
    """Scale ``tokens`` of (source, lang, topic) cells to target shares; adds
    ``weight``, the cell's target tokens over its own.

    Sources may be many: their factors stay in a table.  Languages and topics are
    few: one small matrix of sums per round comes to the driver.

    Rounds go on until the margins are met or come no closer.  Targets that cannot
    all be met, as where a source has one language only, are logged as a warning
    with the difference that remains."""
    spark = cells.sparkSession
    factor = {(lang, topic): 1.0 for lang in languages for topic in topics}
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    least, idle = float("inf"), 0
    while True:
        table = F.broadcast(spark.createDataFrame([(a, b, f) for (a, b), f in factor.items()] or [("", 0, 1.0)], "lang string, topic int, factor double"))
        scaled = cells.join(table, ["lang", "topic"])
        by_source = scaled.groupBy("source").agg(F.sum(F.col("tokens") * F.col("factor")).alias("now")).join(sources, "source")
        by_source = by_source.select("source", (F.col("target") * total / F.col("now")).alias("source_factor"))
        weighted = scaled.join(by_source, "source").withColumn("weight", F.col("factor") * F.col("source_factor"))
        sums = {(r["lang"], r["topic"]): r["n"] for r in weighted.groupBy("lang", "topic").agg(F.sum(F.col("tokens") * F.col("weight")).alias("n")).collect()}
        off = 0.0
        for place, targets in ((0, languages), (1, topics)):
            for value, target in targets.items():
                own = [k for k in sums if k[place] == value]
                now = sum(sums[k] for k in own) / max(total, 1)
                if now > 0:
                    off = max(off, abs(now / target - 1))
                    for k in own:
                        sums[k] *= target / now
                        factor[k] *= target / now
        if off < _TOLERANCE:
            break
        least, idle = (off, 0) if off < _GAIN * least else (least, idle + 1)
        if idle == _PATIENCE:
            logging.getLogger(__name__).warning("Languages and topics are up to %.1f%% off their target weights and come no closer", 100 * off)
            break
    return weighted.select("source", "lang", "topic", "tokens", "weight")


def _draw(seed: int) -> Column:
    """A number in [0, 1) that an id always gets."""
    return F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / F.lit(float(1 << 53))


def mixture(
    docs: DataFrame, share: float = SHARE, temper: float = TEMPER, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
) -> DataFrame:
    """Per document: its id, ``source``, ``lang``, ``topic``, ``tokens`` (words),
    ``weight`` (target over present tokens of its cell), ``probability`` to be in the
    sample, ``selected`` and ``copies``, how often it is in there.  The sample has
    about ``share`` of all tokens, copies counted.

    Null sources and languages are a value of their own, the empty string.  A text
    without words weighs as one token.  Rows that repeat an id are drawn alike."""
    rows = docs.select(
        column(id_col).alias("id"), column(text_col).cast("string").alias("text"),
        *[F.coalesce(column(c).cast("string"), F.lit("")).alias(name) for c, name in ((source_col, "source"), (lang_col, "lang"))],
    )
    schema = StructType([rows.schema["id"]]).add("source", "string").add("lang", "string").add("tokens", "long")
    for i in range(TOPIC_BITS):
        schema = schema.add(f"at_{i}", "double")
    placed = written(rows.mapInArrow(_project, schema), "mixture").withColumn("tokens", F.greatest("tokens", F.lit(1)))
    means = placed.groupBy("lang").agg(*[F.avg(f"at_{i}").alias(f"mean_{i}") for i in range(TOPIC_BITS)])
    topic = sum(((F.col(f"at_{i}") > F.col(f"mean_{i}")).cast("int") * (1 << i) for i in range(TOPIC_BITS)), F.lit(0))
    known = placed.join(F.broadcast(means), "lang").select("id", "source", "lang", topic.alias("topic"), "tokens")
    cells = written(known.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")), "mixture")

    margin = lambda by: cells.groupBy(by).agg(F.sum("tokens").alias("tokens"))
    small = lambda by, power: {r[by]: r["target"] for r in _tempered(margin(by), by, power).collect()}
    weights = written(rake(cells, _tempered(margin("source"), "source", temper), small("lang", temper), small("topic", 0.0)), "mixture")
    # The weights keep the sum of all tokens, so times the share they are mean numbers of copies.
    mean = F.col("weight") * float(share)
    chances = weights.select("source", "lang", "topic", "weight", F.least(F.lit(1.0), mean).alias("probability"), F.floor(mean).alias("whole"), (mean - F.floor(mean)).alias("rest"))
    drawn = known.join(chances, ["source", "lang", "topic"]).withColumn("copies", (F.col("whole") + (_draw(seed) < F.col("rest")).cast("int")).cast("int"))
    return drawn.select(F.col("id").alias(id_col), "source", "lang", "topic", "tokens", "weight", "probability", (F.col("copies") > 0).alias("selected"), "copies")


def sample_mixture(docs: DataFrame, share: float = SHARE, temper: float = TEMPER, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """The drawn documents, all columns kept, each as often as it has copies.  A row
    without an id has no draw and is left out.  Otherwise as :func:`mixture`."""
    drawn = mixture(docs, share, temper, seed, id_col, text_col, source_col, lang_col)
    ids = drawn.where("selected").groupBy(column(id_col).alias("drawn")).agg(F.max("copies").alias("copies"))
    rows = nest(docs, text_col, id=column(id_col))
    taken = rows.join(ids, rows["id"] == ids["drawn"]).select("row", "text", F.explode(F.sequence(F.lit(1), "copies")))
    return unnest(taken, docs.columns, text_col)
