"""From raw documents to a training mixture, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with
the columns of ``documents``.  Its result is written before the next stage reads
it, so a stage works on exactly what the one before kept, and a lost executor
costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.corpus_jobs import toxicity_chain
from ledgerlens.llm.decontaminate import drop_contaminated
from ledgerlens.llm.mixing import sample_mixture
from ledgerlens.llm.passages import remove_repeated_passages
from ledgerlens.llm.simhash import keep_one_of_each_group
from ledgerlens.llm.tables import read_table, written
from ledgerlens.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity chain rejects."""
    return drop_toxic(docs, toxicity_chain(spark, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs, shingle=4, radius=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return remove_repeated_passages(docs, window=13)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold text of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents towards the mixture's target weights."""
    return sample_mixture(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("mixture", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs
