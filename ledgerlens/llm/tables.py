"""Shared steps of the corpus jobs: reading tables, keeping callers' columns
apart from working columns, and cutting lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import run_dir
from ledgerlens.sources.ledger import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, folder, name))


def column(name: str) -> Column:
    """A top-level column, whatever characters its name has."""
    return F.col("`" + name.replace("`", "``") + "`")


def nest(docs: DataFrame, text_col: str, **working: Column) -> DataFrame:
    """The caller's row as one struct column ``row``, so that no name can clash
    with working columns; the text stands beside it once, as ``text``."""
    rest = [column(c) for c in docs.columns if c != text_col]
    # A struct needs a field even where the text is the only column.
    filler = max([c for c in docs.columns if c.startswith("_row")], default="") + "_row"
    return docs.select(F.struct(F.lit(True).alias(filler), *rest).alias("row"), column(text_col).cast("string").alias("text"), *[v.alias(k) for k, v in working.items()])


def unnest(df: DataFrame, columns: list[str], text_col: str) -> DataFrame:
    """The caller's columns again, in their order."""
    return df.select(*[F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in columns])


def written(df: DataFrame, job: str) -> DataFrame:
    """Write to the cluster's shared folder and read back: later steps and lost
    executors restart from the files."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_by_bytes(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes in each."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch.column(column).fill_null("")).cast(pa.int64()))
        ends = np.cumsum(lengths)
        i, before = 0, 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(i, j - i)
            i, before = j, int(ends[j - 1])


def strings(data: np.ndarray, keep: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts made of the bytes of ``data`` where ``keep`` is set."""
    kept = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(kept[bounds]), pa.py_buffer(data[keep])).cast(pa.string())
