"""Idempotent merges of arriving ledger batches into stored tables.

A batch is merged by key: new keys are inserted, existing keys are left as
stored.  Each merged batch is recorded, so a restarted run skips what is
already committed, and replaying any batch changes nothing.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import ensure_utc
from ledgerlens.sources.ingest import KEYS
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.store import BatchLog, EventStore


class LedgerMerger:
    """Stored copies of the chain tables under ``root``, one folder each."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def store(self, table: str) -> EventStore:
        return EventStore(self.spark, f"{self.root}/{table}", SCHEMAS[table], KEYS[table])

    def merge(self, table: str, batch_id: str, batch: DataFrame) -> bool:
        """Merge one batch; returns False when it was already committed."""
        log = BatchLog(self.spark, f"{self.root}/{table}")
        if log.done(batch_id):
            return False
        self.store(table).insert_new(batch)
        log.commit(batch_id)
        return True

    def merge_all(self, table: str, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
        for batch_id, batch in batches:
            self.merge(table, batch_id, batch)
        return self.table(table)

    def table(self, table: str) -> DataFrame:
        """The stored table with the input's columns."""
        return self.store(table).read().select(*[f.name for f in SCHEMAS[table].fields])
