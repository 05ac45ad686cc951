"""Keeping the daily inflow split current as ledger batches arrive.

Each batch's stablecoin transfers into the pool are stored, and of each
transaction only what the report reads.  The days that a batch has rows on are
then recomputed from what is stored for them, whichever side came first; a
transfer and its transaction share their day, so other days are neither read nor
changed.  Batches are committed one by one, so a stopped run resumes after the
last committed batch and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.config import ProtocolConfig
from ledgerlens.operators.selection import select_transfers
from ledgerlens.plans.reports import inflow_split
from ledgerlens.session import ensure_utc
from ledgerlens.sources.ledger import Ledger
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.store import BatchLog, EventStore, UpsertLog

REPORT_KEY = ["time_period"]
#: What the report needs of a transaction; ``data`` keeps the method selector only.
CALLS = StructType([f for f in SCHEMAS["chain_txs"].fields if f.name in ("tx_hash", "block_time", "to_address", "data")])


class IncrementalInflowSplit:
    def __init__(self, spark: SparkSession, root: str, registry: DataFrame):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.registry = registry
        self.cfg = ProtocolConfig.from_registry(registry)
        self.transfers = EventStore(spark, f"{self.root}/token_transfers", SCHEMAS["token_transfers"], ["tx_hash", "log_index"])
        self.txs = EventStore(spark, f"{self.root}/chain_txs", CALLS, ["tx_hash"])
        self.report_log = UpsertLog(spark, f"{self.root}/report", REPORT_KEY)
        self.batches = BatchLog(spark, self.root)

    def apply(self, batch_id: str, transfers: DataFrame | None, txs: DataFrame | None) -> bool:
        """Merge one batch and refresh the days it touches; False if already done."""
        if self.batches.done(batch_id):
            return False
        self.merge(transfers, txs)
        self.batches.commit(batch_id)
        return True

    def merge(self, transfers: DataFrame | None, txs: DataFrame | None) -> None:
        """Store new rows and recompute their days."""
        days = set()
        if transfers is not None:
            days |= self.transfers.insert_new(select_transfers(transfers, self.cfg.stable, recipient=self.cfg.pool))
        if txs is not None:
            days |= self.txs.insert_new(txs.withColumn("data", F.substring("data", 1, 4)))
        ledger = Ledger(
            txs=self.txs.read(days), logs=None, tokens=self.transfers.read(days), nfts=None,
            registry=self.registry, unique_events=True, config=self.cfg,
        )
        self.report_log.append(inflow_split(self.spark, ledger, "day"))

    def report(self) -> DataFrame:
        cur = self.report_log.current()
        if cur is None:
            return self.spark.createDataFrame(
                [], "time_period timestamp, total_usdc_volume double, paydown_usdc_volume double, "
                "total_transfers bigint, paydown_transfers bigint"
            )
        return cur.select(
            "time_period", "total_usdc_volume", "paydown_usdc_volume", "total_transfers", "paydown_transfers"
        ).orderBy(F.col("time_period").desc())
