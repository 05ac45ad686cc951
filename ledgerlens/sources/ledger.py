"""Reading the ledger: one bundle of five DataFrames with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import ProtocolConfig
from ledgerlens.session import ensure_utc
from ledgerlens.sources.schemas import EVENT_KEY, SCHEMAS


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """``root/name.parquet`` if present, else the folder ``root/name``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if path_exists(spark, candidate):
        return candidate
    return f"{root}/{name}"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one ledger table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, root, name))


def scan_transactions(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "chain_txs")


def scan_logs(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "event_logs")


def scan_token_transfers(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "token_transfers")


def scan_nft_transfers(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "nft_transfers")


@dataclass
class Ledger:
    """The four chain tables, the agreed loan terms and the protocol registry.

    ``unique_events`` says the event tables already hold one row per
    (tx_hash, log_index), as the ingestion jobs write them; the raw tables
    carry redelivered copies, which every report removes after its filters.
    """

    txs: DataFrame | None
    logs: DataFrame | None
    tokens: DataFrame | None
    nfts: DataFrame | None
    registry: DataFrame | None
    unique_events: bool = False
    config: ProtocolConfig | None = field(default=None)
    terms: DataFrame | None = None

    @cached_property
    def cfg(self) -> ProtocolConfig:
        if self.config is not None:
            return self.config
        return ProtocolConfig.from_registry(self.registry)

    @property
    def spark(self) -> SparkSession:
        for df in (self.txs, self.logs, self.tokens, self.nfts, self.registry):
            if df is not None:
                return df.sparkSession
        return SparkSession.active()

    def distinct(self, events: DataFrame) -> DataFrame:
        """One row per (tx_hash, log_index).

        Copies are identical rows, so deduplicating after a filter or join is
        the same as deduplicating the whole table first, and much cheaper.
        """
        if self.unique_events:
            return events
        return events.dropDuplicates(EVENT_KEY)


def load_ledger(spark: SparkSession, root: str, *, unique_events: bool = False) -> Ledger:
    ensure_utc(spark)
    return Ledger(
        txs=scan_transactions(spark, root),
        logs=scan_logs(spark, root),
        tokens=scan_token_transfers(spark, root),
        nfts=scan_nft_transfers(spark, root),
        registry=scan_table(spark, root, "protocol_registry"),
        unique_events=unique_events,
        terms=scan_table(spark, root, "loan_terms") if path_exists(spark, table_path(spark, root, "loan_terms")) else None,
    )


def as_ledger(spark: SparkSession, source: "str | Ledger") -> Ledger:
    """Accept a folder of ledger tables or an already built :class:`Ledger`."""
    if isinstance(source, Ledger):
        ensure_utc(spark)
        return source
    return load_ledger(spark, source)
