"""Validating ingestion of raw ledger files into clean tables by day.

Each job reads raw files with the table's declared schema, tags every row
with the first rule it breaks, writes the failing rows to a quarantine table
with that reason, keeps one row per key among the valid rows, and writes the
clean table partitioned by ``block_date``.

The job writes into a folder it is given (or a new one under the shared
folder) and never replaces existing data: running it twice on the same input
gives two identical tables.  Among copies of a key it keeps the smallest
row, so the result does not depend on file order or redelivery.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerlens.functions.time import utc_date
from ledgerlens.session import ensure_utc, run_dir
from ledgerlens.sources.ledger import table_path
from ledgerlens.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class ChainClock:
    """Block timing of the chain: ``genesis`` at ``genesis_block``, then a
    block every ``block_seconds``."""

    genesis: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc)
    genesis_block: int = 29_000_000
    block_seconds: int = 2

    def expected_time(self, block_number: Column) -> Column:
        base = int(self.genesis.timestamp())
        secs = F.lit(base) + F.lit(self.block_seconds) * (block_number - F.lit(self.genesis_block))
        return F.timestamp_seconds(secs)


KEYS = {
    "chain_txs": ["tx_hash"],
    "event_logs": ["tx_hash", "log_index"],
    "token_transfers": ["tx_hash", "log_index"],
    "nft_transfers": ["tx_hash", "log_index"],
}


def _len_is(col: str, n: int) -> Column:
    return F.coalesce(F.length(col) == n, F.lit(False))


def _rules(table: str, clock: ChainClock) -> list[tuple[str, Column]]:
    """(reason, condition that holds for a valid row), checked in order."""
    time_ok = F.coalesce(F.col("block_time") == clock.expected_time(F.col("block_number")), F.lit(False))
    rules = [("bad_tx_hash", _len_is("tx_hash", 32))]
    if table == "chain_txs":
        rules += [
            ("bad_from_address", _len_is("from_address", 20)),
            ("bad_to_address", F.col("to_address").isNull() | _len_is("to_address", 20)),
        ]
    else:
        rules += [
            ("bad_log_index", F.coalesce(F.col("log_index") >= 0, F.lit(False))),
            ("bad_contract_address", _len_is("contract_address", 20)),
        ]
    if table == "event_logs":
        for t in ("topic0", "topic1", "topic2", "topic3"):
            rules.append((f"bad_{t}", F.col(t).isNull() | _len_is(t, 32)))
    if table in ("token_transfers", "nft_transfers"):
        amount = "value" if table == "token_transfers" else "token_id"
        rules += [
            ("bad_from_address", _len_is("from_address", 20)),
            ("bad_to_address", _len_is("to_address", 20)),
            (f"bad_{amount}", F.coalesce(F.col(amount) >= 0, F.lit(False))),
        ]
    rules.append(("bad_block_time", time_ok))
    return rules


def validate(df: DataFrame, table: str, clock: ChainClock = ChainClock()) -> DataFrame:
    """Add ``reject_reason``: the first rule the row breaks, NULL when valid."""
    reason = None
    for name, ok in _rules(table, clock):
        reason = F.when(~ok, F.lit(name)) if reason is None else reason.when(~ok, F.lit(name))
    return df.withColumn("reject_reason", reason)


def keep_one_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the smallest row, so the choice is deterministic."""
    others = [c for c in df.columns if c not in key]
    agg = df.groupBy(*key).agg(F.min(F.struct(*others)).alias("_row"))
    return agg.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])


@dataclass(frozen=True)
class IngestResult:
    clean_path: str
    quarantine_path: str


def ingest_table(
    spark: SparkSession,
    table: str,
    raw_path: str,
    output_root: str,
    clock: ChainClock = ChainClock(),
) -> IngestResult:
    """Validate, quarantine, deduplicate and write one raw table by day."""
    ensure_utc(spark)
    raw = spark.read.schema(SCHEMAS[table]).parquet(raw_path)
    tagged = validate(raw, table, clock)
    clean_path = f"{output_root}/{table}"
    quarantine_path = f"{output_root}/quarantine/{table}"
    (
        tagged.where(F.col("reject_reason").isNotNull())
        .withColumn("ingested_at", F.current_timestamp())
        .write.mode("errorifexists")
        .parquet(quarantine_path)
    )
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    clean = keep_one_per_key(valid, KEYS[table]).withColumn("block_date", utc_date("block_time"))
    # Range partitioning keeps a day's rows in few files and splits a hot
    # day across tasks by key.
    clean = clean.repartitionByRange("block_date", *KEYS[table])
    clean.write.mode("errorifexists").partitionBy("block_date").parquet(clean_path)
    return IngestResult(clean_path, quarantine_path)


def _ingest(spark: SparkSession, source: str, table: str, output_root: str | None) -> DataFrame:
    root = output_root or run_dir(spark, "ingest")
    res = ingest_table(spark, table, table_path(spark, source, table), root)
    cols = [f.name for f in SCHEMAS[table].fields] + ["block_date"]
    # Without rows there are no files to infer a schema from.
    schema = StructType([*SCHEMAS[table].fields, StructField("block_date", DateType())])
    return spark.read.schema(schema).parquet(res.clean_path).select(*cols)


def ingest_chain_txs(spark: SparkSession, source: str, output_root: str | None = None) -> DataFrame:
    """Clean transaction table by day, one row per valid transaction hash."""
    return _ingest(spark, source, "chain_txs", output_root)


def ingest_event_logs(spark: SparkSession, source: str, output_root: str | None = None) -> DataFrame:
    """Clean event table by day, one row per valid (tx_hash, log_index)."""
    return _ingest(spark, source, "event_logs", output_root)


def ingest_token_transfers(spark: SparkSession, source: str, output_root: str | None = None) -> DataFrame:
    """Clean fungible-transfer table by day, one row per valid event."""
    return _ingest(spark, source, "token_transfers", output_root)


def ingest_nft_transfers(spark: SparkSession, source: str, output_root: str | None = None) -> DataFrame:
    """Clean NFT-transfer table by day, one row per valid event."""
    return _ingest(spark, source, "nft_transfers", output_root)


def ingest_ledger(spark: SparkSession, source: str, output_root: str | None = None) -> str:
    """Ingest all four chain tables and copy the registry; returns the folder.

    The folder can be read back with ``load_ledger(..., unique_events=True)``,
    which lets every report skip its deduplication step.
    """
    root = output_root or run_dir(spark, "ingest")
    for t in KEYS:
        ingest_table(spark, t, table_path(spark, source, t), root)
    reg = spark.read.schema(SCHEMAS["protocol_registry"]).parquet(table_path(spark, source, "protocol_registry"))
    reg.write.mode("errorifexists").parquet(f"{root}/protocol_registry")
    return root
