"""Declared schemas of the ledger tables.

Addresses are 20-byte binary, hashes, topics and words 32-byte binary, times
UTC timestamps and amounts ``decimal(38,0)`` in token base units.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(38, 0)

CHAIN_TXS = StructType(
    [
        StructField("tx_hash", BinaryType()),
        StructField("block_number", LongType()),
        StructField("block_time", TimestampType()),
        StructField("from_address", BinaryType()),
        StructField("to_address", BinaryType()),
        StructField("value", AMOUNT),
        StructField("gas_used", LongType()),
        StructField("success", BooleanType()),
        StructField("data", BinaryType()),
    ]
)

EVENT_LOGS = StructType(
    [
        StructField("tx_hash", BinaryType()),
        StructField("log_index", IntegerType()),
        StructField("block_number", LongType()),
        StructField("block_time", TimestampType()),
        StructField("contract_address", BinaryType()),
        StructField("topic0", BinaryType()),
        StructField("topic1", BinaryType()),
        StructField("topic2", BinaryType()),
        StructField("topic3", BinaryType()),
        StructField("data", BinaryType()),
    ]
)

TOKEN_TRANSFERS = StructType(
    [
        StructField("tx_hash", BinaryType()),
        StructField("log_index", IntegerType()),
        StructField("block_number", LongType()),
        StructField("block_time", TimestampType()),
        StructField("contract_address", BinaryType()),
        StructField("from_address", BinaryType()),
        StructField("to_address", BinaryType()),
        StructField("value", AMOUNT),
    ]
)

NFT_TRANSFERS = StructType(
    [
        StructField("tx_hash", BinaryType()),
        StructField("log_index", IntegerType()),
        StructField("block_number", LongType()),
        StructField("block_time", TimestampType()),
        StructField("contract_address", BinaryType()),
        StructField("from_address", BinaryType()),
        StructField("to_address", BinaryType()),
        StructField("token_id", AMOUNT),
    ]
)

PROTOCOL_REGISTRY = StructType(
    [
        StructField("name", StringType()),
        StructField("kind", StringType()),
        StructField("value_bytes", BinaryType()),
        StructField("decimals", IntegerType()),
        StructField("start_block", LongType()),
    ]
)

LOAN_TERMS = StructType(
    [
        StructField("loan_id", LongType()),
        StructField("principal", AMOUNT),
        StructField("rate_bps", IntegerType()),
        StructField("interval_days", IntegerType()),
        StructField("num_payments", IntegerType()),
        StructField("instalment", AMOUNT),
    ]
)

SCHEMAS = {
    "chain_txs": CHAIN_TXS,
    "event_logs": EVENT_LOGS,
    "token_transfers": TOKEN_TRANSFERS,
    "nft_transfers": NFT_TRANSFERS,
    "loan_terms": LOAN_TERMS,
    "protocol_registry": PROTOCOL_REGISTRY,
}

# Tables whose rows are events keyed by (tx_hash, log_index); redelivered
# copies of an event are identical rows.
EVENT_TABLES = ("event_logs", "token_transfers", "nft_transfers")
EVENT_KEY = ["tx_hash", "log_index"]
