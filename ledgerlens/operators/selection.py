"""Selections on the raw tables.

Every predicate compares raw bytes with ``lit(bytes)`` so that it can reach
the Parquet scan as a pushed filter; nothing is compared through ``hex``.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ZERO_ADDRESS, ZERO_WORD
from ledgerlens.functions.words import starts_with_selector


def select_events(
    logs: DataFrame,
    contract: "bytes | Iterable[bytes] | None" = None,
    topic0: "bytes | Iterable[bytes] | None" = None,
    from_block: int | None = None,
) -> DataFrame:
    """Logs by emitter, signature and inclusive block floor."""
    cond = F.lit(True)
    if contract is not None:
        cond = cond & _eq_or_in("contract_address", contract)
    if topic0 is not None:
        cond = cond & _eq_or_in("topic0", topic0)
    if from_block is not None:
        cond = cond & (F.col("block_number") >= F.lit(from_block))
    return logs.where(cond)


def select_calls(
    txs: DataFrame,
    to: "bytes | Iterable[bytes] | None",
    selector: bytes | None = None,
    *,
    succeeded: bool | None = None,
) -> DataFrame:
    """Calls to a contract whose data begins with a method selector."""
    cond = F.lit(True)
    if to is not None:
        cond = cond & _eq_or_in("to_address", to)
    if selector is not None:
        cond = cond & starts_with_selector("data", selector)
    if succeeded is not None:
        cond = cond & (F.col("success") == F.lit(succeeded))
    return txs.where(cond)


def select_transfers(
    transfers: DataFrame,
    token: "bytes | Iterable[bytes] | None" = None,
    sender: bytes | None = None,
    recipient: bytes | None = None,
) -> DataFrame:
    """One token's transfers, optionally by party."""
    cond = F.lit(True)
    if token is not None:
        cond = cond & _eq_or_in("contract_address", token)
    if sender is not None:
        cond = cond & (F.col("from_address") == F.lit(sender))
    if recipient is not None:
        cond = cond & (F.col("to_address") == F.lit(recipient))
    return transfers.where(cond)


def select_touching(transfers: DataFrame, token: bytes, party: bytes) -> DataFrame:
    """A token's transfers with ``party`` on either side."""
    p = F.lit(party)
    return transfers.where(
        (F.col("contract_address") == F.lit(token))
        & ((F.col("from_address") == p) | (F.col("to_address") == p))
    )


def select_mints(transfers: DataFrame, contracts: Iterable[bytes]) -> DataFrame:
    """Transfers from the zero address in a list of contracts (tokens or NFTs)."""
    return transfers.where(
        F.col("contract_address").isin([F.lit(c) for c in contracts])
        & (F.col("from_address") == F.lit(ZERO_ADDRESS))
    )


def sign_supply_changes(
    transfer_logs: DataFrame,
    amount: str = "amount",
    out: str = "supply_change",
) -> DataFrame:
    """+amount for a mint (topic1 zero), -amount for a burn (topic2 zero), else 0.

    The mint test comes first; a NULL topic is not zero.
    """
    zero = F.lit(ZERO_WORD)
    a = F.col(amount)
    change = (
        F.when(F.coalesce(F.col("topic1") == zero, F.lit(False)), a)
        .when(F.coalesce(F.col("topic2") == zero, F.lit(False)), -a)
        .otherwise(F.lit(0).cast("decimal(38,0)"))
    )
    return transfer_logs.withColumn(out, change.cast("decimal(38,0)"))


def label_columns(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Project and rename; labels may contain spaces, brackets and dots."""
    return df.select([F.col(f"`{c}`").alias(label) for c, label in labels.items()])


def _eq_or_in(col: str, value: "bytes | Iterable[bytes]") -> Column:
    if isinstance(value, (bytes, bytearray)):
        return F.col(col) == F.lit(bytes(value))
    values = [bytes(v) for v in value]
    if len(values) == 1:
        return F.col(col) == F.lit(values[0])
    return F.col(col).isin([F.lit(v) for v in values])
