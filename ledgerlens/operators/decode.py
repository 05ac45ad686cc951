"""Decoding jobs: raw logs and calls into typed tables.

Each job selects first and decodes only what it selected, so payloads of
other contracts can never fail it.  By default a value that does not fit
``decimal(38,0)`` fails the job; ``lenient=True`` keeps the row with a NULL
value and ``decode_error = true``.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.words import (
    call_arg,
    decode_uint,
    topic_address,
    word_overflows,
)
from ledgerlens.operators.selection import select_calls, select_events


def decode_event_data(
    logs: DataFrame,
    contract: bytes,
    topic0: bytes | Iterable[bytes],
    from_block: int | None = None,
    *,
    lenient: bool = False,
    what: str = "event data",
) -> DataFrame:
    """Events of one signature, or several, with ``amount`` = all of ``data`` as an integer."""
    sel = select_events(logs, contract, topic0, from_block)
    signatures = [topic0] if isinstance(topic0, bytes) else list(topic0)
    guard = (F.col("contract_address") == F.lit(contract)) & F.col("topic0").isin([F.lit(s) for s in signatures])
    return sel.withColumn(
        "amount", decode_uint("data", guard=guard, lenient=lenient, what=what)
    ).withColumn("decode_error", word_overflows("data"))


def decode_event_topics(
    logs: DataFrame,
    contract: bytes,
    topic0: "bytes | list[bytes]",
    from_block: int | None = None,
    *,
    amount_topic: str = "topic2",
    holder_topic: str = "topic1",
    lenient: bool = False,
) -> DataFrame:
    """Events whose amount and holder are indexed topics."""
    sel = select_events(logs, contract, topic0, from_block)
    sigs = [topic0] if isinstance(topic0, bytes) else list(topic0)
    guard = (F.col("contract_address") == F.lit(contract)) & F.col("topic0").isin(
        [F.lit(s) for s in sigs]
    )
    return sel.withColumn("holder", topic_address(holder_topic)).withColumn(
        "amount",
        decode_uint(amount_topic, guard=guard, lenient=lenient, what=f"{amount_topic} amount"),
    )


def decode_call_args(
    txs: DataFrame,
    to: "bytes | list[bytes]",
    selector: bytes,
    *,
    arg_index: int = 0,
    out: str = "arg",
    lenient: bool = False,
) -> DataFrame:
    """Calls of one method with the ``arg_index``-th argument as an integer.

    The argument is NULL when the call data is too short to hold it.
    """
    sel = select_calls(txs, to, selector)
    word = call_arg("data", arg_index)
    guard = F.substring("data", 1, len(selector)) == F.lit(selector)
    return sel.withColumn(out, decode_uint(word, guard=guard, lenient=lenient, what="call argument"))
