"""Lending-protocol analytics on Spark.

The package turns the raw ledger of an EVM chain (transactions, event logs,
fungible-token transfers and NFT transfers) plus a small protocol registry
into reports on a collateralised lending pool: inflows, deposits, early
repayments, defaults, the redemption queue and pool APR.

Layout:

* ``sources``   -- declared schemas, table readers, validating ingestion jobs
                   and idempotent merges of arriving batches.
* ``functions`` -- column expressions: 256-bit word decoding, selectors,
                   time buckets and amount scaling.
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks
                   (selection, decoding jobs, joins of transfer legs,
                   aggregations, windows, top-k, graph and matching jobs).
* ``plans``     -- the reports, each a function ``(spark, source)`` where
                   ``source`` is a ledger folder or a :class:`Ledger`.
* ``streaming`` -- Structured Streaming versions of the daily reports.
"""

from ledgerlens.config import ProtocolConfig
from ledgerlens.sources.ledger import Ledger, as_ledger, load_ledger

__all__ = ["Ledger", "ProtocolConfig", "as_ledger", "load_ledger"]
