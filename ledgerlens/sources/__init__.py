"""Schemas, table readers, ingestion and merges of the ledger tables."""
