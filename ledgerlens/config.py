"""Protocol configuration taken from the ``protocol_registry`` table.

The registry is a fixed, tiny table (one row per contract, token, NFT
collection, method selector or event signature), so it is read once on the
driver and held as plain Python bytes.  Its size is checked before it is
collected: a registry is configuration, never data that grows with the chain.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Mapping

from pyspark.sql import DataFrame

# Largest registry accepted; the real one has a few dozen rows at most.
MAX_REGISTRY_ROWS = 10_000

# Mint source / burn target address, and the same left-padded to a topic word.
ZERO_ADDRESS = bytes(20)
ZERO_WORD = bytes(32)


@dataclass(frozen=True)
class RegistryEntry:
    name: str
    kind: str
    value: bytes
    decimals: int | None = None
    start_block: int | None = None


@dataclass(frozen=True)
class ProtocolConfig:
    """Addresses, selectors, event signatures and token decimals by name."""

    entries: Mapping[str, RegistryEntry] = field(default_factory=dict)

    @classmethod
    def from_registry(cls, registry: DataFrame) -> "ProtocolConfig":
        rows = (
            registry.select("name", "kind", "value_bytes", "decimals", "start_block")
            .limit(MAX_REGISTRY_ROWS + 1)
            .collect()
        )
        if len(rows) > MAX_REGISTRY_ROWS:
            raise ValueError(
                f"protocol registry has more than {MAX_REGISTRY_ROWS} rows; "
                "it must be configuration, not data"
            )
        entries = {}
        for r in rows:
            entries[r["name"]] = RegistryEntry(
                name=r["name"],
                kind=r["kind"],
                value=bytes(r["value_bytes"]),
                decimals=r["decimals"],
                start_block=r["start_block"],
            )
        return cls(entries)

    @classmethod
    def from_values(cls, entries: list[RegistryEntry]) -> "ProtocolConfig":
        return cls({e.name: e for e in entries})

    def entry(self, name: str) -> RegistryEntry:
        try:
            return self.entries[name]
        except KeyError:
            raise KeyError(f"registry has no entry named {name!r}") from None

    def value(self, name: str) -> bytes:
        return self.entry(name).value

    def decimals(self, name: str, default: int | None = None) -> int:
        d = self.entry(name).decimals
        if d is None:
            if default is None:
                raise ValueError(f"registry entry {name!r} has no decimals")
            return default
        return d

    def start_block(self, name: str) -> int | None:
        return self.entry(name).start_block

    def names_of_kind(self, kind: str) -> list[str]:
        return sorted(n for n, e in self.entries.items() if e.kind == kind)

    def by_kind(self, kind: str) -> dict[str, bytes]:
        return {n: self.entries[n].value for n in self.names_of_kind(kind)}

    # Names used throughout the reports.
    @property
    def pool(self) -> bytes:
        return self.value("pool")

    @property
    def redeemer(self) -> bytes:
        return self.value("redeemer")

    @property
    def router(self) -> bytes:
        return self.value("router")

    @property
    def stable(self) -> bytes:
        return self.value("stable")

    @property
    def collateral(self) -> bytes:
        return self.value("collateral")

    @property
    def loan_nfts(self) -> list[bytes]:
        return [self.value("loan_nft_a"), self.value("loan_nft_b")]

    @property
    def stable_decimals(self) -> int:
        return self.decimals("stable", 6)

    @property
    def share_decimals(self) -> int:
        return self.decimals("pool", 6)

    @property
    def collateral_decimals(self) -> int:
        return self.decimals("collateral", 8)

    @property
    def pool_start(self) -> int | None:
        return self.start_block("pool")

    @property
    def redeemer_start(self) -> int | None:
        return self.start_block("redeemer")

    def registry_addresses(self) -> list[bytes]:
        """Every contract, token and NFT collection address in the registry."""
        return [
            e.value for e in self.entries.values() if e.kind in ("contract", "token", "nft")
        ]
