"""Reports and jobs built from the operators.

Several reports ship a DuckDB statement of what they compute, in a ``.sql``
file beside their code and named after the report; the tests run it over the
same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
