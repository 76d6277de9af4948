"""Expected-result SQL kept beside the queries it describes.

Each ``<query>.sql`` file next to a module states, in DuckDB SQL over the
same tables, what that query returns.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def expected_sql(name: str) -> str | None:
    """The SQL text stating what query ``name`` returns, or ``None``."""
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    return hits[0].read_text() if hits else None


def all_expected_sql() -> dict[str, str]:
    """Every query name that has an expected-result SQL file, with its text."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
