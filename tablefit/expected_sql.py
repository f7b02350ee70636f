"""Expected SQL of the queries whose result plain SQL can state.

Each ``.sql`` file beside the module that computes a query holds that query's
result in DuckDB's dialect, over the tables registered as views under their
names.  The tests run both and compare them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
