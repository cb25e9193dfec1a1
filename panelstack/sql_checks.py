"""SQL statements that state what some queries return, for cross-checking.

Each ``.sql`` file beside the plan modules computes one query's result from
the landed tables (registered as views under their own names) in plain SQL
for an embedded analytical database. The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"


def load_check_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file beside the plans."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
