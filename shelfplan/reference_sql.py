"""DuckDB reference SQL for the queries, kept beside their operators.

Each ``<query>.sql`` file states, over the stored tables registered as views
under their own names, what the query of that name returns with its standard
parameters.  The test suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every ``.sql`` file in the package."""
    return {path.stem: path.read_text() for path in sorted(_ROOT.rglob("*.sql"))}
