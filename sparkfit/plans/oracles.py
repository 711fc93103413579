"""Reference SQL for DuckDB, one ``.sql`` file per query in the ``sql`` folder beside this module.

Each statement reads the stored tables as views named after them and states
what its query returns, with the same parameters as the query's defaults. They
serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
