"""Reference SQL for jobs whose result SQL can state: one ``sql/<job>.sql`` file per job.

Each file is a single DuckDB-dialect SELECT over the domain tables registered as views under
their table names, with the session time zone set to UTC. The tests compare every such job with
its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
