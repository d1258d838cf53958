"""DuckDB reference SQL for the batch jobs, one file per job named after it.

Each file reads the raw tables as views named after them and states what
the job returns; the tests compare every job with its file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
