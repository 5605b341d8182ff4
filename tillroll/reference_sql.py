"""Reference SQL kept beside the queries it describes.

Some queries have an equivalent plain-SQL statement (``<query>.sql`` next to
the module that implements the query). The statements read the input tables
by name and use the queries' default parameters; the test suite runs them on
DuckDB over the same Parquet files and compares results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every query with a reference statement."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
