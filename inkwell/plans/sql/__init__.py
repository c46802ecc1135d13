"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the tables as views named after them. Tests run
the file in DuckDB and compare its rows with the Spark query's rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
