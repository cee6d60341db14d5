"""Reference SQL for some jobs, written independently for DuckDB.

Each ``<job>.sql`` file beside this module states in plain SQL what the job of
that name returns, over the tables registered as views under their names.
Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every reference SQL file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
