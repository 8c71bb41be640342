"""DuckDB SQL that states the expected result of jobs simple enough for SQL.

Each ``<job>.sql`` file beside the job modules (batch and streaming) reads the raw tables as views
named after them and returns the job's rows; the tests compare the Spark job
with it.
"""

from __future__ import annotations

from importlib import resources


def _sql_files():
    for package in ("dinewell.plans", "dinewell.streaming"):
        yield from resources.files(package).iterdir()


def reference_sql() -> dict[str, str]:
    """Map of job name to its DuckDB SQL text."""
    out = {}
    for item in _sql_files():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
