"""Predefined queries over a data directory, each a function of (spark, data_dir).

A query passes the directory's standard tables (see `Dataset`) to a job or an operator and returns
the result. Jobs write to a new scratch path on every run, so queries are safe to rerun.

Most queries have a matching `*_SQL` constant: a reference implementation in plain DuckDB SQL that
is not designed to scale. The tests compare the two results.
"""

from __future__ import annotations

from importlib import import_module
from types import ModuleType

TOPICS = (
    "ingest",
    "reports",
    "apps",
    "geo",
    "tags",
    "profiles",
    "identity",
    "audiences",
    "campaigns",
    "estimates",
)


def get_query_modules() -> list[ModuleType]:
    """Import and return the modules whose public functions define the queries."""
    return [import_module(f"{__name__}.{topic}") for topic in TOPICS]
