"""Predefined queries, each taking a SparkSession and a directory of Parquet tables.

Queries that write output use a new directory in the session's shared scratch space. Where a query
can be expressed in plain SQL, ``sql/<name>.sql`` contains the DuckDB equivalent, and the tests
compare the two results.
"""

from __future__ import annotations

import re
from importlib import resources


def render_equivalent_sql(name: str) -> str:
    """Load the named SQL template, recursively expanding each ``{{other}}`` into a subquery."""
    template = (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{([\w/]+)\}\}",
        lambda match: f"(\n{render_equivalent_sql(match[1])})",
        template,
    )
