"""Load the DuckDB reference queries stored as ``.sql`` files alongside the jobs.

Tests compare job output against these queries, which are written for clarity rather than scale.
Within a file, ``${name}`` expands to the named query as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql`` and expand its placeholders, searching this package and then ``extra_dirs``."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    path = next(
        (
            path
            for directory in search_dirs
            for path in directory.glob(f"*/sql/{name}.sql")
        ),
        None,
    )
    if path is None:
        raise FileNotFoundError(f"there is no {name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"({load_sql(match[1], *extra_dirs)})",
        path.read_text("utf-8"),
    )
