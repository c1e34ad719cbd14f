"""Reference DuckDB SQL for each query, written independently of the Spark implementation.

Each statement is stored in the ``sql`` directory of its query's package and references archive
tables by name. A ``{{name}}`` placeholder expands to the named statement as a subquery.
"""

import re
from pathlib import Path


def has_equivalent_sql(name: str) -> bool:
    """Check whether ``name`` has reference SQL. Approximate queries and ML models have none."""
    return any(_files(name))


def get_equivalent_sql(name: str) -> str:
    """Return the named SQL statement with all placeholders expanded recursively."""
    (path,) = _files(name)
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_equivalent_sql(match[1])})", template
    )


def _files(name: str) -> list[Path]:
    return list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
