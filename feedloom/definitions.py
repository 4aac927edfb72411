"""Reference SQL definitions of job results.

The ``<job>.sql`` file next to a job defines its expected result in DuckDB SQL. It queries views named after
the input tables and is not written to scale. Tests compare each job against its reference query. A query
can include the CTEs from another file with ``{{name}}``.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path


def definition(name: str) -> str:
    """Return the SQL in ``<name>.sql`` with includes expanded recursively."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: definition(match[1]).rstrip(), sql)


def has_sql_definition(name: str) -> bool:
    """Check whether a job has a reference query. Estimates, samples and models cannot be defined in SQL."""
    return name in _find_sql_files()


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
