"""Independent reference implementations of the queries in DuckDB SQL, used for tests and documentation.

They are written for clarity on small tables, and expect each table to be registered as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def read_reference_sql(query: Callable) -> str | None:
    """Read the ``.sql`` file named after ``query`` from its package, or return ``None`` if there is none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
