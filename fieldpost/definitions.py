"""Reference definitions of each job's output, in plain DuckDB SQL over the input tables.

A job's definition is the ``.sql`` file of the same name, next to its code. Definitions assume the default
``Run``, favour readability over performance, and provide the expected results for the tests.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def list_definition_files() -> dict[str, Path]:
    """Return the paths of all SQL definitions and included fragments, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql_definition(name: str) -> str:
    """Read ``<name>.sql``, recursively replacing each ``{{other}}`` with the contents of ``<other>.sql``."""
    sql = list_definition_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: load_sql_definition(match.group(1)), sql)
