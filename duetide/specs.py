"""Reference queries in DuckDB SQL that specify each job's expected output.

Each is stored in a ``.sql`` file next to the job's code. They favor clarity over scalability, and
the tests compare every job with its reference query. ``$name`` expands to the query of that name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    return name in _files()


def spec_sql(name: str) -> str:
    """Return the query with references inlined. It reads views named after the source tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{spec_sql(match[1])})", sql)
