"""Reference SQL definitions of the jobs, in DuckDB's dialect.

Each package stores them in its ``sql`` directory. They favour clarity over speed, and the tests validate
the Spark jobs against them. A statement can include another with ``{{package/name}}``.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+/\w+)\}\}")


def load_sql_definition(path: str) -> str:
    """Load the SQL statement stored under ``package/name``, recursively expanding its includes."""
    package, name = path.split("/")
    sql = (
        files("tillhouse")
        .joinpath(package, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
