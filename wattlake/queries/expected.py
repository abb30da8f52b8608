"""Load the reference SQL in ``sql/`` that defines the expected results of the named queries."""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_expected_sql(name: str) -> str:
    """Return the DuckDB SQL for a named query. It reads from views named after the input tables.

    Each ``${fragment}`` placeholder is replaced with the contents of ``fragment.sql`` from ``sql/`` or ``sql/parts/``.
    """
    directory = _SQL_DIR if (_SQL_DIR / f"{name}.sql").is_file() else _SQL_DIR / "parts"
    template = Template((directory / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {
            fragment: load_expected_sql(fragment)
            for fragment in template.get_identifiers()
        }
    )
