"""Unoptimized DuckDB reference SQL that defines the expected result of each exact query.

The statements in ``sql/`` read tables by name. They may also use the views in ``sql/views/`` and
the function ``iso_time``, both of which are inlined here so that each statement is self-contained.
"""

from __future__ import annotations

import re
from importlib import resources
from importlib.resources.abc import Traversable

_SQL_FOLDER = resources.files(__package__) / "sql"


def get_statement(name: str) -> str:
    """Return the self-contained SQL statement for the query ``name``."""
    return inline_dependencies((_SQL_FOLDER / f"{name}.sql").read_text())


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` with referenced views inlined as CTEs and ``iso_time`` calls expanded."""
    views = _read_sql_files(_SQL_FOLDER / "views")
    ctes: dict[str, str] = {}

    def collect_views(sql: str) -> None:
        for relation in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if relation in views and relation not in ctes:
                collect_views(views[relation])
                ctes[relation] = views[relation]

    collect_views(sql)
    if ctes:
        definitions = ",\n".join(f"{view} AS (\n{body})" for view, body in ctes.items())
        sql = f"WITH {definitions}\nSELECT * FROM (\n{sql})"
    iso_time = (_SQL_FOLDER / "functions" / "iso_time.sql").read_text()
    return re.sub(
        r"iso_time\(([^()]+)\)", lambda match: iso_time.replace("$text", match[1]), sql
    )


def get_all_statements() -> dict[str, str]:
    """Return all available SQL statements, keyed by query name."""
    return {name: get_statement(name) for name in _read_sql_files(_SQL_FOLDER)}


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    files = (file for file in folder.iterdir() if file.name.endswith(".sql"))
    return dict(
        sorted((file.name.removesuffix(".sql"), file.read_text()) for file in files)
    )
